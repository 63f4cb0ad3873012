"""Incident analytics: nearby vehicles, traffic impact, rates by weather, and spatial clustering."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    min_by,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from kerbflow.analytics.enrichment import MAX_READING_AGE
from kerbflow.analytics.tracks import get_track_points, get_track_points_with_speed
from kerbflow.functions import geo
from kerbflow.functions.clock import MINUTE, floor_time, slot_number
from kerbflow.functions.values import normalize_category
from kerbflow.operators.asof import latest_at_ticks
from kerbflow.operators.dedupe import filter_not_null, keep_first
from kerbflow.operators.frames import single_row, union_all
from kerbflow.operators.grid import GRID_CELL, Grid
from kerbflow.operators.kmeans import centre_array, fit_centres, with_nearest_centre
from kerbflow.operators.linkage import with_cluster
from kerbflow.operators.sequences import device_slices
from kerbflow.operators.skew import TimeSlices
from kerbflow.operators.telemetry import ACTIVE, parse_valid_locations
from kerbflow.schemas import TICK_COLUMNS, TICK_KEY
from kerbflow.scratch import materialize

# Bounding box served by emergency crews: (latitude range, longitude range).
SERVICE_AREA = ((52, 53), (-2.5, -1))


def get_first_active_reports(emergency: DataFrame, *columns: str) -> DataFrame:
    """Return the earliest active report for each incident, including the given extra ``columns``."""
    reports = filter_not_null(emergency, "incident_id", "event_time").filter(
        col("status") == ACTIVE
    )
    return keep_first(
        reports.select("incident_id", *TICK_COLUMNS, "seq", *columns),
        ["incident_id"],
        ["event_time", "seq"],
    )


def find_nearby_vehicles(
    vehicle: DataFrame,
    emergency: DataFrame,
    radius_m: float = 1000,
    span: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Find devices, other than the reporter, within ``radius_m`` of an incident in the ``span`` after it opened.

    Incidents are the smaller side of the join, so they are replicated across the grid cells and time slots in range.
    """
    grid, slot_width = Grid(radius_m / 2), span / 2
    slots = sequence(
        slot_number("event_time", slot_width),
        slot_number(col("event_time") + span, slot_width),
    )
    incident_cells = grid.with_cells_in_reach(
        parse_valid_locations(get_first_active_reports(emergency, "location")), radius_m
    ).select(
        *GRID_CELL,
        explode(slots).alias("slot"),
        "incident_id",
        col("event_time").alias("opened_at"),
        struct("device_id", "latitude", "longitude").alias("scene"),
    )
    points = grid.with_own_cell(get_track_points(vehicle)).withColumn(
        "slot", slot_number("event_time", slot_width)
    )
    distance = geo.distance_m(geo.position(), geo.position("scene"))
    is_nearby = (
        col("event_time").between(col("opened_at"), col("opened_at") + span)
        & ~col("device_id").eqNullSafe(col("scene.device_id"))
        & (distance <= radius_m)
    )
    return (
        points.join(materialize(incident_cells, "scenes"), ["slot", *GRID_CELL])
        .filter(is_nearby)
        .groupBy("incident_id", "device_id", "opened_at")
        .agg(
            F.min("event_time").alias("first_near_at"),
            count("*").alias("near_points"),
            F.min(distance).alias("min_distance_m"),
        )
    )


def compute_speed_impact(
    vehicle: DataFrame, emergency: DataFrame, span: timedelta = 15 * MINUTE
) -> DataFrame:
    """Compute the mean speed in each incident's map cell during the ``span`` before and after it opened.

    Uses prefix sums to avoid a range join between incidents and points. Time is bucketed into slots of length
    ``span``, so each interval is the suffix of one slot plus the prefix of the next. Three boundary rows per
    incident, one per interval endpoint, are sorted with the points and get both parts from running sums.
    """
    incident_cols = ["incident_id", "incident_type", "opened_at", *geo.CELL]
    cell = geo.map_cell(geo.position())
    boundaries = parse_valid_locations(
        get_first_active_reports(emergency, "incident_type", "location")
    ).select(
        "incident_id",
        "incident_type",
        col("event_time").alias("opened_at"),
        *cell,
        explode(lit([-1, 0, 1])).alias("mark"),
    )
    boundaries = boundaries.withColumn(
        "event_time", col("opened_at") + col("mark") * span
    )
    points = get_track_points_with_speed(vehicle).select(
        *cell, "event_time", lit(1).alias("readings"), "speed"
    )
    slices = TimeSlices(geo.CELL, width=span).fitted_to(
        parse_valid_locations(vehicle).select(*cell, "event_time"), boundaries
    )

    def sum_interval(start_mark: int, name: str) -> Column:
        prefix_sum = col(f"{name}_so_far")
        suffix_sum = col(f"{name}_in_slot") - col(f"{name}_so_far")
        return F.sum(
            when(col("mark") == start_mark, suffix_sum).when(
                col("mark") == start_mark + 1, prefix_sum
            )
        )

    return (
        _prefix_sums_at_boundaries(points, boundaries, slices, ["readings", "speed"])
        .groupBy(*incident_cols)
        .agg(
            sum_interval(-1, "readings").alias("readings_before"),
            try_divide(sum_interval(-1, "speed"), sum_interval(-1, "readings")).alias(
                "speed_before"
            ),
            sum_interval(0, "readings").alias("readings_after"),
            try_divide(sum_interval(0, "speed"), sum_interval(0, "readings")).alias(
                "speed_after"
            ),
        )
    )


def _prefix_sums_at_boundaries(
    points: DataFrame, boundaries: DataFrame, slices: TimeSlices, columns: Sequence[str]
) -> DataFrame:
    """Return each boundary row with the slot's prefix sum (``_so_far``) and total (``_in_slot``) of the points' ``columns``."""
    slice_key = ["time_slice", *slices.keys]
    timeline = union_all([points, boundaries]).withColumn("time_slice", slices.start())
    if slices.bursts:
        timeline = materialize(timeline, "timeline")
    slice_window = Window.partitionBy(*slice_key).orderBy(
        "event_time", asc_nulls_last("mark")
    )
    boundary_sums = filter_not_null(
        _with_running_sums(timeline, columns, slice_window, "so_far"), "mark"
    )
    if not slices.bursts:
        return boundary_sums

    # Skewed slots are split into multiple slices, so use the slice totals to extend the sums to the whole slot.
    slot = floor_time("time_slice", slices.width).alias("slot")
    slice_totals = timeline.groupBy(slot, *slice_key).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    slot_window = Window.partitionBy("slot", *slices.keys).orderBy("time_slice")
    slice_offsets = _with_running_sums(
        slice_totals, columns, slot_window, "before_slice"
    ).drop(*columns)
    return (
        boundary_sums.drop(*(f"{name}_in_slot" for name in columns))
        .join(slice_offsets, slice_key)
        .withColumns(
            {
                f"{name}_so_far": col(f"{name}_before_slice") + col(f"{name}_so_far")
                for name in columns
            }
        )
    )


def _with_running_sums(
    df: DataFrame, columns: Sequence[str], window: WindowSpec, suffix: str
) -> DataFrame:
    """Add each column's sum over preceding rows as ``<name>_<suffix>`` and its partition total as ``<name>_in_slot``."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {f"{name}_{suffix}": F.sum(name).over(preceding_window) for name in columns}
    sums |= {f"{name}_in_slot": F.sum(name).over(full_window) for name in columns}
    return df.withColumns(sums).fillna(0, list(sums))


def rate_by_weather(
    emergency: DataFrame, weather: DataFrame, max_age: timedelta = MAX_READING_AGE
) -> DataFrame:
    """Compute the number of incidents opened per 1,000 device ticks for each weather condition."""
    readings = {"weather": weather.select(*TICK_COLUMNS, "seq", "weather_condition")}
    incident_counts = (
        get_first_active_reports(emergency, "incident_type")
        .groupBy(*TICK_KEY)
        .agg(
            count("*").alias("incidents"),
            count_if(col("incident_type") == "Accident").alias("accidents"),
        )
    )
    return (
        latest_at_ticks(
            emergency.select(*TICK_COLUMNS),
            readings,
            device_slices(emergency, weather),
            max_age,
        )
        .join(incident_counts, TICK_KEY, "left")
        .groupBy(
            normalize_category("weather.weather_condition", "unknown").alias(
                "weather_condition"
            )
        )
        .agg(
            count("*").alias("ticks"),
            coalesce(F.sum("incidents"), lit(0)).alias("incidents"),
            coalesce(F.sum("accidents"), lit(0)).alias("accidents"),
        )
        .withColumn("incidents_per_1000", 1000 * col("incidents") / col("ticks"))
    )


def cluster_incidents(
    emergency: DataFrame, radius_m: float = 500, span: timedelta = 10 * MINUTE
) -> DataFrame:
    """Cluster incidents by opening location and time, using the earliest incident's ID as ``cluster_id``."""
    incidents = materialize(
        parse_valid_locations(get_first_active_reports(emergency, "location")),
        "openings",
    )
    clustered = materialize(
        with_cluster(incidents, radius_m, span), "incident-clusters"
    )
    cluster_stats = clustered.groupBy("cluster").agg(
        min_by("incident_id", struct("event_time", "seq")).alias("cluster_id"),
        count("*").alias("cluster_size"),
        count_distinct("device_id").alias("cluster_devices"),
    )
    return clustered.join(cluster_stats, "cluster").select(
        "incident_id",
        col("event_time").alias("opened_at"),
        "cluster_id",
        "cluster_size",
        "cluster_devices",
    )


def locate_response_stations(
    emergency: DataFrame,
    num_stations: int = 8,
    iterations: int = 10,
    area: tuple[tuple[float, float], tuple[float, float]] = SERVICE_AREA,
) -> DataFrame:
    """Choose response station sites by k-means on incident locations, seeded with the earliest distinct ones."""
    coord_cols = ["latitude", "longitude"]
    in_service_area = col("latitude").between(*area[0]) & col("longitude").between(
        *area[1]
    )
    points = (
        parse_valid_locations(get_first_active_reports(emergency, "location"))
        .filter(in_service_area)
        .select(*coord_cols, "event_time", "seq")
    )
    points = materialize(points, "openings")

    def distance_km(point: Sequence[Column], centre: Sequence[Column]) -> Column:
        return geo.distance_m(geo.Position(*point), geo.Position(*centre)) / 1000

    earliest_locations = (
        keep_first(points, coord_cols, ["event_time", "seq"])
        .orderBy("event_time", "seq")
        .limit(num_stations)
    )
    seeds = [tuple(row) for row in earliest_locations.select(*coord_cols).collect()]
    centres = fit_centres(points, coord_cols, seeds, iterations, distance_km)

    sites = single_row(points.sparkSession).select(
        posexplode(centre_array(centres)).alias("centre_no", "site")
    )
    station_stats = (
        with_nearest_centre(points, coord_cols, centres, distance_km)
        .groupBy("centre_no")
        .agg(count("*").alias("incidents"), avg("distance").alias("mean_distance_km"))
    )
    return sites.join(station_stats, "centre_no", "left").select(
        (col("centre_no") + 1).alias("station_no"),
        *(col("site")[axis].alias(name) for axis, name in enumerate(coord_cols)),
        coalesce("incidents", lit(0)).alias("incidents"),
        F.round("mean_distance_km", 9).alias("mean_distance_km"),
    )
