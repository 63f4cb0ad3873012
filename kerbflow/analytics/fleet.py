"""Fleet analytics: vehicle attributes, latest records and speed statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping_id,
    struct,
    try_divide,
    when,
)

from kerbflow.functions import geo
from kerbflow.functions.clock import is_rush_hour
from kerbflow.functions.values import (
    STOPPED_SPEED_THRESHOLD,
    normalize_category,
    is_plausible,
    null_if_implausible,
)
from kerbflow.operators.dedupe import (
    align_ticks,
    deduplicate_by_event_id,
    deduplicate_by_tick,
    filter_not_null,
    keep_latest,
)
from kerbflow.operators.quantiles import exact_percentile
from kerbflow.operators.sequences import device_slices, number_runs
from kerbflow.schemas import TICK_COLUMNS

_ATTRIBUTES = ("make", "model", "model_year", "fuel_type")


def get_latest_per_device(vehicle: DataFrame) -> DataFrame:
    """Return each device's latest record by event time, flagging the fleet-wide latest as ``newest_overall``."""
    records = filter_not_null(vehicle, *TICK_COLUMNS).select(
        *TICK_COLUMNS, "seq", "location", "speed", "direction"
    )
    latest_records = keep_latest(records, ["device_id"])
    global_latest_seq = keep_latest(latest_records).select("seq").scalar()
    latitude, longitude = geo.parse_coordinates("location")
    return latest_records.select(
        "device_id",
        "seq",
        "event_time",
        latitude.alias("latitude"),
        longitude.alias("longitude"),
        "speed",
        "direction",
        (col("seq") == global_latest_seq).alias("newest_overall"),
    )


def build_attribute_history(vehicle: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each device's reported make, model, model year and fuel type."""
    complete_records = filter_not_null(
        vehicle.withColumn("fuel_type", normalize_category("fuel_type")), *_ATTRIBUTES
    )
    has_changed = struct(*_ATTRIBUTES) != struct(
        *(f"previous.{name}" for name in _ATTRIBUTES)
    )
    readings = number_runs(
        deduplicate_by_tick(complete_records, *_ATTRIBUTES),
        has_changed,
        device_slices(vehicle),
    )

    # Also assign each version's first reading to the previous version to set its valid_to.
    run_no = col("run_no").cast("int")
    versions = when(has_changed & (run_no > 1), array(run_no, run_no - 1)).otherwise(
        array(run_no)
    )
    belongs_to_version = col("version_no") == run_no
    valid_to = F.min(when(~belongs_to_version, col("event_time")))
    attributes = [
        when(belongs_to_version, col(name))
        .otherwise(col(f"previous.{name}"))
        .alias(name)
        for name in _ATTRIBUTES
    ]
    return (
        readings.withColumn("version_no", explode(versions))
        .groupBy("device_id", "version_no", *attributes)
        .agg(
            F.min("event_time").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
            count_if(belongs_to_version).alias("readings"),
        )
    )


def speed_by_weather(vehicle: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute speed statistics for each weather condition, split by rush hour and off-peak."""
    streams = {
        "vehicle": vehicle.select(*TICK_COLUMNS, "seq", "speed"),
        "weather": weather.select(*TICK_COLUMNS, "seq", "weather_condition"),
    }
    ticks = filter_not_null(align_ticks(streams), "weather").filter(
        is_plausible("vehicle.speed")
    )
    readings = ticks.select(
        "device_id",
        "vehicle.speed",
        normalize_category("weather.weather_condition", "unknown").alias(
            "weather_condition"
        ),
        is_rush_hour("event_time").alias("rush_hour"),
    )
    keys = ["weather_condition", "rush_hour"]
    stats = readings.groupBy(*keys).agg(
        count("*").alias("readings"),
        count_distinct("device_id").alias("devices"),
        avg("speed").alias("mean_speed"),
        avg((col("speed") < STOPPED_SPEED_THRESHOLD).cast("double")).alias(
            "stopped_share"
        ),
    )
    return stats.join(
        exact_percentile(readings, keys, "speed", 0.5, "median_speed"), keys
    ).select(
        *keys, "readings", "devices", "mean_speed", "median_speed", "stopped_share"
    )


def speed_rollup(vehicle: DataFrame) -> DataFrame:
    """Roll up fleet size and speed by fuel type, make and model. ``depth`` distinguishes subtotals from null keys."""
    dimensions = ["fuel_type", "make", "model"]
    records = deduplicate_by_event_id(
        vehicle, *dimensions, "device_id", "speed"
    ).withColumn("speed", null_if_implausible("speed"))
    # Pre-aggregate per vehicle, because rollup replicates its input once per grouping set.
    vehicle_stats = records.groupBy(*dimensions, "device_id").agg(
        count("*").alias("readings"),
        count("speed").alias("speeds"),
        F.sum("speed").alias("speed_sum"),
        F.max("speed").alias("max_speed"),
    )
    totals = (
        vehicle_stats.withColumn("fuel_type", normalize_category("fuel_type"))
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("depth"),
            F.sum("readings").alias("readings"),
            count_distinct("device_id").alias("devices"),
            try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("mean_speed"),
            F.max("max_speed").alias("max_speed"),
        )
    )
    return totals.select(
        "depth", *dimensions, "readings", "devices", "mean_speed", "max_speed"
    )


def compare_gps_speeds(
    vehicle: DataFrame, gps: DataFrame, tolerance_kmh: float = 10
) -> DataFrame:
    """Compare GPS and vehicle speeds per device, flagging it as suspect if most differences exceed the tolerance."""
    streams = {
        name: records.filter(is_plausible("speed")).select(
            *TICK_COLUMNS, "seq", "speed"
        )
        for name, records in {"vehicle": vehicle, "gps": gps}.items()
    }
    speed_diff = F.abs(col("vehicle.speed") - col("gps.speed"))
    return (
        filter_not_null(align_ticks(streams), *streams)
        .groupBy("device_id")
        .agg(
            count("*").alias("pairs"),
            avg(speed_diff).alias("mean_difference"),
            F.max(speed_diff).alias("max_difference"),
            count_if(speed_diff > tolerance_kmh).alias("far_pairs"),
            try_divide(F.sum("gps.speed"), F.sum("vehicle.speed")).alias("speed_ratio"),
        )
        .withColumn("suspect", 2 * col("far_pairs") > col("pairs"))
    )
