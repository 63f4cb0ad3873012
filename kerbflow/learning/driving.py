"""Predict speeds, trip durations and incident risk.

Each function trains on data before ``split_time`` and predicts on data from ``split_time`` onwards.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expm1, floor, lit, sqrt, when

from kerbflow.analytics.incidents import get_first_active_reports
from kerbflow.analytics.tracks import get_track_points_with_speed
from kerbflow.analytics.trips import ZONES_PER_DEGREE, trip_endpoint
from kerbflow.functions import geo
from kerbflow.functions.clock import MINUTE, is_rush_hour, is_weekend, utc_hour
from kerbflow.functions.values import PLAUSIBLE_RANGES, normalize_category
from kerbflow.learning.factors import FactorModel
from kerbflow.operators.asof import latest_at_ticks
from kerbflow.operators.dedupe import filter_not_null
from kerbflow.operators.joins import with_upcoming_event_flag
from kerbflow.operators.sequences import device_slices
from kerbflow.operators.skew import TimeSlices
from kerbflow.schemas import TICK_COLUMNS, TICK_KEY
from kerbflow.scratch import materialize

_MAX_WEATHER_AGE = 30 * MINUTE
_TRIP_SECONDS = (300, 14_400)

# Features in fitting order, mapped to their smoothing weights; see FactorModel.fit.
_SPEED_FEATURES = {
    ("rush_hour", "weekend", "condition"): 30,
    ("zone_y", "zone_x"): 30,
    ("cell_y", "cell_x"): 20,
    ("device_id",): 50,
}
_DURATION_FEATURES = {
    ("distance_band",): 1,
    ("hour_of_day",): 10,
    ("middle_y", "middle_x"): 10,
    ("device_id",): 10,
}
_RISK_FEATURES = {("condition",): 200, ("speed_band",): 400}


def predict_speeds(
    vehicle: DataFrame, weather: DataFrame, split_time: datetime
) -> DataFrame:
    """Predict the speed at each track point from its time, weather, location and device."""
    examples = _with_condition(
        get_track_points_with_speed(vehicle), weather, device_slices(vehicle, weather)
    ).select(
        *TICK_COLUMNS,
        "speed",
        "condition",
        is_rush_hour("event_time").alias("rush_hour"),
        is_weekend("event_time").alias("weekend"),
        *geo.map_cell(geo.position(), ZONES_PER_DEGREE, "zone"),
        *geo.map_cell(geo.position()),
    )
    examples = materialize(examples, "speed-examples")
    is_training = col("event_time") < split_time
    model = FactorModel.fit(examples.filter(is_training), "speed", _SPEED_FEATURES)
    max_speed = PLAUSIBLE_RANGES["speed"][1]
    capped = when(col("estimate") > max_speed, max_speed).otherwise(col("estimate"))
    return model.predict(examples.filter(~is_training), "estimate").select(
        *TICK_COLUMNS, "speed", capped.alias("predicted_speed")
    )


def predict_trip_durations(trips: DataFrame, split_time: datetime) -> DataFrame:
    """Predict the duration of each trip summary using only its device, departure time and endpoints."""
    start = trip_endpoint("start")
    end = trip_endpoint("end")
    midpoint = geo.Position(
        *((start_coord + end_coord) / 2 for start_coord, end_coord in zip(start, end))
    )
    examples = trips.filter(col("duration_seconds").between(*_TRIP_SECONDS)).select(
        "device_id",
        "start_time",
        "end_time",
        "duration_seconds",
        F.round(2 * sqrt(geo.distance_m(start, end) / 1000)).alias("distance_band"),
        utc_hour("start_time").alias("hour_of_day"),
        *geo.map_cell(midpoint, ZONES_PER_DEGREE, "middle"),
    )
    examples = materialize(examples, "trip-examples")
    model = FactorModel.fit(
        examples.filter(col("end_time") < split_time),
        "duration_seconds",
        _DURATION_FEATURES,
    )
    return model.predict(
        examples.filter(col("start_time") >= split_time), "predicted_seconds"
    ).select("device_id", "start_time", "duration_seconds", "predicted_seconds")


def predict_incident_risk(
    vehicle: DataFrame,
    weather: DataFrame,
    emergency: DataFrame,
    split_time: datetime,
    horizon: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Predict the probability that a device reports an incident within ``horizon``, given weather and speed.

    Only ticks with an emergency record are used: for other ticks, a missing report does not rule out an incident.
    """
    observed = get_track_points_with_speed(vehicle).join(
        emergency.select(*TICK_KEY).distinct(), TICK_KEY, "left_semi"
    )
    points = _with_condition(
        observed.select(*TICK_COLUMNS, "speed"),
        weather,
        device_slices(vehicle, weather),
    )
    labelled = with_upcoming_event_flag(
        points,
        get_first_active_reports(emergency),
        ["device_id"],
        horizon,
        "incident_follows",
    )
    # Bands are narrower at low speeds to distinguish slow traffic near an accident from a stop at a traffic light.
    examples = labelled.withColumns(
        {
            "label": col("incident_follows").cast("double"),
            "speed_band": ceil(floor(sqrt("speed")) / 2),
        }
    )
    examples = materialize(examples, "risk-examples")
    is_training = col("event_time") < split_time
    model = FactorModel.fit(examples.filter(is_training), "label", _RISK_FEATURES)
    risk = -expm1(-col("rate"))
    return model.predict(examples.filter(~is_training), "rate").select(
        *TICK_COLUMNS, "incident_follows", risk.alias("risk")
    )


def _with_condition(
    points: DataFrame, weather: DataFrame, slices: TimeSlices
) -> DataFrame:
    """As-of join each point to the latest ``condition`` its device reported at or before the point's time."""
    reports = filter_not_null(
        weather.select(
            *TICK_COLUMNS,
            "seq",
            normalize_category("weather_condition").alias("condition"),
        ),
        "condition",
    )
    return latest_at_ticks(
        points, {"weather": reports}, slices, _MAX_WEATHER_AGE
    ).select(
        *points.columns,
        coalesce("weather.condition", lit("unknown")).alias("condition"),
    )
