"""Forecast the number of distinct devices per camera per hour."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_distinct, explode, lit, sequence

from kerbflow.functions.clock import (
    HOUR,
    floor_time,
    is_weekend,
    slot_number,
    slot_start,
    utc_hour,
)
from kerbflow.learning.factors import FactorModel
from kerbflow.operators.dedupe import filter_not_null
from kerbflow.scratch import materialize

# Low-volume cameras fall back on the daily seasonality shared by all cameras. Per-camera seasonality
# gains weight with more data. The values are smoothing weights; see FactorModel.fit.
_FEATURES = {
    ("camera_id",): 5,
    ("weekend", "hour_of_day"): 20,
    ("camera_id", "weekend", "hour_of_day"): 60,
}


def forecast_volumes(
    traffic: DataFrame, start: datetime, split_time: datetime, end: datetime
) -> DataFrame:
    """Train on hourly volumes in ``[start, split_time)`` and forecast those in ``[split_time, end)``.

    Returns one row per forecast hour for every camera with a detection in the training period, with the
    ``volume`` observed so far and the ``forecast``.
    """
    in_period = (col("event_time") >= start) & (col("event_time") < end)
    detections = filter_not_null(traffic, "camera_id", "device_id").filter(in_period)
    volumes = detections.groupBy(
        "camera_id", floor_time("event_time", HOUR).alias("hour_start")
    ).agg(count_distinct("device_id").alias("volume"))
    cameras = (
        detections.filter(col("event_time") < split_time).select("camera_id").distinct()
    )
    hour_numbers = sequence(
        slot_number(lit(start), HOUR), slot_number(lit(end), HOUR) - 1
    )
    camera_hours = cameras.withColumn("hour_no", explode(hour_numbers)).select(
        "camera_id", slot_start(col("hour_no"), HOUR).alias("hour_start")
    )
    examples = camera_hours.join(
        volumes, ["camera_id", "hour_start"], "left"
    ).withColumns(
        {
            "volume": coalesce("volume", lit(0)),
            "weekend": is_weekend("hour_start"),
            "hour_of_day": utc_hour("hour_start"),
        }
    )
    examples = materialize(examples, "camera-hours")
    is_training = col("hour_start") < split_time
    model = FactorModel.fit(examples.filter(is_training), "volume", _FEATURES)
    return model.predict(examples.filter(~is_training), "forecast").select(
        "camera_id", "hour_start", "volume", "forecast"
    )
