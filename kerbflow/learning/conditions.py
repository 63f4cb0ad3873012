"""Classify weather conditions using naive Bayes over binned measurements.

The model is a count table whose size depends only on the number of bins. Missing or implausible
measurements do not contribute to the score.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    floor,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from kerbflow.functions.clock import utc_hour
from kerbflow.functions.values import (
    PLAUSIBLE_RANGES,
    normalize_category,
    null_if_implausible,
)

CONDITIONS = ("sunny", "cloudy", "rain", "fog")

# Bin width in each measurement's unit. The minimum gets its own bin, which isolates zero precipitation.
_BIN_WIDTHS = {
    "temperature": 2,
    "precipitation": 5,
    "wind_speed": 2,
    "humidity": 2,
    "air_quality_index": 10,
}
_HOURS_PER_BIN = 6
_BIN_COUNTS = [
    *(
        (PLAUSIBLE_RANGES[name][1] - PLAUSIBLE_RANGES[name][0]) // width + 1
        for name, width in _BIN_WIDTHS.items()
    ),
    24 // _HOURS_PER_BIN,
]
# Fraction of each bin's marginal frequency added to every class, so a zero count cannot rule a class out.
_SMOOTHING = 0.02


def predict_conditions(weather: DataFrame, split_time: datetime) -> DataFrame:
    """Train on labelled records before ``split_time`` and predict the condition of all remaining records."""
    label = when(
        normalize_category("weather_condition").isin(*CONDITIONS),
        normalize_category("weather_condition"),
    )
    bins = [
        ceil((null_if_implausible(name) - PLAUSIBLE_RANGES[name][0]) / width)
        for name, width in _BIN_WIDTHS.items()
    ]
    bins.append(floor(utc_hour("event_time") / _HOURS_PER_BIN))
    records = weather.select(
        "seq",
        "event_time",
        label.alias("label"),
        array(*bins).cast("array<int>").alias("bins"),
    )

    is_training = (
        col("label").isNotNull() & (col("event_time") < split_time)
    ).eqNullSafe(True)
    prediction = _fit_naive_bayes(records.filter(is_training))
    return records.filter(~is_training).select(
        "seq", "label", prediction.alias("predicted_label")
    )


def _fit_naive_bayes(examples: DataFrame) -> Column:
    """Return an expression for the most likely condition given ``bins``, or null if there are no examples."""
    counts = [np.zeros((len(CONDITIONS), num_bins)) for num_bins in _BIN_COUNTS]
    class_totals = np.zeros(len(CONDITIONS))
    counts_df = (
        examples.select("label", posexplode("bins"))
        .groupBy("label", "pos", "col")
        .count()
    )
    for label, feature_idx, bin_idx, count in counts_df.collect():
        class_totals[CONDITIONS.index(label)] += count
        if bin_idx is not None:
            counts[feature_idx][CONDITIONS.index(label), bin_idx] = count

    log_likelihoods = [_log_likelihoods(table) for table in counts]
    scores = []
    for class_idx in np.flatnonzero(class_totals):
        score = lit(float(np.log(class_totals[class_idx])))
        for feature_idx, table in enumerate(log_likelihoods):
            score += coalesce(
                get(lit(table[class_idx]), col("bins")[feature_idx]), lit(0.0)
            )
        scores.append(
            struct(score.alias("score"), lit(CONDITIONS[class_idx]).alias("label"))
        )
    return array_max(array(*scores))["label"] if scores else lit(None).cast("string")


def _log_likelihoods(counts: np.ndarray) -> np.ndarray:
    conditional = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    marginal = (counts.sum(axis=0) + 1) / (counts.sum() + 1)
    return np.log(conditional + _SMOOTHING * marginal)
