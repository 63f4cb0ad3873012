"""Approximate aggregations using mergeable sketches. Tasks shuffle only small sketches, regardless of input size."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    log,
    percentile_approx,
    when,
    xxhash64,
)

from kerbflow.functions import geo
from kerbflow.functions.clock import seconds_between, utc_date, utc_hour
from kerbflow.functions.values import normalize_category, is_plausible
from kerbflow.operators.dedupe import filter_not_null
from kerbflow.operators.frames import union_datasets
from kerbflow.operators.telemetry import parse_valid_locations
from kerbflow.schemas import TICK_COLUMNS

_SPEED_PERCENTILES = {"p50": 0.5, "p85": 0.85, "p99": 0.99}
# In thousandths, so that rank comparisons use integer arithmetic.
_DELAY_PERCENTILES = {"p50_seconds": 500, "p99_seconds": 990, "p999_seconds": 999}

# Input is coalesced to at most this many partitions to limit the number of sketches in the final merge.
_MAX_SKETCHES = 20_000


def build_device_sketches(vehicle: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Build a HyperLogLog sketch of devices per map cell and day. 13 bits give about 1.2% relative error."""
    points = parse_valid_locations(
        filter_not_null(vehicle, *TICK_COLUMNS).select(*TICK_COLUMNS, "location")
    )
    # Hash first because the sketch ignores the empty string, which is a valid device ID.
    sketch = hll_sketch_agg(xxhash64("device_id"), precision_bits)
    return points.groupBy(
        *geo.map_cell(geo.position()), utc_date("event_time").alias("event_date")
    ).agg(count("*").alias("readings"), sketch.alias("sketch"))


def estimate_distinct_devices(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices per cell and day from sketches, plus an all-days rollup per cell with a null date."""
    cell_day_key = [*geo.CELL, "event_date"]
    return sketches.groupingSets([cell_day_key, geo.CELL], *cell_day_key).agg(
        F.sum("readings").alias("readings"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("devices"),
    )


def estimate_speed_percentiles(gps: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate speed percentiles by vehicle type and hour of day, with relative rank error at most ``rank_error``."""
    readings = (
        filter_not_null(gps, "event_time")
        .filter(is_plausible("speed"))
        .coalesce(_MAX_SKETCHES)
    )
    estimates = percentile_approx(
        "speed", list(_SPEED_PERCENTILES.values()), math.ceil(1 / rank_error)
    )
    keys = [
        normalize_category("vehicle_type", "unknown").alias("vehicle_type"),
        utc_hour("event_time").alias("hour_of_day"),
    ]
    return readings.groupBy(*keys).agg(
        count("*").alias("readings"),
        *(
            estimates[index].alias(name)
            for index, name in enumerate(_SPEED_PERCENTILES)
        ),
    )


def estimate_delay_percentiles(
    tables: Mapping[str, DataFrame], relative_error: float = 0.01
) -> DataFrame:
    """Estimate event-to-arrival delay percentiles by stream and day. Negative delays are treated as zero.

    Delays range from milliseconds to years, so a rank error bound says little about values in the long tail.
    A histogram with logarithmic bins (DDSketch; Masson, Rim and Lee, 2019) bounds the value's relative error.
    """
    gamma = (1 + relative_error) / (1 - relative_error)
    delay = seconds_between("event_time", "received_at")
    keys = ["dataset", "arrival_date"]
    arrivals = union_datasets(
        tables,
        "event_time",
        "received_at",
        utc_date("received_at").alias("arrival_date"),
    )
    bins = (
        filter_not_null(arrivals, "event_time")
        .groupBy(
            *keys, when(delay > 0, ceil(log(delay) / math.log(gamma))).alias("bin")
        )
        .agg(count("*").alias("size"), count_if(delay < 0).alias("early_rows"))
    )
    window = Window.partitionBy(*keys)
    bins = bins.withColumns(
        {
            "through": F.sum("size").over(window.orderBy(asc_nulls_first("bin"))),
            "total": F.sum("size").over(window),
            "seconds": coalesce(2 * F.pow(gamma, "bin") / (gamma + 1), lit(0.0)),
        }
    )
    return bins.groupBy(*keys).agg(
        F.sum("size").alias("row_count"),
        F.sum("early_rows").alias("early_rows"),
        *(
            F.min(
                when(1000 * col("through") >= per_mille * col("total"), col("seconds"))
            ).alias(name)
            for name, per_mille in _DELAY_PERCENTILES.items()
        ),
    )


def find_heavy_hitters(
    tables: Mapping[str, DataFrame], min_share: float = 0.01
) -> DataFrame:
    """Find devices that send at least ``min_share`` of a stream's rows. Those below half that share are excluded.

    A frequent-items sketch with ``m`` counters has a maximum error of about ``3.5 / m`` of the row count.
    The sketch is sized to keep this well within the margin on either side of the threshold.
    """
    threshold = 0.75 * min_share
    num_candidates = math.ceil(2 / min_share)
    num_counters = math.ceil(40 / min_share)
    top_k = call_function(
        "approx_top_k", col("device_id"), lit(num_candidates), lit(num_counters)
    )
    device_ids = filter_not_null(
        union_datasets(tables, "device_id"), "device_id"
    ).coalesce(_MAX_SKETCHES)
    return (
        device_ids.groupBy("dataset")
        .agg(top_k.alias("top"), count("*").alias("total_rows"))
        .select(
            "dataset", inline("top").alias("device_id", "estimated_rows"), "total_rows"
        )
        .filter(col("estimated_rows") >= threshold * col("total_rows"))
    )
