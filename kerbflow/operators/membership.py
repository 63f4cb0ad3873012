"""Filter a large table by a set of keys, avoiding a shuffle when the set is small enough to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, struct

from kerbflow.scratch import materialize

# A hash table of this many 64-bit keys takes about 128 MB.
MAX_BROADCAST_KEYS = 2_000_000


def join_keys(
    df: DataFrame,
    key: Column,
    keys: DataFrame,
    how: str,
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return rows whose ``key`` is (``how="semi"``) or is not (``"anti"``) in the single integer column of ``keys``.

    The keys are counted first and broadcast if there are at most ``max_keys``; otherwise both sides are shuffled.
    """
    materialized_keys = materialize(keys.toDF("key"), "keys")
    lookup = (
        broadcast(materialized_keys)
        if materialized_keys.count() <= max_keys
        else materialized_keys
    )
    # Pack the input columns into a struct so they cannot collide with the join key or be reordered by the join.
    packed = df.select(key.alias("key"), struct("*").alias("row"))
    return packed.join(lookup, "key", how).select("row.*")
