"""Skew handling for hot keys that adaptive query execution cannot split: in windows and in streaming state.

Hot key detection only affects how work is distributed. Results are the same whichever keys are treated as hot.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    pmod,
    rand,
    sequence,
    struct,
    when,
    xxhash64,
)

from kerbflow.functions.clock import floor_time, slot_number
from kerbflow.operators.dedupe import filter_not_null
from kerbflow.operators.frames import union_all

# A key is hot if it has more rows than this.
MAX_ROWS_PER_KEY = 50_000
# Inputs below this size fit in a single task, so hot key detection is skipped.
MIN_BYTES_TO_SEARCH = 16 * 2**20

# The struct column that holds a row's salt. Its "dealt_side" field identifies the randomly salted side, if any.
SALT_COLUMN = "_lane"

# Once this many of the largest keys are split, no remaining key can hold more than 1/5,000 of the rows.
_MAX_HOT_KEYS = 5_000
_SPLITS_PER_BURST = 1_000
# Smaller than any stored record, so dividing an input size by it gives an upper bound on the row count.
_MIN_BYTES_PER_ROW = 8

Prepare = Callable[[Sequence[DataFrame]], list[DataFrame]]


def find_hot_keys(
    sides: Sequence[DataFrame],
    key: Column,
    max_rows: int | None = None,
    side_index: Column | None = None,
) -> list[Row]:
    """Find hot values of ``key`` in materialized DataFrames, each with its largest ``side`` and its ``size`` there.

    Unless ``max_rows`` is given, small inputs are assumed to have no hot keys and are not scanned. A row's side is
    the index of its DataFrame in ``sides``, or ``side_index`` if one DataFrame holds several sides.
    """
    if (
        max_rows is None
        and sum(map(_estimate_input_bytes, sides)) < MIN_BYTES_TO_SEARCH
    ):
        return []
    keys = union_all(
        side.select(
            key.alias("key"),
            (lit(index) if side_index is None else side_index).alias("side"),
        )
        for index, side in enumerate(sides)
    )
    key_counts = keys.groupBy("key", "side").agg(F.count("*").alias("size"))
    hot_keys = key_counts.filter(col("size") > (max_rows or MAX_ROWS_PER_KEY))
    top_keys = hot_keys.orderBy(desc("size"), "key", "side").take(_MAX_HOT_KEYS)
    return list({row.key: row for row in reversed(top_keys)}.values())


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the sources of ``rows`` from Spark's query plan statistics."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )


@dataclass(frozen=True)
class TimeSlices:
    """Partitions the series for each value of ``keys`` by ``time``, so that no task processes a whole series.

    Slices are ``width`` long. Hot slices, listed in ``bursts``, are split into a thousand sub-slices. At the
    default width each sub-slice spans 1.2 seconds, and so holds at most 1.2 million distinct timestamps.
    """

    keys: Sequence[str] = ("device_id",)
    time: str = "event_time"
    width: timedelta = timedelta(minutes=20)
    bursts: frozenset[int] = frozenset()

    def fitted_to(self, *dfs: DataFrame, max_rows: int | None = None) -> "TimeSlices":
        """Return a copy with ``bursts`` set to the hot slices found by counting rows in the materialized ``dfs``."""
        non_null_dfs = [filter_not_null(df, *self.keys, self.time) for df in dfs]
        return replace(
            self,
            bursts=frozenset(
                burst.key
                for burst in find_hot_keys(non_null_dfs, self._slice_hash(), max_rows)
            ),
        )

    def start(self) -> Column:
        """Return the start timestamp of the row's slice."""
        slice_start = floor_time(self.time, self.width)
        if not self.bursts:
            return slice_start
        in_burst = self._slice_hash().isin(sorted(self.bursts))
        return when(
            in_burst, floor_time(self.time, self.width / _SPLITS_PER_BURST)
        ).otherwise(slice_start)

    def _slice_hash(self) -> Column:
        return xxhash64(*self.keys, slot_number(self.time, self.width))


@dataclass(frozen=True)
class Lanes:
    """Salts the keys of a streaming join to distribute each key's rows over several state partitions.

    Rows on one side get a random salt (a lane), and the other sides are replicated for every salt value. Given
    the stored ``backlog`` that each side will stream, only hot keys are salted: each on its largest side, with
    the number of salts scaled to its row count. For live input, ``count`` salts every key on the first side,
    which multiplies the other sides' state by that number.

    The backlog is scanned on every stream start. :meth:`fitted_to` precomputes the ``hot`` keys to avoid this.

    The salt is part of the state key, so the settings must not change for the lifetime of a checkpoint.
    """

    count: int = 1
    backlog: Sequence[DataFrame] | None = None
    max_rows: int | None = None
    hot: Sequence[Row] | None = None

    def fitted_to(
        self, log: DataFrame, side_index: Column, by: Sequence[str], time_key: Column
    ) -> "Lanes":
        """Return a copy with the hot keys for a join on ``by`` and ``time_key``, found in a stored ``log`` of all sides."""
        return replace(
            self,
            hot=self._search(
                [filter_not_null(log, "event_time", *by)], by, time_key, side_index
            ),
        )

    def spread(
        self,
        sides: Sequence[DataFrame],
        by: Sequence[str],
        time_key: Column,
        prepare: Prepare = list,
    ) -> tuple[list[DataFrame], list[str]]:
        """Return the join sides and ``by``, both with :data:`SALT_COLUMN` added if salting applies.

        The join key is ``by`` plus the numeric ``time_key``. ``prepare`` transforms the sides so they have that key.
        """
        sides, salt_specs = prepare(sides), self._deals(by, time_key, prepare)
        if not salt_specs:
            return sides, list(by)

        # A hash would give duplicates the same salt. A retried task rereads its input in order and gets the same salts.
        random_salt = array((rand(seed=0) * col("_deal.lanes")).cast("int"))
        all_salts = sequence(lit(0), col("_deal.lanes") - 1)
        salted_sides = [
            side.withColumn("_deal", coalesce(*salt_specs, _deal(None, 1)))
            .withColumn(
                "_numbers",
                when(col("_deal.dealt_side") == index, random_salt).otherwise(
                    all_salts
                ),
            )
            .withColumn("_number", explode("_numbers"))
            .select(
                *side.columns, struct("_deal.dealt_side", "_number").alias(SALT_COLUMN)
            )
            for index, side in enumerate(sides)
        ]
        return salted_sides, [*by, SALT_COLUMN]

    def _deals(
        self, by: Sequence[str], time_key: Column, prepare: Prepare
    ) -> list[Column]:
        """Build the salt specs (salted side and salt count), each null for the keys it does not apply to."""
        if self.hot is not None:
            hot_keys = self.hot
        elif self.backlog is not None:
            hot_keys = self._search(
                prepare(
                    [filter_not_null(side, "event_time", *by) for side in self.backlog]
                ),
                by,
                time_key,
            )
        else:
            return [_deal(0, self.count)] if self.count > 1 else []
        join_key = _concat_join_key(by, time_key)
        keys_by_spec = defaultdict(list)
        for hot_key in hot_keys:
            # Round up to a power of two to limit the number of distinct salt specs.
            num_salts = 2 ** math.ceil(
                math.log2(hot_key.size / (self.max_rows or MAX_ROWS_PER_KEY))
            )
            keys_by_spec[hot_key.side, num_salts].append(hot_key.key)
        return [
            when(join_key.isin(keys), _deal(*spec))
            for spec, keys in keys_by_spec.items()
        ]

    def _search(
        self,
        sides: Sequence[DataFrame],
        by: Sequence[str],
        time_key: Column,
        side_index: Column | None = None,
    ) -> list[Row]:
        """Find the hot keys of a join in two passes of :func:`find_hot_keys`.

        Most keys are unique, so counting by key would shuffle almost every row. Rows are counted by hash bucket
        first, and then by key only within the buckets, if any, that are large enough to contain a hot key.
        """
        row_count_bound = sum(map(_estimate_input_bytes, sides)) // _MIN_BYTES_PER_ROW
        bucket = pmod(
            xxhash64(time_key, *by),
            lit(row_count_bound // (self.max_rows or MAX_ROWS_PER_KEY) + 1),
        )
        hot_buckets = [row.key for row in find_hot_keys(sides, bucket, self.max_rows)]
        if not hot_buckets:
            return []
        candidates = [side.filter(bucket.isin(hot_buckets)) for side in sides]
        return find_hot_keys(
            candidates, _concat_join_key(by, time_key), self.max_rows, side_index
        )


NO_SALTING = Lanes()


def _concat_join_key(by: Sequence[str], time_key: Column) -> Column:
    return concat_ws("/", time_key, *by)


def _deal(salted_side: int | None, lanes: int) -> Column:
    return struct(
        lit(salted_side).cast("int").alias("dealt_side"), lit(lanes).alias("lanes")
    )
