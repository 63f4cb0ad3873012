"""Column expressions for per-row array operations."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    concat,
    element_at,
    greatest,
    lit,
    sequence,
    size,
    transform,
)

_BLOCK = 512


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Catalyst would otherwise re-evaluate it per lambda call."""
    return transform(array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Return the n + 1 accumulator states of a fold over n integer ``values``: 0, step(0, values[0]), ...

    Appending copies the array, so the fold runs in blocks to limit the cost on long arrays.
    """

    def scan_block(acc: Column, block_start: Column) -> Column:
        states = aggregate(
            F.slice(values, block_start, _BLOCK),
            F.slice(acc, -1, 1),
            lambda block_acc, x: array_append(
                block_acc, step(element_at(block_acc, -1), x)
            ),
        )
        return concat(acc, F.slice(states, 2, _BLOCK))

    block_starts = sequence(lit(1), greatest(size(values), lit(1)), lit(_BLOCK))
    return aggregate(block_starts, array(lit(0)).cast("array<int>"), scan_block)
