"""Test helper for collecting Spark input and shuffle row counts for a block of code."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def counted_rows(spark: SparkSession) -> Iterator[Counter]:
    """Yield a Counter of the rows ``read`` from files and ``shuffled`` by the block's stages, populated on exit."""
    jvm_context = spark._jsc.sc()
    row_counts = Counter()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield row_counts
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        row_counts.update(
            read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
        )
