"""Helpers for reading corpus tables and locating vocabulary files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from kerbflow.session import apply_defaults

# Vocabulary files used by the built-in jobs.
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, where ``name`` is ``documents``, ``labels``, ``benchmark`` or ``pages``.

    As with the telemetry tables, reading also applies the library's SQL defaults to the session.
    """
    apply_defaults(spark)
    return spark.read.parquet(f"{str(base_dir).rstrip('/')}/{name}.parquet")


def vocabulary_path(name: str, base_dir: str | None = None) -> str:
    """Return the path of tokenizer file ``name`` in ``base_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(base_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether a row is in the 20% holdout set, whose labels must not be trained on. Null for a null id."""
    return crc32(col("doc_id").cast("string")) % 5 == 0
