"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key row score spans ids digest draw size count component kept start rank toxic row_key fingerprint".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One  TWO\x0bthree\x0cfour",
    "naïve Ünïcode\u00a0漢字 \U0001f600 İ\x00\x1c\x85 \ufeff e\u0301",
    "x" * 30_000,
    "la " * 3_000,
    "it's 12345 <|endoftext|>  \n\n  end ",
]


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random pseudo-words from consonant-vowel syllables."""
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def prose(seed, num_words: int) -> str:
    return " ".join(generate_words(random.Random(seed), num_words))


def mutate_text(text: str, seed, num_changes: int) -> str:
    """Return ``text`` with ``num_changes`` randomly chosen words replaced."""
    rng = random.Random(f"changes {seed}")
    words = text.split()
    for index, word in zip(
        rng.sample(range(len(words)), num_changes), generate_words(rng, num_changes)
    ):
        words[index] = word
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows, column_names=("doc_id", "text"), num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (id, text) pairs, with extra columns to expose name collisions."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    table = pa.table([ids, texts], column_names)
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .withColumns({name: lit("clash") for name in CONFLICTING_COLUMN_NAMES})
    )


def with_edge_case_rows(texts) -> list[tuple]:
    """Number ``texts`` from 0, then append edge-case texts, a duplicate row, two texts sharing an id and a null-id row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    duplicate_row = (-1, prose("repeated", 70))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (-2, prose("tie a", 60)),
        (-2, prose("tie b", 60)),
        (None, prose("no id", 60)),
    ]


def normalize_rows(rows) -> list[tuple]:
    """Convert rows or a DataFrame to sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
