"""Size-limited text sampling for model training, without shuffling the corpus."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length, xxhash64

from kerbflow.llm.tasks import sanitize_text


@dataclass(frozen=True)
class SampleLimit:
    """Limits on the number and total byte size of distinct texts collected for model training.

    Texts are sampled in hash order, so the sample is independent of partitioning and duplicates.
    Texts larger than one eighth of ``max_bytes`` are skipped.
    """

    max_texts: int
    max_bytes: int

    def draw(self, metadata_df: DataFrame) -> list[int]:
        """Return the sampled ``draw`` hashes from a DataFrame with the columns of :func:`sampling_columns`."""
        eligible_df = (
            metadata_df.filter(col("size").between(1, self.max_bytes // 8))
            .select("draw", "size")
            .distinct()
        )
        candidates = eligible_df.orderBy("draw").take(self.max_texts)
        cumulative_sizes = accumulate(row["size"] for row in candidates)
        return [
            row["draw"]
            for row, total in zip(candidates, cumulative_sizes)
            if total <= self.max_bytes
        ]

    def texts(self, df: DataFrame, column: str = "text") -> list[str]:
        """Collect a sample of the texts in ``column``."""
        return list(
            fetch_texts(
                df, self.draw(df.select(*sampling_columns(column))), column
            ).values()
        )


def sampling_columns(column: str = "text") -> list[Column]:
    """Return the columns needed for sampling: the text's hash (``draw``) and byte length (``size``)."""
    return [
        xxhash64(sanitize_text(column)).alias("draw"),
        octet_length(sanitize_text(column)).alias("size"),
    ]


def fetch_texts(
    df: DataFrame, hashes: Iterable[int], column: str = "text"
) -> dict[int, str]:
    """Collect the texts matching ``hashes`` into a dict keyed and sorted by hash."""
    hash_literals = ", ".join(f"{text_hash}L" for text_hash in hashes)
    if not hash_literals:
        return {}
    sampled_df = df.select(
        sampling_columns(column)[0], sanitize_text(column).alias("text")
    ).filter(f"draw IN ({hash_literals})")
    return dict(sorted(map(tuple, sampled_df.distinct().collect())))
