"""Detect benchmark contamination in a corpus, including reformatted, edited or partially quoted items.

Benchmark items are split into overlapping passages. Each task searches its documents for them using a q-gram
filter and banded alignment, so the search never shuffles documents. The benchmark is broadcast in blocks of bounded
size, and the corpus is scanned once per block.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    least,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from kerbflow.llm.qgram_filter import TextNormalizer, PassageIndex
from kerbflow.llm.tasks import (
    rows_to_columns,
    map_slices,
    cache_per_worker,
    row_values,
    sanitize_text,
)
from kerbflow.operators.frames import union_all
from kerbflow.operators.membership import join_keys
from kerbflow.scratch import materialize

# Indexing this many passage characters takes about 110 MB per Python worker.
BLOCK_CHARS = 2_000_000


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy match thresholds: a leak is an item passage matched with at most one edit per ``chars_per_edit`` characters.

    Matching is case-insensitive and collapses runs of spaces and punctuation to one space. Passages are
    ``passage_chars`` long and overlap by half, so a quotation of 1.5 times that length always contains one. A shorter
    item is a single passage, with its edit budget capped so that a match still shares a ``q``-gram with it. Null
    items are skipped, as are items shorter than ``min_chars``, which would match by chance.
    """

    passage_chars: int = 80
    chars_per_edit: int = 10
    min_chars: int = 24
    q: int = 8

    def __post_init__(self):
        if (
            not self.q <= min(self.chars_per_edit, self.min_chars)
            or self.min_chars > self.passage_chars
        ):
            raise ValueError(
                "q must not exceed chars_per_edit or min_chars, nor min_chars exceed passage_chars"
            )

    def passages(self, item: np.ndarray) -> list[np.ndarray]:
        """Split a normalized item into overlapping passages."""
        last_start = max(len(item) - self.passage_chars, 0)
        starts = (
            [*range(0, last_start, max(self.passage_chars // 2, 1)), last_start]
            if len(item) >= self.min_chars
            else []
        )
        return [item[start : start + self.passage_chars] for start in starts]

    def budget(self, length: int) -> int:
        """Return the maximum edit distance allowed for a passage of ``length`` characters."""
        return min(length // self.chars_per_edit, length // self.q - 1)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) with a matching passage.

    Columns are ``doc_id``, ``item_id``, ``coverage`` (the fraction of the item's passages matched), ``edits`` (the
    minimum edit distance among them), ``end`` (the end offset of the last match, in code points) and ``row_key``,
    which distinguishes different texts with the same id. Duplicate documents and items are counted once.
    """
    passages = materialize(_split_into_passages(benchmark, tolerance), "passages")
    keyed_docs = docs.select(
        _row_key(), col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    distinct_passages = passages.select("passage", "codes").distinct()
    num_blocks = max(
        1, math.ceil(distinct_passages.count() * tolerance.passage_chars / block_chars)
    )
    blocks = (
        distinct_passages.filter(pmod("passage", lit(num_blocks)) == i)
        for i in range(num_blocks)
    )
    matches = union_all(
        materialize(_search(keyed_docs, block, tolerance), "occurrences")
        for block in blocks
    )

    aggs = F.min("edits").alias("edits"), F.max("end").alias("end")
    deduped = matches.groupBy("row_key", "doc_id", "passage").agg(*aggs)
    coverage = least(count("*") / F.max("n_passages"), lit(1.0)).alias("coverage")
    return (
        deduped.join(passages.drop("codes"), "passage")
        .groupBy("row_key", "doc_id", "item_id")
        .agg(coverage, *aggs)
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the sorted leaked ``item_ids`` and their maximum ``coverage`` per row."""
    leaks = find_leaks(docs, benchmark, tolerance).groupBy("row_key")
    leaks = leaks.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
    )
    return (
        docs.select("doc_id", _row_key())
        .join(leaks, "row_key", "left")
        .select(
            "doc_id",
            col("coverage").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("coverage", lit(0.0)).alias("coverage"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop rows of ``docs`` that match a benchmark passage. An empty benchmark keeps all rows."""
    return join_keys(
        docs,
        _row_key(),
        find_leaks(docs, benchmark, tolerance).select("row_key").distinct(),
        "anti",
    )


def _row_key() -> Column:
    return xxhash64(col("doc_id").cast("long"), sanitize_text()).alias("row_key")


def _split_into_passages(benchmark: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    """Return each item's distinct passages as packed ``codes``, with their hash in ``passage``."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        normalizer = TextNormalizer()
        for batch in batches:
            rows = []
            for item_id, text in row_values(batch):
                packed = dict.fromkeys(
                    passage.tobytes()
                    for passage in tolerance.passages(normalizer.fold_one(text))
                )
                rows += [(item_id, len(packed), codes) for codes in packed]
            yield rows_to_columns(rows)

    items = benchmark.select(col("item_id").cast("long"), sanitize_text().alias("text"))
    passages = map_slices(
        items, split_batches, "item_id long, n_passages int, codes binary"
    ).distinct()
    return passages.withColumn("passage", xxhash64("codes"))


def _search(docs: DataFrame, block: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    """Find matches in ``docs`` for one block of passages."""

    def build_searcher(
        rows: list[tuple],
    ) -> tuple[TextNormalizer, PassageIndex, list[int]]:
        passages = [np.frombuffer(codes, np.uint32) for _, codes in rows]
        index = PassageIndex(
            passages,
            [tolerance.budget(len(passage)) for passage in passages],
            tolerance.q,
        )
        return TextNormalizer(), index, [passage_hash for passage_hash, _ in rows]

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            normalizer, index, passage_hashes = get_searcher()
            row_keys, doc_ids, texts = (column.to_pylist() for column in batch.columns)
            # Use a gap wider than the edit budget so that no match can span two documents.
            codes, offsets, starts = normalizer.fold(texts, gap=index.max_edits + 1)
            matches = defaultdict(list)
            for passage_idx, edits, last_pos in index.search(codes):
                row = np.searchsorted(starts, offsets[last_pos], "right") - 1
                matches[row, passage_idx].append(
                    (edits, min(offsets[last_pos] + 1 - starts[row], len(texts[row])))
                )
            yield rows_to_columns(
                (row_keys[row], doc_ids[row], passage_hashes[i], *min(hits))
                for (row, i), hits in matches.items()
            )

    rows = [tuple(row) for row in block.collect()]
    get_searcher = cache_per_worker(docs.sparkSession, build_searcher, rows)
    schema = "row_key long, doc_id long, passage long, edits int, end long"
    return map_slices(docs.filter(lit(bool(rows))), search_batches, schema)
