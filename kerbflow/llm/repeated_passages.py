"""Cross-document passage deduplication, with a count-min sketch as a prefilter.

The first pass counts the sliding windows of all documents in a sketch. Each window is keyed by its *anchor*, or
minimizer: the minimum hash over its word n-grams, where n is two thirds of the window size. Identical windows have
identical anchors, so counts are never underestimated. About ten adjacent windows share an anchor, so the sketch
size and traffic are a tenth of what one hash per window would require.

The second pass groups only the candidate duplicate windows, by a 128-bit digest of their words, and finds the first
document containing each. This is a plain aggregation, so even a passage in a third of all documents is combined
map-side before the shuffle. Later exact copies of a whole text are excluded from both passes.
"""

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, first

from kerbflow.llm.count_min import SketchSize, find_candidate_duplicate_keys
from kerbflow.llm.tasks import (
    rows_to_columns,
    select_id_and_text,
    map_slices,
    row_values,
)
from kerbflow.llm.words import distinct, hash_ngrams, reduce_sliding_windows
from kerbflow.scratch import materialize


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, sketch_size: SketchSize = SketchSize()
) -> DataFrame:
    """Remove passages that also occur in an earlier document.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the remaining words joined by single spaces).

    Text is split into words on ASCII whitespace. A word is removed if it is part of ``window`` consecutive words
    that also occur in a document with a lower id; matching uses the original input. Rows with the same id are
    therefore not deduplicated against each other, and rows with a null id neither lose words nor affect other rows.
    """
    texts = select_id_and_text(docs, "binary")

    def compute_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield rows_to_columns(
                (
                    doc_id,
                    xxhash.xxh3_128_digest(text),
                    distinct(_compute_anchors(words, window)).tobytes(),
                )
                for doc_id, text in row_values(batch)
                if doc_id is not None and len(words := text.split()) >= window
            )

    def extract_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            candidate_rows = [np.empty((0, 3), np.int64)]
            for doc_id, text, original_digests, keys in row_values(batch):
                if keys and xxhash.xxh3_128_digest(text) in original_digests:
                    _, digests = _find_candidate_windows(text.split(), keys, window)
                    candidate_rows.append(
                        np.column_stack((np.full(len(digests), doc_id), digests))
                    )
            yield list(np.concatenate(candidate_rows).T)

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield rows_to_columns(
                _remove_duplicate_windows(*row, window) for row in row_values(batch)
            )

    fingerprints = map_slices(
        texts, compute_fingerprints, "doc_id long, digest binary, keys binary"
    )
    originals = fingerprints.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), first("keys").alias("keys")
    )
    originals = materialize(originals, "originals")
    metadata_rows = find_candidate_duplicate_keys(originals, sketch_size).unionByName(
        originals.drop("keys"), allowMissingColumns=True
    )
    agg_exprs = collect_list("digest").alias("originals"), collect_list("key").alias(
        "keys"
    )
    doc_metadata = metadata_rows.groupBy("doc_id").agg(*agg_exprs)

    # Both consumers of this DataFrame reuse the same shuffle of the texts.
    with_metadata = texts.join(doc_metadata, "doc_id", "left")
    candidates = map_slices(
        with_metadata, extract_candidates, "doc_id long, high long, low long"
    )
    first_seen = candidates.groupBy("high", "low").agg(F.min("doc_id").alias("doc_id"))
    first_seen_by_doc = first_seen.groupBy("doc_id").agg(
        collect_list("low").alias("owned")
    )
    with_first_seen = with_metadata.join(first_seen_by_doc, "doc_id", "left")
    return map_slices(
        with_first_seen,
        deduplicate,
        "doc_id long, n_words long, n_removed long, text string",
    )


def _compute_anchors(words: list[bytes], window: int) -> np.ndarray:
    """Return the anchor (minimum n-gram hash) of each sliding window over ``words``."""
    ngram_size = max(1, window * 2 // 3)
    return reduce_sliding_windows(
        hash_ngrams(words, ngram_size), window - ngram_size + 1, np.minimum
    )


def _find_candidate_windows(
    words: list[bytes], keys: list[int], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and digest (as two 64-bit halves) of each window whose anchor is in ``keys``."""
    starts = np.flatnonzero(
        np.isin(_compute_anchors(words, window).view(np.int64), keys)
    )
    joined = b" ".join(words)
    offsets = np.concatenate(
        ([0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1))
    )
    spans = zip(offsets[starts].tolist(), (offsets[starts + window] - 1).tolist())
    digests = b"".join(
        [xxhash.xxh3_128_digest(joined[start:end]) for start, end in spans]
    )
    return starts, np.frombuffer(digests, np.int64).reshape(-1, 2)


def _remove_duplicate_windows(
    doc_id: int | None,
    text: bytes,
    original_digests: list | None,
    keys: list | None,
    first_seen: list | None,
    window: int,
) -> tuple:
    """Build one document's output row, removing candidate windows unless they first occur in this document."""
    remaining = words = text.split()
    if doc_id is not None and len(words) >= window:
        if xxhash.xxh3_128_digest(text) not in (original_digests or ()):
            remaining = []
        elif keys:
            starts, digests = _find_candidate_windows(words, keys, window)
            dup_starts = starts[~np.isin(digests[:, 1], first_seen or [])]
            deltas = np.bincount(dup_starts, minlength=len(words) + 1) - np.bincount(
                dup_starts + window, minlength=len(words) + 1
            )
            remaining = list(compress(words, (np.cumsum(deltas) == 0).tolist()))
    return doc_id, len(words), len(words) - len(remaining), b" ".join(remaining)
