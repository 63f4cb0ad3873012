"""Homomorphic fingerprints of a text's paragraph multiset (based on Bellare and Micciancio, 1997).

Each paragraph (non-empty line) is hashed to a wide vector of 16-bit lanes. A fingerprint is the sum of these vectors
modulo 2**16. It is therefore independent of paragraph order and can be updated incrementally by adding or subtracting
a paragraph's vector. The fingerprint of a collection is the sum of its document fingerprints.

The first half of a vector is the paragraph's SHAKE-128 hash, used for equality checks. The second half is a similarity
sketch in which each word bigram adds 1 or -1 to one lane, approximately preserving cosine similarity.

Null or empty text has an all-zero fingerprint, and a null fingerprint is treated as all zeros.
"""

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, pmod, xxhash64

from kerbflow.llm.tasks import (
    BoundedCache,
    rows_to_columns,
    select_id_and_text,
    map_slices,
    row_values,
    sanitize_text,
)
from kerbflow.llm.words import hash_ngrams, mix_hashes

HALF_LANES = 128
_LANE = np.dtype("<u2")
_EMPTY = bytes(2 * HALF_LANES * _LANE.itemsize)
# Sentinel token that separates paragraphs. The 0xFF byte never occurs in valid UTF-8.
_BOUNDARY_MARKER = b" \xff "
_NUM_SALTS = 256


def compute_fingerprint(paragraphs: Iterable[bytes]) -> np.ndarray:
    """Return the sum of the hash vectors of UTF-8 encoded ``paragraphs``."""
    paragraphs = list(paragraphs)
    digests = b"".join(
        [
            hashlib.shake_128(paragraph).digest(HALF_LANES * _LANE.itemsize)
            for paragraph in paragraphs
        ]
    )
    digest_sum = (
        np.frombuffer(digests, _LANE).reshape(-1, HALF_LANES).sum(axis=0, dtype=_LANE)
    )
    bigrams = hash_ngrams(_BOUNDARY_MARKER.join([b"", *paragraphs, b""]).split(), 2)
    counts = np.bincount(
        (mix_hashes(bigrams) & (2 * HALF_LANES - 1)).astype(np.intp),
        minlength=2 * HALF_LANES,
    )
    return np.concatenate(
        (digest_sum, (counts[:HALF_LANES] - counts[HALF_LANES:]).astype(_LANE))
    )


def split_paragraphs(text: bytes) -> list[bytes]:
    """Return the non-empty lines of ``text``."""
    return [line for line in text.split(b"\n") if line]


def apply_text_edit(
    old_fingerprint: np.ndarray, old_text: bytes, new_text: bytes
) -> np.ndarray:
    """Compute the fingerprint of ``new_text`` incrementally, hashing only inserted and deleted paragraphs."""
    old = Counter(split_paragraphs(old_text))
    new = Counter(split_paragraphs(new_text))
    return (
        old_fingerprint
        - compute_fingerprint((old - new).elements())
        + compute_fingerprint((new - old).elements())
    )


def fingerprint_similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Return 1 for equal fingerprints, otherwise the estimated cosine similarity of their word bigrams in [0, 1)."""
    if np.array_equal(left, right):
        return 1.0
    left_vec, right_vec = (
        lanes[HALF_LANES:].view("<i2").astype(float) for lanes in (left, right)
    )
    cosine = (
        left_vec
        @ right_vec
        / max(np.sqrt((left_vec @ left_vec) * (right_vec @ right_vec)), 1)
    )
    return float(min(max(cosine, 0), 0.999_999))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the binary ``fingerprint`` for each document."""
    insert_exprs = (
        "doc_id",
        "NULL AS fingerprint",
        "text AS inserted",
        "NULL AS deleted",
    )
    return update_fingerprints(select_id_and_text(docs).selectExpr(*insert_exprs))


def update_fingerprints(changes: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the updated ``fingerprint`` without re-reading the documents.

    ``changes`` has ``doc_id``, the old ``fingerprint``, and text columns of ``inserted`` and ``deleted`` paragraphs.
    Deleting a paragraph that is not present gives it a negative count, which a later insertion cancels out.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield rows_to_columns(
                (
                    doc_id,
                    (
                        np.frombuffer(old, _LANE)
                        + _fingerprint_text(inserted)
                        - _fingerprint_text(deleted)
                    ).tobytes(),
                )
                for doc_id, old, inserted, deleted in row_values(batch)
            )

    input_df = changes.select(
        col("doc_id").cast("long"),
        _fingerprint_or_empty(),
        *_cast_to_binary("inserted", "deleted"),
    )
    return map_slices(input_df, process_batches, "doc_id long, fingerprint binary")


def compare_revisions(revisions: DataFrame) -> DataFrame:
    """Compute each document's similarity to its edited version and to another text.

    ``revisions`` has ``doc_id``, ``text``, ``edited_text`` and ``other_text``. The result has ``doc_id``, ``n_chars``,
    ``edited_text``, ``fingerprint``, ``edited_fingerprint``, and the similarities ``near_edited`` and ``near_other``.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            rows = []
            cache = BoundedCache(
                _fingerprint_text,
                max_entries=2 * batch.num_rows,
                max_key_length=batch.nbytes,
            )
            for doc_id, n_chars, text, edited_text, other_text in row_values(batch):
                original = cache[text]
                edited = apply_text_edit(original, text, edited_text)
                similarities = fingerprint_similarity(
                    original, edited
                ), fingerprint_similarity(original, cache[other_text])
                rows.append(
                    (
                        doc_id,
                        n_chars,
                        edited_text,
                        original.tobytes(),
                        edited.tobytes(),
                        *similarities,
                    )
                )
            yield rows_to_columns(rows)

    text_cols = _cast_to_binary("text", "edited_text", "other_text")
    return map_slices(
        revisions.select(
            col("doc_id").cast("long"),
            length(sanitize_text()).alias("n_chars"),
            *text_cols,
        ),
        process_batches,
        "doc_id long, n_chars long, edited_text string, fingerprint binary, edited_fingerprint binary, "
        "near_edited double, near_other double",
    )


def sum_fingerprints(df: DataFrame, key_col: str) -> DataFrame:
    """Sum ``fingerprint`` grouped by ``key_col``, which is returned as a string column.

    Equal sums mean two collections have the same paragraphs, regardless of how they are split into documents. To
    handle skewed keys, sums are aggregated per batch, then per salted key, and finally per key.
    """

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            totals = defaultdict(int)
            for key, lanes in row_values(batch):
                totals[key] = totals[key] + np.frombuffer(lanes, _LANE)
            yield rows_to_columns(
                (key, total.tobytes()) for key, total in totals.items()
            )

    def sum_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(lanes, _LANE)
            for batch in batches
            for lanes in batch["fingerprint"].to_pylist()
        )
        yield pa.record_batch(
            {
                "key": pa.array([key[0].as_py()], pa.string()),
                "fingerprint": [total.tobytes()],
            }
        )

    schema = "key string, fingerprint binary"
    partial_sums = map_slices(
        df.select(col(key_col).cast("string").alias("key"), _fingerprint_or_empty()),
        sum_batches,
        schema,
        2**23,
    )
    salted = partial_sums.withColumn(
        "salt", pmod(xxhash64("fingerprint"), lit(_NUM_SALTS))
    ).groupBy("key", "salt")
    totals_df = (
        salted.applyInArrow(sum_group, schema)
        .groupBy("key")
        .applyInArrow(sum_group, schema)
    )
    return totals_df.toDF(key_col, "fingerprint")


def _fingerprint_text(text: bytes) -> np.ndarray:
    return (
        compute_fingerprint(split_paragraphs(text))
        if text
        else np.frombuffer(_EMPTY, _LANE)
    )


def _fingerprint_or_empty() -> Column:
    return coalesce(col("fingerprint").cast("binary"), lit(_EMPTY)).alias("fingerprint")


def _cast_to_binary(*columns: str) -> list[Column]:
    return [sanitize_text(column).cast("binary").alias(column) for column in columns]
