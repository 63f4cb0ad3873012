"""Circulant MinHash (Li and Li, 2022): signatures of any length from two permutations.

The first permutation maps shingles to positions in a circular array. The second assigns a value to each position.
Coordinate k of a signature is the minimum value at the set's positions after a circular shift by k. All coordinates
for a shingle can therefore be read from one contiguous slice of memory, avoiding hundreds of hash evaluations.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from kerbflow.llm.tasks import (
    rows_to_columns,
    select_id_and_text,
    map_slices,
    cache_per_worker,
    row_values,
)
from kerbflow.llm.words import distinct, hash_ngrams, mix_hashes

_RING_BITS = 20
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are near duplicates, and how they are searched for.

    Words are runs of anything but ASCII white space, with A to Z in lower case. A text's set holds its distinct runs
    of ``shingle_words`` words. Fewer words than that make one shingle, and no words an empty set, which resembles
    nothing. Sets are linked if their intersection has at least ``percent`` per cent of the size of their union.

    A link is found if two of the ``bands`` of ``rows`` coordinates agree. With the defaults, about one in eight
    million pairs is missed at exactly 80 per cent, and practically none from 85.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    rows: int = 5
    seed: int = 0

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the set of word shingles in UTF-8 encoded ``text``."""
        words = text.lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles of ``text`` as sorted 64-bit hashes."""
        words = text.lower().split()
        return distinct(hash_ngrams(words, min(self.shingle_words, len(words))))

    def links(self, intersection_size, left_size, right_size):
        """Return whether two non-empty sets meet the Jaccard similarity threshold. Accepts scalars or arrays."""
        return 100 * intersection_size >= self.percent * (
            left_size + right_size - intersection_size
        )


class CirculantMinHash:
    """Computes MinHash signatures of ``length`` coordinates from two seeded permutations."""

    def __init__(self, length: int, seed: int = 0):
        rng = np.random.RandomState(seed)
        self.scatter = rng.permutation(2**_RING_BITS).astype(np.int32)
        self.values = rng.permutation(2**_RING_BITS).astype(np.int32)
        ring = np.concatenate((self.values, self.values[: length - 1]))
        self._turns = np.lib.stride_tricks.sliding_window_view(ring, length)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a non-empty set of 64-bit hashes."""
        positions = self.scatter[(hashes >> (64 - _RING_BITS)).astype(np.intp)]
        starts = range(0, len(positions), _SHINGLE_BATCH_SIZE)
        return np.min(
            [
                self._turns[positions[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0)
                for start in starts
            ],
            axis=0,
        )


def compute_band_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, a 128-bit shingle set ``digest``, and ``buckets`` with one LSH key per band.

    ``digest`` and ``buckets`` are null for documents with no shingles.
    """
    length = config.bands * config.rows
    get_hasher = cache_per_worker(
        docs.sparkSession, lambda seed: CirculantMinHash(length, seed), config.seed
    )

    def hash_document(doc_id: int, text: bytes) -> tuple:
        hashes = config.shingle_hashes(text)
        if not len(hashes):
            return doc_id, 0, None, None
        band_keys = np.arange(1, config.bands + 1, dtype=np.uint64)
        for coordinates in (
            get_hasher().signature(hashes).astype(np.uint64).reshape(config.rows, -1)
        ):
            band_keys = mix_hashes(band_keys) + coordinates
        return (
            doc_id,
            len(hashes),
            xxhash.xxh3_128_digest(hashes),
            band_keys.view(np.int64),
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield rows_to_columns(hash_document(*row) for row in row_values(batch))

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    return map_slices(select_id_and_text(docs, "binary"), process_batches, schema)
