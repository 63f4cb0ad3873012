"""Byte-level byte-pair encoding (BPE) as a monoid, evaluated by tree reduction.

Encodings of byte strings form a monoid: joining two encodings gives the encoding of the concatenated strings. Each
half of a string is therefore encoded recursively, and each join re-encodes only a window around the boundary.

The window size relies on this property (cf. Berglund and van der Merwe, 2023): a token sequence is the encoding of
its bytes if and only if every adjacent pair is the encoding of that pair's bytes. This holds because, until a merge
crosses the boundary between two adjacent tokens, the merges within them are the same as for the pair in isolation.
If a re-encoded window keeps its first and last tokens, every pair inside it, outside it and across its edges comes
from a valid encoding, so no token outside it can change. Otherwise the window doubles on the side that changed.

Decoding is the inverse homomorphism: each half is decoded recursively and the bytes are concatenated.
"""

import base64
import heapq
from array import array
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from kerbflow.llm.tasks import (
    BoundedCache,
    select_id_and_text,
    map_slices,
    cache_per_worker,
)

# Pre-tokenizes text into independently encoded pieces: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Tokens = tuple[int, ...]


def load_ranks(path: str) -> dict[bytes, int]:
    """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
    lines = Path(path).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in lines if line)
    }


class TreeCodec:
    """BPE encoder and decoder. ``ranks`` must contain all 256 single bytes. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._split = regex.compile(pattern).findall
        self._spelling = {rank: token for token, rank in ranks.items()}
        self._pieces = BoundedCache(self._encode_piece, max_entries=690_000)
        self._halves = BoundedCache(self.reduce, max_entries=170_000)
        self._windows = BoundedCache(self.merge, max_entries=170_000)

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` as token ids. Tokens never span pieces, so the piece encodings are simply concatenated."""
        return np.frombuffer(
            b"".join(map(self._pieces.__getitem__, self._split(text))), np.int32
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode ``ids`` to bytes. Raises ``KeyError`` for an unknown id."""
        if len(ids) <= 1_024:
            return self._spell(ids.tolist())
        return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])

    def reduce(self, data: bytes) -> Tokens:
        """Encode ``data`` by recursively encoding each half and joining the results."""
        if len(data) <= 2:
            return self._windows[data]
        return self.join(
            self._halves[data[: len(data) // 2]], self._halves[data[len(data) // 2 :]]
        )

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes."""
        if not left or not right:
            return left + right
        left_width = right_width = 1
        while True:
            window = left[-left_width:] + right[:right_width]
            reencoded = self._windows[self._spell(window)]
            left_stable = left_width >= len(left) or reencoded[0] == window[0]
            right_stable = right_width >= len(right) or reencoded[-1] == window[-1]
            if left_stable and right_stable:
                return left[:-left_width] + reencoded + right[right_width:]
            left_width *= 1 if left_stable else 2
            right_width *= 1 if right_stable else 2

    def merge(self, data: bytes) -> Tokens:
        """Encode a window by repeatedly merging the lowest-ranked adjacent pair, taking the leftmost on ties."""
        get_rank, size = self._ranks.get, len(data)
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        pairs = (
            (get_rank(data[start : start + 2]), start, start + 1, start + 2)
            for start in range(size - 1)
        )
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                if (
                    start
                    and (rank := get_rank(data[prev_starts[start] : end])) is not None
                ):
                    heapq.heappush(heap, (rank, prev_starts[start], start, end))
                if (
                    end < size
                    and (rank := get_rank(data[start : ends[end]])) is not None
                ):
                    heapq.heappush(heap, (rank, start, end, ends[end]))
        return tuple(
            [
                self._ranks[data[start : ends[start]]]
                for start in range(size)
                if ends[start]
            ]
        )

    def _encode_piece(self, piece: str) -> bytes:
        # A piece found in the vocabulary is emitted as a single token, even if no merge sequence would produce it.
        data = piece.encode()
        return array(
            "i", [self._ranks[data]] if data in self._ranks else self.reduce(data)
        ).tobytes()

    def _spell(self, tokens: Tokens) -> bytes:
        return b"".join(map(self._spelling.__getitem__, tokens))


def encode_documents(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids``, without special tokens. Null or empty text gives an empty array.

    If ``round_trip`` is set, the ids are also decoded in the same task into the binary column ``decoded``.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, lambda vocab: TreeCodec(vocab, pattern), dict(ranks)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            columns = [
                batch["doc_id"],
                [get_codec().encode(text) for text in batch["text"].to_pylist()],
            ]
            yield (
                [*columns, [get_codec().decode(ids) for ids in columns[1]]]
                if round_trip
                else columns
            )

    schema = "doc_id long, ids array<int>" + (", decoded binary" if round_trip else "")
    return map_slices(select_id_and_text(docs), encode_batches, schema)


def decode_documents(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` bytes of ``ids``. Null gives empty bytes; an unknown id fails the job."""
    get_codec = cache_per_worker(encoded.sparkSession, TreeCodec, dict(ranks))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [
                batch["doc_id"],
                [get_codec().decode(ids.values.to_numpy()) for ids in batch["ids"]],
            ]

    ids_df = encoded.selectExpr(
        "CAST(doc_id AS long)", "CAST(coalesce(ids, array()) AS array<int>) AS ids"
    )
    return map_slices(ids_df, decode_batches, "doc_id long, decoded binary")
