"""Approximate multi-pattern string matching based on the q-gram lemma (Jokinen and Ukkonen, 1991).

A passage of m characters that matches with at most k edits shares at least m + 1 - q(k + 1) q-grams with the matched
text, all on k + 1 adjacent diagonals. Shared q-grams are counted in overlapping bands of diagonals
(Rasmussen, Stoye and Myers, 2006). Only bands that reach the threshold are aligned, with no false negatives.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from kerbflow.llm.words import reduce_sliding_windows

_SPACE = ord(" ")
_HITS_AT_ONCE = 2**20
_BANDS_PER_BATCH = 2**13


class TextNormalizer:
    """Converts text to lowercase code points, collapsing each run of non-alphanumeric characters to one space."""

    def __init__(self):
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        chars = code_points.view("U1")
        self._table = np.where(
            np.strings.isalnum(chars), code_points, np.uint32(_SPACE)
        )
        for code_point in np.flatnonzero(
            np.strings.isalnum(chars) & np.strings.isupper(chars)
        ):
            self._table[code_point] = ord(chr(code_point).lower()[0])

    def fold(
        self, texts: Sequence[str], gap: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Normalize ``texts`` into one array, prefixing each with ``gap`` zeros.

        Also returns the offsets of each code point and of each text, measured before spaces are collapsed.
        """
        lengths = np.array([len(text) for text in texts], np.int64)
        starts = np.cumsum(lengths + gap) - lengths
        joined = "".join(" " * gap + text for text in texts)
        codes = self._table.take(np.frombuffer(joined.encode("utf-32-le"), np.uint32))
        codes[(starts[:, None] - np.arange(1, gap + 1)).ravel()] = 0
        keep_mask = codes != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        offsets = np.flatnonzero(keep_mask)
        return codes.take(offsets), offsets, starts

    def fold_one(self, text: str) -> np.ndarray:
        """Normalize a single text, stripping leading and trailing spaces."""
        codes, _, _ = self.fold([f"{text} "], gap=0)
        return codes[:-1]


class PassageIndex:
    """An inverted q-gram index over ``passages``: arrays of non-zero code points, each with its own edit budget."""

    def __init__(self, passages: Sequence[np.ndarray], budgets: Sequence[int], q: int):
        self.q, self.budgets = q, np.array(budgets)
        self.lengths = np.array([len(passage) for passage in passages])
        self.needed = self.lengths + 1 - q * (self.budgets + 1)
        if self.needed.min() < 1:
            raise ValueError(
                f"so many edits can destroy every shared {q}-gram of a passage"
            )
        self.max_edits = int(self.budgets.max())
        self.letters = np.zeros((len(passages), self.lengths.max()), np.uint32)
        for row, passage in zip(self.letters, passages):
            row[: len(passage)] = passage

        # A band spans two adjacent cells, so any max_edits + 1 adjacent diagonals fall within one band.
        self._cell_bits = max(self.max_edits - 1, 0).bit_length()
        passage_ids, offsets = np.nonzero(
            np.arange(self.letters.shape[1]) <= self.lengths[:, None] - q
        )
        self._slot_bits = min((16 * len(passage_ids)).bit_length(), 24)
        slots = self._slots(self.letters.ravel())[
            passage_ids * self.letters.shape[1] + offsets
        ]
        # The high 32 bits hold the passage id. Adding a text position gives the diagonal in the low 32 bits.
        self._postings = ((passage_ids << 32) + self.letters.shape[1] - offsets)[
            np.argsort(slots)
        ]
        sizes = np.bincount(slots, minlength=2**self._slot_bits)
        self._occupied = sizes > 0
        self._firsts = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)

    def search(self, text: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield the passage id, edit distance and inclusive end position of the best match in each matching band."""
        for passage_ids, diagonals in self._promising_bands(text):
            for start in range(0, len(passage_ids), _BANDS_PER_BATCH):
                batch = slice(start, start + _BANDS_PER_BATCH)
                edits, ends = self._align(text, passage_ids[batch], diagonals[batch])
                is_match = edits <= self.budgets[passage_ids[batch]]
                yield from zip(
                    passage_ids[batch][is_match].tolist(),
                    edits[is_match].tolist(),
                    ends[is_match].tolist(),
                )

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Return the hash slot of each q-gram. Collisions can only add false positives."""
        hashes = reduce_sliding_windows(
            codes,
            self.q,
            lambda left, right: (left ^ (left >> 15)) * 0x2C1B3C6D + right,
        )
        return ((hashes * 0x9E3779B1) >> (32 - self._slot_bits)).astype(np.intp)

    def _promising_bands(
        self, text: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage ids and lowest diagonals of bands that reach the threshold, per chunk of ``text``."""
        slots = self._slots(text)
        positions = np.flatnonzero(self._occupied.take(slots))
        slots = slots.take(positions)
        posting_starts = self._firsts.take(slots)
        sizes = self._firsts.take(slots + 1) - posting_starts
        hit_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
        overlap = self.letters.shape[1] + self.max_edits
        for start, end in pairwise(
            [
                *np.flatnonzero(np.diff(hit_offsets // _HITS_AT_ONCE, prepend=-1)),
                len(positions),
            ]
        ):
            # Chunks overlap by the maximum match length, so every match is fully contained in one of them.
            chunk = slice(
                start, np.searchsorted(positions, positions[end - 1] + overlap)
            )
            postings = np.repeat(
                posting_starts[chunk] - hit_offsets[chunk] + hit_offsets[start],
                sizes[chunk],
            )
            hits = self._postings.take(postings + np.arange(len(postings))) + np.repeat(
                positions[chunk], sizes[chunk]
            )
            cells, counts = np.unique(hits >> self._cell_bits, return_counts=True)
            counts[:-1] += np.where(np.diff(cells) == 1, counts[1:], 0)
            bands = (
                cells[counts >= self.needed.take(cells >> (32 - self._cell_bits))]
                << self._cell_bits
            )
            yield bands >> 32, (bands & 0xFFFFFFFF) - self.letters.shape[1]

    def _align(
        self, text: np.ndarray, passage_ids: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the banded edit distance from whole passages to any substring of ``text``, vectorized over bands.

        A match has a q-gram in its band's first cell and deviates from it by at most ``max_edits`` diagonals.
        """
        offsets = np.arange(2**self._cell_bits + 2 * self.max_edits, dtype=np.int16)[
            :, None
        ]
        min_diagonals = diagonals - self.max_edits
        lengths = self.lengths[passage_ids]
        positions = min_diagonals + np.arange(lengths.max() + len(offsets))[:, None]
        regions = np.where(
            (positions >= 0) & (positions < len(text)),
            text.take(positions, mode="clip"),
            0,
        )
        costs = np.zeros((len(offsets), len(passage_ids)), np.int16)
        for row, chars in enumerate(self.letters[passage_ids, : lengths.max()].T):
            next_costs = costs + (regions[row : row + len(offsets)] != chars)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.where(
                row < lengths,
                np.minimum.accumulate(next_costs - offsets) + offsets,
                costs,
            )
        return costs.min(axis=0), np.clip(
            min_diagonals + lengths - 1 + costs.argmin(axis=0), 0, len(text) - 1
        )
