"""Word tokenization and n-gram hashing."""

import re
from collections.abc import Callable, Sequence

import numpy as np
import xxhash

WORD_PATTERN = re.compile(r"[^\W_]+")


def tokenize_words(text: str) -> list[str]:
    """Split ``text`` into lowercase alphanumeric tokens."""
    return WORD_PATTERN.findall(text.lower())


def hash_ngrams(words: Sequence[bytes | str], n: int) -> np.ndarray:
    """Return a 64-bit hash of each word n-gram, in order."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return reduce_sliding_windows(
        hashes, n, lambda left, right: mix_hashes(left) + right
    )


def reduce_sliding_windows(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values in about log2(window_size) passes.

    ``combine`` receives the partial aggregates of a window's prefix and suffix, which may overlap.
    """
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = (hashes ^ (hashes >> 32)) * 0x9E3779B97F4A7C15
    return mixed ^ (mixed >> 29)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct ``values``. On short arrays this is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return np.concatenate(
        (sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]])
    )
