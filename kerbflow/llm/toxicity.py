"""Toxicity classification based on compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary (non-toxic) text. A document is split into
short windows and each is compressed with both. A window's *gain* is the number of bytes saved by the toxic dictionary.
The rates of windows whose gain reaches each of several thresholds are calibrated into a probability.

Toxic documents consist almost entirely of ordinary words, so dictionaries of each class's most frequent segments
differ only by noise. Training is therefore contrastive. The toxic dictionary holds the words and stems that are
significantly more frequent in toxic text. The ordinary dictionary holds their longest substrings that also occur
in ordinary text (for example, "class" shares a substring with an insult). The ordinary dictionary is appended to the
toxic one, so non-toxic text compresses to exactly the same length with both, and the gain is the conditional
distance C(window | ordinary) - C(window | toxic, ordinary).
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import takewhile

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from kerbflow.llm.logistic import fit_logistic, sigmoid
from kerbflow.llm.selection import SampleLimit, fetch_texts, sampling_columns
from kerbflow.llm.tasks import sanitize_text
from kerbflow.llm.words import distinct, hash_ngrams, tokenize_words
from kerbflow.scratch import materialized

# Per-class limit on the labelled texts collected for training.
TRAINING_SAMPLE = SampleLimit(max_texts=3_000, max_bytes=12 * 2**20)

# Windows this short are not entropy coded, so each additional matched byte saves a full byte.
WINDOW_WORDS = 6
GAIN_THRESHOLDS = (1, 2, 3, 5)
# Use the maximum rate over passages of this many windows, so a long text cannot dilute a toxic passage.
PASSAGE_WINDOWS = 100

# Minimum toxic-to-ordinary frequency ratio and log-likelihood ratio for a fragment to count as toxic.
_MIN_RATE_RATIO, _MIN_EVIDENCE = 8, 9
_MAX_FRAGMENTS = 2_000
_FRAGMENT_LENGTHS = range(4, 21)

# These bytes never occur in UTF-8. The separator delimits dictionary entries. The padding makes every window
# compressible; otherwise zstandard would store a window with few matches uncompressed, hiding those matches.
_SEPARATOR = b"\xff"
_PADDING = b"\xfe" * 32


@dataclass(frozen=True)
class ToxicityModel:
    """The two dictionaries and the logistic weights: an intercept, then one per entry in :data:`GAIN_THRESHOLDS`."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    weights: tuple[float, ...]

    def score(self, column: str = "text") -> Column:
        """Return the probability that the text in ``column`` is toxic. Null or empty text is scored with no gain."""

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            extract_features = _build_feature_extractor(
                self.toxic_dictionary, self.ordinary_dictionary
            )
            weights = np.array(self.weights)
            for texts in batches:
                yield pa.array(
                    sigmoid(
                        np.array(
                            [extract_features(text.as_py()) @ weights for text in texts]
                        )
                    ),
                    pa.float64(),
                )

        return arrow_udf(score_batches, "double")(sanitize_text(column))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, sample_limit: SampleLimit = TRAINING_SAMPLE
) -> ToxicityModel:
    """Train a model on the ``docs`` labelled 1 or 0 in ``labels`` (``doc_id``, ``toxic``).

    Each class is sampled up to ``sample_limit`` and weighted by its share of all labelled rows. Other label values
    are ignored, and conflicting labels resolve to toxic. Without toxic examples, all scores are below 0.5.
    """
    valid_labels_df = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    with materialized(
        docs.select("doc_id", *sampling_columns()).join(valid_labels_df, "doc_id"),
        "labelled",
    ) as labelled_df:
        class_sizes = Counter(dict(labelled_df.groupBy("toxic").count().collect()))
        label_by_hash = {
            text_hash: label
            for label in (0, 1)
            for text_hash in sample_limit.draw(
                labelled_df.filter(col("toxic") == label)
            )
        }
    examples = _drop_near_duplicates(
        [
            (text, label_by_hash[text_hash])
            for text_hash, text in fetch_texts(docs, label_by_hash).items()
        ]
    )

    toxic_dictionary, ordinary_dictionary = _train_dictionaries(examples)
    extract_features = _build_feature_extractor(toxic_dictionary, ordinary_dictionary)
    sample_sizes = Counter(label for _, label in examples)
    prior = np.array([-3.0] + [1.0] * len(GAIN_THRESHOLDS))
    weights = fit_logistic(
        np.array([extract_features(text) for text, _ in examples]).reshape(
            -1, len(prior)
        ),
        np.array([label for _, label in examples]),
        np.array(
            [
                class_sizes[label]
                / class_sizes.total()
                * len(examples)
                / sample_sizes[label]
                for _, label in examples
            ]
        ),
        prior,
        penalty=0.05,
    )
    return ToxicityModel(toxic_dictionary, ordinary_dictionary, tuple(weights.tolist()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0)."""
    scored_df = docs.select("doc_id", model.score().alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``."""
    return docs.filter(model.score() < threshold)


def _build_feature_extractor(
    toxic_dictionary: bytes, ordinary_dictionary: bytes
) -> Callable[[str], np.ndarray]:
    """Return a function mapping text to features: a constant 1 and the log-scaled window rate per gain threshold."""
    toxic_compressor = _build_compressor(toxic_dictionary)
    ordinary_compressor = _build_compressor(ordinary_dictionary)

    def extract_features(text: str) -> np.ndarray:
        words = tokenize_words(text)
        # Deduplicate windows so that a spurious match in a repeated line counts only once.
        phrases = [
            "  ".join(words[start : start + WINDOW_WORDS])
            for start in range(0, len(words), WINDOW_WORDS)
        ]
        windows = [
            f"  {phrase} ".encode() + _PADDING for phrase in dict.fromkeys(phrases)
        ]
        gains = np.array(
            [
                len(ordinary_compressor.compress(window))
                - len(toxic_compressor.compress(window))
                for window in windows
            ]
        )
        cumulative_hits = np.cumulative_sum(
            gains[:, None] >= GAIN_THRESHOLDS, axis=0, include_initial=True
        )
        passage_size = min(PASSAGE_WINDOWS, len(windows))
        max_hits = (
            cumulative_hits[passage_size:]
            - cumulative_hits[: len(cumulative_hits) - passage_size]
        ).max(axis=0)
        hits_per_100_words = 100 * max_hits / (WINDOW_WORDS * passage_size + 50)
        return np.concatenate(([1.0], np.log1p(hits_per_100_words)))

    return extract_features


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=20,
        hash_log=14,
        chain_log=14,
        search_log=5,
        min_match=4,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _drop_near_duplicates(examples: Sequence[tuple[str, int]]) -> list[tuple[str, int]]:
    """Keep one example per group of near-duplicates, whose words would otherwise all look typical of their class."""
    deduplicated, seen = [], set()
    for text, label in examples:
        sketch = {
            (label, ngram_hash)
            for ngram_hash in distinct(hash_ngrams(tokenize_words(text), 4))[
                :12
            ].tolist()
        }
        if 2 * len(sketch & seen) < max(len(sketch), 1):
            deduplicated.append((text, label))
        seen |= sketch
    return deduplicated


def _train_dictionaries(examples: Sequence[tuple[str, int]]) -> tuple[bytes, bytes]:
    toxic_words, ordinary_words = Counter(), Counter()
    for text, label in examples:
        (toxic_words if label else ordinary_words).update(set(tokenize_words(text)))
    fragments = _select_toxic_fragments(toxic_words, ordinary_words)
    ordinary_text = "".join(
        padded
        for word in ordinary_words
        if not (padded := f" {word} ").startswith(fragments)
    )
    toxic_entries, ordinary_text = [
        fragment.encode() for fragment in fragments
    ], ordinary_text.encode()
    ordinary_entries = list(
        dict.fromkeys(
            substring
            for fragment in toxic_entries
            for substring in _maximal_common_substrings(fragment, ordinary_text)
        )
    )
    return tuple(
        _SEPARATOR.join([b"", *entries, 8 * _SEPARATOR])
        for entries in (toxic_entries + ordinary_entries, ordinary_entries)
    )


def _select_toxic_fragments(
    toxic_words: Counter, ordinary_words: Counter
) -> tuple[str, ...]:
    """Select the word prefixes and space-padded words that best predict toxicity. None is a prefix of another."""
    toxic_counts = Counter()
    ordinary_counts = Counter()
    for word, count in toxic_words.items():
        for fragment in _word_prefixes(word):
            toxic_counts[fragment] += count
    for word, count in ordinary_words.items():
        for fragment in takewhile(toxic_counts.__contains__, _word_prefixes(word)):
            ordinary_counts[fragment] += count

    toxic_share = (toxic_words.total() + 1) / (
        toxic_words.total() + ordinary_words.total() + 2
    )
    candidates = []
    for fragment, n_toxic in toxic_counts.items():
        n_ordinary = ordinary_counts[fragment]
        if n_toxic / toxic_share >= _MIN_RATE_RATIO * n_ordinary / (1 - toxic_share):
            class_stats = (n_toxic, toxic_share), (n_ordinary, 1 - toxic_share)
            log_likelihood_ratio = sum(
                count * math.log(count / (n_toxic + n_ordinary) / expected_share)
                for count, expected_share in class_stats
                if count
            )
            if log_likelihood_ratio >= _MIN_EVIDENCE:
                candidates.append((log_likelihood_ratio, len(fragment), fragment))

    selected = []
    for _, _, fragment in sorted(candidates, reverse=True):
        if len(selected) < _MAX_FRAGMENTS and not any(
            map(partial(_either_is_prefix, fragment), selected)
        ):
            selected.append(fragment)
    return tuple(selected)


def _either_is_prefix(one: str, other: str) -> bool:
    return one.startswith(other) or other.startswith(one)


def _word_prefixes(word: str) -> Iterator[str]:
    padded = f" {word} "
    return (padded[:length] for length in _FRAGMENT_LENGTHS if length <= len(padded))


def _maximal_common_substrings(fragment: bytes, text: bytes) -> list[bytes]:
    """Return the proper substrings of ``fragment`` that occur in ``text`` and are not contained in a longer match."""
    matches = []
    for length in range(len(fragment) - 1, 1, -1):
        for start in range(len(fragment) - length + 1):
            substring = fragment[start : start + length]
            if not any(substring in longer for longer in matches) and substring in text:
                matches.append(substring)
    return matches
