"""License detection using conditional compression.

A candidate block is the text around keywords such as "license" or "copyright". It is compressed once without a
dictionary, and once with each template as a raw zstandard dictionary. The templates that compress it best are aligned
with it word by word, and a match is confirmed if there are few differences. The matched words are removed and the rest
of the block is searched again, so a block may yield several licenses.

Matching ignores case, punctuation, comment markers and line breaks.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from heapq import nlargest
from itertools import pairwise

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, sort_array, when

from kerbflow.llm.license_templates import CUE_PATTERN, DECISIVE_WORDS, TEMPLATES
from kerbflow.llm.tasks import map_slices, sanitize_text

# Treat a version number as a single word.
_WORD = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
# Characters of context to include on each side of a keyword match.
_CONTEXT_RADIUS = 320
_MAX_CANDIDATES = 6
_PADDING = bytes(32)

_FINDING_SCHEMA = (
    "struct<license string, start long, end long, verdict string, similarity double, saved_bytes int, "
    "differences array<struct<expected string, found string>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    cues: str = CUE_PATTERN,
    min_similarity: float = 0.85,
) -> DataFrame:
    """Detect licenses and return ``doc_id``, the sorted names in ``licenses``, and ``findings`` in text order.

    ``templates`` holds (license name, template text) pairs, and ``cues`` is a regex that locates candidate blocks.
    Each finding has ``license``, ``start`` and ``end`` offsets in code points, ``saved_bytes``, ``differences`` and
    ``similarity`` (1 minus the fraction of differing words). Its ``verdict`` is "exact", "variant", or "altered" if
    a word in ``DECISIVE_WORDS`` or a version number differs. Ties go to the first template listed. Null or empty
    text produces two empty arrays.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        scanner = LicenseScanner(templates, cues, min_similarity)
        for batch in batches:
            yield [
                batch["doc_id"],
                [
                    scanner.scan(text) if text else []
                    for text in batch["text"].to_pylist()
                ],
            ]

    # Prefilter in the JVM so that only texts with a keyword match are sent to Python workers.
    candidate_text = when(sanitize_text().rlike(f"(?i){cues}"), sanitize_text())
    input_df = docs.select(col("doc_id").cast("long"), candidate_text.alias("text"))
    findings_df = map_slices(
        input_df, process_batches, f"doc_id long, findings array<{_FINDING_SCHEMA}>"
    )
    return findings_df.select(
        "doc_id",
        sort_array(array_distinct("findings.license")).alias("licenses"),
        "findings",
    )


@dataclass(frozen=True)
class _Alignment:
    """Alignment of a template with a block's words from ``first`` to ``last`` (exclusive)."""

    first: int
    last: int
    cost: int
    differences: list[tuple[list[str], list[str]]]

    def verdict(self) -> str:
        changed = {
            word
            for expected, found in self.differences
            for word in set(expected) ^ set(found)
        }
        number_changed = any(
            word[0].isdigit() for expected, _ in self.differences for word in expected
        )
        return (
            "altered"
            if number_changed or changed & DECISIVE_WORDS
            else "variant" if self.differences else "exact"
        )


class LicenseScanner:
    """Scans text for licenses using one dictionary compressor per template."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], cues: str, min_similarity: float
    ):
        self._names = [name for name, _ in templates]
        self._wordings = [
            _normalize_words(_WORD.findall(template)) for _, template in templates
        ]
        self._unaided, *self._aided = (
            _build_compressor(words) for words in ([], *self._wordings)
        )
        self._own_savings = [
            self._savings(words)[i] for i, words in enumerate(self._wordings)
        ]
        self._cues = re.compile(cues, re.IGNORECASE)
        self._min_similarity = min_similarity
        self._longest = 2 * max(map(len, self._wordings), default=1)

    def scan(self, text: str) -> list[tuple]:
        """Return the findings in ``text``, dropping any whose span is contained in another."""
        findings = [
            finding for block in self._blocks(text) for finding in self._search(block)
        ]
        deduplicated = []
        for finding in sorted(findings, key=lambda finding: (finding[1], -finding[2])):
            if not deduplicated or finding[2] > deduplicated[-1][2]:
                deduplicated.append(finding)
        return deduplicated

    def _blocks(self, text: str) -> Iterator[list[re.Match]]:
        """Yield word blocks around keyword matches. Long spans are split with an overlap longer than any template."""
        spans = []
        for match in self._cues.finditer(text):
            if spans and match.start() - _CONTEXT_RADIUS <= spans[-1][1]:
                spans[-1][1] = match.end() + _CONTEXT_RADIUS
            else:
                spans.append(
                    [
                        max(match.start() - _CONTEXT_RADIUS, 0),
                        match.end() + _CONTEXT_RADIUS,
                    ]
                )
        for start, end in spans:
            words = list(_WORD.finditer(text, start, end))
            for offset in range(0, max(len(words) - self._longest, 1), self._longest):
                yield words[offset : offset + 2 * self._longest]

    def _search(self, block: list[re.Match]) -> Iterator[tuple]:
        pending = [block]
        while pending:
            matches = pending.pop()
            words = _normalize_words(match[0] for match in matches)
            if not self._cues.search(" ".join(words)) or not (
                best := self._best(words)
            ):
                continue
            template_idx, saved_bytes, alignment = best
            span = matches[alignment.first].start(), matches[alignment.last - 1].end()
            differences = [
                (" ".join(expected), " ".join(found))
                for expected, found in alignment.differences
            ]
            similarity = 1 - alignment.cost / len(self._wordings[template_idx])
            yield self._names[
                template_idx
            ], *span, alignment.verdict(), similarity, saved_bytes, differences
            pending += [matches[: alignment.first], matches[alignment.last :]]

    def _best(self, words: list[str]) -> tuple[int, int, _Alignment] | None:
        """Return the index, bytes saved and alignment of the best-matching template, or ``None`` if none qualifies."""
        savings = self._savings(words)
        # Rank both by absolute savings, which favor long templates, and relative to each one's savings on its own text.
        ratios = [
            saved / max(self_savings, 1)
            for saved, self_savings in zip(savings, self._own_savings)
        ]
        candidates = [i for i, ratio in enumerate(ratios) if ratio >= 0.4]
        top_candidates = {
            i
            for scores in (savings, ratios)
            for i in nlargest(_MAX_CANDIDATES, candidates, scores.__getitem__)
        }
        confirmed = []
        for i in sorted(top_candidates):
            template = self._wordings[i]
            if (alignment := _align(template, words)) and 1 - alignment.cost / len(
                template
            ) >= self._min_similarity:
                confirmed.append(
                    (len(template) - 2 * alignment.cost, i, savings[i], alignment)
                )
        return max(confirmed, key=lambda entry: entry[0])[1:] if confirmed else None

    def _savings(self, words: list[str]) -> list[int]:
        data = _PADDING + _encode_words(words) + _PADDING
        baseline_size = len(self._unaided.compress(data))
        return [
            baseline_size - len(compressor.compress(data)) for compressor in self._aided
        ]


def _normalize_words(words: Iterable[str]) -> list[str]:
    return [word.lower().replace("licence", "license") for word in words]


def _encode_words(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _build_compressor(words: list[str]) -> zstandard.ZstdCompressor:
    # These parameters disable literal compression, so savings do not depend on the entropy of the unmatched text.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        window_log=17,
        hash_log=12,
        min_match=5,
    )
    dictionary = zstandard.ZstdCompressionDict(
        _encode_words(words) + _PADDING, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _align(template: list[str], words: list[str]) -> _Alignment | None:
    """Diff ``template`` against the window of ``words`` around their longest match. Return ``None`` if no match."""
    anchor = SequenceMatcher(None, template, words, autojunk=False).find_longest_match()
    if not anchor.size:
        return None
    margin = len(template) // 4
    offset = max(anchor.b - anchor.a - margin, 0)
    window = words[offset : anchor.b - anchor.a + len(template) + margin]
    matches = SequenceMatcher(
        None, template, window, autojunk=False
    ).get_matching_blocks()[:-1]
    # Align unmatched leading or trailing template words with the same number of words from the text.
    start = max(matches[0].b - matches[0].a, 0)
    end = min(matches[-1].b + len(template) - matches[-1].a, len(window))
    bounds = [(0, start, 0), *matches, (len(template), end, 0)]
    gaps = (
        (
            template[template_pos + size : next_match[0]],
            window[text_pos + size : next_match[1]],
        )
        for (template_pos, text_pos, size), next_match in pairwise(bounds)
    )
    differences = [(expected, found) for expected, found in gaps if expected or found]
    return _Alignment(
        offset + start,
        offset + end,
        sum(max(map(len, pair)) for pair in differences),
        differences,
    )
