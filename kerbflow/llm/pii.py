"""Weakly supervised PII detection and masking, using only built-in Spark functions.

Patterns extract candidate spans, and regex, gazetteer and context labelers vote on each. Fitting counts every
combination of votes and span features in the corpus, giving a table of fewer than 20,000 rows regardless of corpus
size. Expectation-maximisation estimates each labeler's reliability from that table, and the resulting soft labels
train a logistic span classifier, which is applied as a column expression. No text is shuffled or leaves the JVM.

Offsets are zero-based and measured in code points. End offsets are exclusive.
"""

import codecs
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat,
    decode,
    element_at,
    encode,
    exp,
    flatten,
    format_string,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from kerbflow.llm.arrays import bind, prefix_scan
from kerbflow.llm.label_model import (
    BASE_RATE,
    estimate_reliabilities,
    log_odds,
    posterior,
)
from kerbflow.llm.logistic import fit_logistic
from kerbflow.llm.pii_kinds import (
    NON_PII_CONTEXT_PATTERN,
    PII_TYPES,
    PLACEHOLDER_PATTERN,
    PiiType,
)
from kerbflow.llm.tasks import sanitize_text

LABELERS = (
    "check",
    "usual_format",
    "gazetteer",
    "placeholder",
    "cue",
    "impersonal_cue",
    "inside_word",
)
SPAN_FEATURES = ("quoted", "assigned", "long")
_CONTEXT_CHARS = 32


@dataclass(frozen=True)
class SpanModel:
    """A span classifier trained on the labelers' combined votes, with estimated ``reliabilities`` by labeler name."""

    reliabilities: dict[str, float]
    signal_weights: tuple[float, ...]
    kind_weights: tuple[float, ...]

    def spans(self, column: str = "text") -> Column:
        """Return an array of detected spans, sorted by start offset and then by PII type.

        Each span has ``start``, ``end``, ``kind``, ``base`` and ``probability``. Base spans are always included.
        Other candidates are included if the classifier accepts them and they are not nested in another span.
        """
        return bind(
            F.filter(
                self._judged(column), lambda span: span.base | (span.probability >= 0.5)
            ),
            _drop_nested_spans,
        )

    def _judged(self, column: str) -> Column:
        def score_candidate(candidate: Column) -> Column:
            terms = (
                candidate.signals[index] * weight
                for index, weight in enumerate(self.signal_weights)
            )
            logit = sum(terms, lit(list(self.kind_weights))[candidate.rank])
            probability = (1 / (1 + exp(-logit))).alias("probability")
            return struct(
                *(
                    candidate[name].alias(name)
                    for name in ("start", "rank", "end", "base")
                ),
                probability,
            )

        return transform(
            _extract_voted_candidates(sanitize_text(column)), score_candidate
        )


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit a model on all candidates in ``docs``. If there are none, all labelers get the same reliability."""
    candidates = docs.select(inline(_extract_voted_candidates(sanitize_text())))
    rows = sorted(candidates.groupBy("rank", "signals").count().collect())
    signals = np.array([row["signals"] for row in rows], float).reshape(
        -1, len(LABELERS) + len(SPAN_FEATURES)
    )
    one_hot = np.eye(len(PII_TYPES))[[row["rank"] for row in rows]]
    votes = signals[:, : len(LABELERS)]
    counts = np.array([row["count"] for row in rows], float)

    reliabilities = estimate_reliabilities(votes, counts)
    prior = np.concatenate(
        (
            log_odds(reliabilities),
            np.zeros(len(SPAN_FEATURES)),
            np.full(len(PII_TYPES), log_odds(BASE_RATE)),
        )
    )
    # Candidates with no votes carry no training signal. They are scored from the span feature and type weights alone.
    n_labeled = counts * votes.any(axis=1)
    weights = fit_logistic(
        np.hstack((signals, one_hot)),
        posterior(votes, reliabilities),
        n_labeled,
        prior,
        1.0,
    ).tolist()
    reliability_by_labeler = dict(zip(LABELERS, reliabilities.tolist()))
    return SpanModel(
        reliability_by_labeler,
        tuple(weights[: signals.shape[1]]),
        tuple(weights[signals.shape[1] :]),
    )


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (see :meth:`SpanModel.spans`). Null or empty text yields no spans."""
    return docs.select("doc_id", model.spans().alias("spans"))


def mask_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with a mask naming its type, such as ``[EMAIL]``.

    Overlapping spans are merged into one mask with the type of the first. Null text stays null.
    """

    def mask_text(spans: Column) -> Column:
        # UTF-32 is fixed-width, so slicing by code point does not rescan the text from the start.
        utf32_text = encode(sanitize_text(), "UTF-32")
        max_ends = _running_max_ends(spans)
        masked = bind(
            utf32_text,
            lambda text: bind(max_ends, lambda ends: _replace_spans(text, spans, ends)),
        )
        return when(size(spans) > 0, masked).otherwise(col("text"))

    return docs.withColumn("text", bind(model.spans(), mask_text))


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return bind(spans["end"], lambda ends: prefix_scan(ends, greatest))


def _replace_spans(utf32_text: Column, spans: Column, max_ends: Column) -> Column:
    def slice_text(start: Column, end: Column) -> Column:
        # Prepend a BOM so the decoder does not strip a leading U+FEFF from the text.
        chunk = substring(utf32_text, 4 * start + 1, 4 * (end - start))
        return decode(concat(lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

    def build_segment(span: Column, index: Column) -> Column:
        mask = format_string("[%s]", upper(span.kind))
        return when(
            span.start >= max_ends[index],
            concat(slice_text(max_ends[index], span.start), mask),
        )

    suffix = slice_text(element_at(max_ends, -1), (length(utf32_text) / 4).cast("int"))
    return concat(array_join(transform(spans, build_segment), ""), suffix)


def _extract_voted_candidates(text: Column) -> Column:
    """Return an array of candidate spans with their labeler votes.

    Each has ``rank`` (index into ``PII_TYPES``), ``start``, ``end``, ``base`` and ``signals`` (votes, then features).
    """
    return transform(
        flatten(transform(bind(text, _matches_by_kind), _locate_matches)),
        _apply_labelers,
    )


def _matches_by_kind(text: Column) -> Column:
    """Return the ``rank``, matched ``values`` and surrounding ``gaps`` for each PII type found in ``text``."""

    def find_matches(rank: int, pattern: str) -> Column:
        def with_gaps(values: Column) -> Column:
            fields = (
                lit(rank).alias("rank"),
                values.alias("values"),
                split(text, pattern).alias("gaps"),
            )
            return when(size(values) > 0, struct(*fields))

        return bind(regexp_extract_all(text, lit(pattern), 0), with_gaps)

    groups = []
    for char_class in dict.fromkeys(kind.needs for kind in PII_TYPES):
        matches = array(
            *(
                find_matches(rank, kind.pattern)
                for rank, kind in enumerate(PII_TYPES)
                if kind.needs == char_class
            )
        )
        groups.append(
            when(text.rlike(f"[{char_class}]"), matches).otherwise(array())
            if char_class
            else matches
        )
    return array_compact(concat(*groups))


def _locate_matches(found: Column) -> Column:
    """Add offsets, surrounding context and validation results to the matches of one PII type."""
    values, gaps = found["values"], found["gaps"]
    strides = transform(
        values, lambda value, index: length(gaps[index]) + length(value)
    )

    def build_span(ends: Column, value: Column, index: Column) -> Column:
        return struct(
            found.rank.alias("rank"),
            (ends[index + 1] - length(value)).alias("start"),
            ends[index + 1].alias("end"),
            value.alias("value"),
            substring(gaps[index], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
            substring(gaps[index + 1], 1, 1).alias("after"),
            _dispatch_by_kind(
                found.rank, lambda kind: kind.check(value) if kind.check else lit(None)
            ).alias("passed"),
        )

    ends = bind(
        strides, lambda lengths: prefix_scan(lengths, lambda acc, stride: acc + stride)
    )
    return bind(
        ends,
        lambda offsets: transform(
            values, lambda value, index: build_span(offsets, value, index)
        ),
    )


def _apply_labelers(candidate: Column) -> Column:
    rank = candidate.rank
    value = candidate.value
    before = candidate.before
    after = candidate.after

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}}){cues}(?:\P{{L}}{{1,4}}\p{{L}}{{1,8}}){{0,2}}\P{{L}}{{1,6}}\z"
        )

    signals = {
        "check": when(candidate.passed, 1).when(~candidate.passed, -1).otherwise(0),
        "usual_format": _dispatch_by_kind(rank, lambda kind: value.rlike(kind.usual)),
        "gazetteer": _dispatch_by_kind(rank, lambda kind: value.rlike(kind.known)),
        "placeholder": -value.rlike(PLACEHOLDER_PATTERN).cast("int"),
        "cue": _dispatch_by_kind(rank, lambda kind: is_preceded_by(kind.cues))
        & (length(value) >= 7),
        "impersonal_cue": -is_preceded_by(NON_PII_CONTEXT_PATTERN).cast("int"),
        "inside_word": -concat(substring(before, -1, 1), after)
        .rlike(r"[\p{L}\p{N}]")
        .cast("int"),
        "quoted": before.rlike(r"""["']\z""") & after.isin('"', "'"),
        "assigned": before.rlike(r"""[:=] ?["']?\z"""),
        "long": length(value) >= 12,
    }
    return struct(
        *(candidate[name].alias(name) for name in ("rank", "start", "end")),
        _dispatch_by_kind(
            rank, lambda kind: candidate.passed if kind.certain else lit(False)
        ).alias("base"),
        array(*(signals[name].cast("int") for name in LABELERS + SPAN_FEATURES)).alias(
            "signals"
        ),
    )


def _dispatch_by_kind(rank: Column, rule: Callable[[PiiType], Column]) -> Column:
    """Build a CASE expression that applies ``rule`` to the PII type at index ``rank``."""
    return reduce(
        lambda cases, index: cases.when(rank == index, rule(PII_TYPES[index])),
        range(len(PII_TYPES)),
        F,
    )


def _drop_nested_spans(spans: Column) -> Column:
    """Drop non-base spans nested in another span, sort the rest and replace ``rank`` with the type name."""

    def sort_key(span: Column) -> Column:
        sort_fields = (
            span.start.alias("start"),
            (-span.end).alias("back"),
            (~span.base).alias("added"),
        )
        return struct(*sort_fields, span.alias("span"))

    def drop_nested(sorted_spans: Column) -> Column:
        def filter_by_end(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, index: span.base | (span.end > max_ends[index]),
            )

        return bind(_running_max_ends(sorted_spans), filter_by_end)

    def with_kind(span: Column) -> Column:
        return span.withField(
            "kind", lit([kind.name for kind in PII_TYPES])[span.rank]
        ).dropFields("rank")

    return transform(
        sort_array(bind(sort_array(transform(spans, sort_key))["span"], drop_nested)),
        with_kind,
    )
