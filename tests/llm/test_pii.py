"""All personal data and secrets in this file are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from kerbflow.llm.corpus import read_table
from kerbflow.llm.label_model import BASE_RATE, estimate_reliabilities
from kerbflow.llm.pii import detect_pii, fit_span_model, mask_personal_data
from kerbflow.llm.queries import personal_data_spans
from tests.llm.texts import make_documents_df, normalize_rows, with_edge_case_rows


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


BASE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    (
        "card",
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
]


def find_base_spans(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, is_valid) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark, small_tables):
    return fit_span_model(read_table(spark, small_tables, "documents"))


def test_base_spans_match_reference_regexes_on_adversarial_text(spark, model):
    fragments = [
        *"0123456789.@+- ()_\naé\U0001f600",
        "b.c",
        "255.",
        "256.",
        "007.",
        "4111111111111111",
        "x@y.zz",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=120)) for seed in range(600)
    ]
    rows = with_edge_case_rows(
        [
            *texts,
            "a@b.c_d@e.f",
            "1.2.3.4.5.6.7.8",
            "4111111111111111@a.bc",
            "+378282246310005",
        ]
    )
    detections = detect_pii(make_documents_df(spark, rows), model).collect()
    actual = [
        (
            row.doc_id,
            [(span.kind, span.start, span.end) for span in row.spans if span.base],
        )
        for row in detections
    ]
    assert normalize_rows(actual) == normalize_rows(
        (doc_id, find_base_spans(text)) for doc_id, text in rows
    )
    assert {kind for _, spans in actual for kind, _, _ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_masking_handles_long_runs_and_many_spans(spark, model):
    runs = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 100_000,
        "Aa " * 50_000,
        "0" * 50_000 + ".0.0.999",
    ]
    rows = [*enumerate(runs), (8, "a@b" + ".c" * 100_000), (9, "é a@b.cc " * 20_000)]
    masked_texts = dict(
        mask_personal_data(make_documents_df(spark, rows), model)
        .select("doc_id", "text")
        .collect()
    )
    assert masked_texts == {
        **dict(enumerate(runs)),
        8: "[EMAIL]",
        9: "é [EMAIL] " * 20_000,
    }


def test_classifier_masks_additional_pii_without_false_positives(spark, model):
    cases = {
        "Call 415 555 0134 or (415) 555-0199.": "Call [PHONE] or [PHONE].",
        "\ufeff\U0001f600 +1 (415) 555-0199\ufeff é": "\ufeff\U0001f600 [PHONE]\ufeff é",
        "SSN: 123-45-6789": "SSN: [SSN]",
        "Pay to DE89 3704 0044 0532 0130 00 today": "Pay to [IBAN] today",
        'token = "0a1b2c3d4e5f6a7b8c9d0a1b2c3d4e5f6a7b8c9d"': 'token = "[SECRET]"',
        "my card number is 4111 1111 1111 1112": "my card number is [CARD]",
        "Ask Jane Doe, born on 1980-02-03.": "Ask [NAME], born on [BIRTH_DATE].",
        "We live at 12 Elm Street now": "We live at [ADDRESS] now",
        "jo [at] example [dot] org": "[EMAIL]",
        "+378282246310005 overlaps": "[PHONE] overlaps",
    }
    non_pii_texts = [
        "commit 0a1b2c3d4e5f6a7b8c9d0a1b2c3d4e5f6a7b8c9d",
        "order 4111 1111 1111 1112, and 4111111111111112",
        "released on 2020-02-03 with 1 200 300 items",
        "300.1.2.3 and 415 555 0134",
        "The Marie Celeste sailed",
    ]
    rows = with_edge_case_rows([*cases, *non_pii_texts])
    docs_df = make_documents_df(spark, rows)
    masked_df = mask_personal_data(docs_df, model)
    assert masked_df.columns == docs_df.columns
    expected = [(doc_id, cases.get(text, text)) for doc_id, text in rows]
    assert normalize_rows(masked_df.select("doc_id", "text")) == normalize_rows(
        expected
    )


def test_estimates_reliabilities_from_votes_without_ground_truth():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.97, 0.9, 0.85, 0.78])
    true_labels = np.where(rng.random(50_000) < BASE_RATE, 1, -1)[:, None]
    votes = np.where(
        rng.random((50_000, 4)) < reliabilities, true_labels, -true_labels
    ) * (rng.random((50_000, 4)) < 0.7)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts) == pytest.approx(
        reliabilities, abs=0.015
    )


def test_conflicting_labeling_function_gets_lower_reliability(spark):
    fitted_model = fit_span_model(
        make_documents_df(spark, enumerate(["visa order 4111 1111 1111 1111"] * 500))
    )
    assert (
        fitted_model.reliabilities["impersonal_cue"]
        < 0.8
        < 0.9
        < fitted_model.reliabilities["check"]
    )


def test_fitting_on_empty_table_returns_usable_model(spark):
    untrained_model = fit_span_model(make_documents_df(spark, []))
    assert detect_pii(make_documents_df(spark, []), untrained_model).count() == 0
    assert (
        mask_personal_data(
            make_documents_df(spark, [(1, "SSN 123-45-6789")]), untrained_model
        )
        .first()
        .text
        == "SSN [SSN]"
    )


def test_job_matches_reference_regexes_without_python_udfs_or_shuffles(
    spark, small_tables
):
    texts = dict(
        read_table(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    result_df = personal_data_spans(spark, small_tables)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    rows = result_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        base_spans = find_base_spans(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in base_spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in base_spans) for kind, _, _ in BASE_RULES
        ]
        extra_spans = [
            span
            for span in row.spans.split(",")
            if span and span not in serialized_spans
        ]
        assert set(serialized_spans) <= set(row.spans.split(",")) and all(
            span.startswith("secret") for span in extra_spans
        )
        assert len(extra_spans) == len(
            re.findall(r'"[0-9a-fA-F]{40}"', texts[row.doc_id])
        )
