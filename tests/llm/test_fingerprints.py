import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from kerbflow.llm.fingerprints import (
    compare_revisions,
    compute_fingerprint,
    fingerprint_documents,
    sum_fingerprints,
    update_fingerprints,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    normalize_rows,
    with_edge_case_rows,
)

PARAGRAPHS = [prose(seed, 30) for seed in range(12)]


def summed_one_by_one(text) -> bytes:
    vectors = [
        compute_fingerprint([line.encode()]).astype(int)
        for line in (text or "").split("\n")
        if line
    ]
    return (sum(vectors, np.zeros(256, int)) % 2**16).astype("<u2").tobytes()


def test_fingerprint_is_modular_sum_of_paragraph_fingerprints(spark):
    rows = with_edge_case_rows(
        [
            "\n".join(PARAGRAPHS),
            "\n\n".join(reversed(PARAGRAPHS)),
            "a\n" * 3_000,
            " \n \n",
        ]
    )
    actual = fingerprint_documents(make_documents_df(spark, rows))
    assert normalize_rows(actual) == normalize_rows(
        (doc_id, summed_one_by_one(text)) for doc_id, text in rows
    )
    assert fingerprint_documents(make_documents_df(spark, [])).count() == 0


def test_fingerprint_ignores_paragraph_order_but_not_content():
    assert summed_one_by_one("a b\nc") == summed_one_by_one("c\n\na b\n")
    distinct_texts = [
        "a b\nc",
        "a b\nc\nc",
        "a  b\nc",
        "b a\nc",
        "a\nb c",
        "A b\nc",
        "",
    ]
    assert len(set(map(summed_one_by_one, distinct_texts))) == len(distinct_texts)


def test_incremental_update_matches_full_recompute(spark):
    rows = [
        (
            1,
            summed_one_by_one("\n".join(PARAGRAPHS[:8])),
            "\n".join(PARAGRAPHS[8:]),
            "\n".join(PARAGRAPHS[:3]),
        ),
        (2, None, "new", None),
        (None, summed_one_by_one("gone"), None, "gone"),
    ]
    changes = spark.createDataFrame(
        rows, "doc_id long, fingerprint binary, inserted string, deleted string"
    )
    expected = [(1, "\n".join(PARAGRAPHS[3:])), (2, "new"), (None, "")]
    assert dict(update_fingerprints(changes).collect()) == {
        key: summed_one_by_one(text) for key, text in expected
    }


@pytest.mark.parametrize("separator", ["\n", " "])
def test_similarity_tracks_fraction_of_unchanged_text(spark, separator):
    text = separator.join(PARAGRAPHS[:8])
    unrelated = separator.join(prose(seed, 30) for seed in "uvwxyz")
    edits = [separator.join(PARAGRAPHS[shift : 8 + shift]) for shift in (0, 2, 4)]
    rows = [(doc_id, text, edited, unrelated) for doc_id, edited in enumerate(edits)]
    rows += [(None, edge_case, text, edge_case) for edge_case in EDGE_CASE_TEXTS]
    revisions = spark.createDataFrame(
        rows, "doc_id long, text string, edited_text string, other_text string"
    )
    compared = compare_revisions(revisions.withColumn("fingerprint", lit(1))).collect()
    assert [row.edited_fingerprint for row in compared] == [
        summed_one_by_one(row[2]) for row in rows
    ]
    assert [row.n_chars for row in compared] == [len(row[1] or "") for row in rows]
    assert [row.near_edited for row in compared[:3]] == [
        1,
        pytest.approx(0.75, abs=0.12),
        pytest.approx(0.5, abs=0.18),
    ]
    assert all(row.near_other < 0.3 for row in compared[:3]) and all(
        row.near_other == 1 for row in compared[3:]
    )


def test_collections_with_the_same_paragraphs_have_the_same_sum(spark):
    shuffled = random.Random(0).sample(PARAGRAPHS * 50, 600)
    rows = (
        [("whole", "\n".join(PARAGRAPHS))] * 50
        + [("split", line) for line in shuffled]
        + [(None, "a"), (None, "b")]
    )
    fingerprint_rows = [(key, summed_one_by_one(text)) for key, text in rows]
    fingerprints_df = spark.createDataFrame(
        fingerprint_rows, "salt string, fingerprint binary"
    )
    total = summed_one_by_one("\n".join(shuffled))
    expected = {"whole": total, "split": total, None: summed_one_by_one("a\nb")}
    assert dict(sum_fingerprints(fingerprints_df, "salt").collect()) == expected
    assert sum_fingerprints(fingerprints_df.limit(0), "salt").count() == 0
