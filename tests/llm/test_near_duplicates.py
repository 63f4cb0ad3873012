import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, count

from kerbflow.llm import near_duplicates
from kerbflow.llm.minhash import CirculantMinHash, SimilarityConfig
from kerbflow.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from kerbflow.operators.membership import join_keys
from tests.llm.texts import (
    make_documents_df,
    mutate_text,
    prose,
    normalize_rows,
    with_edge_case_rows,
)


def brute_force_duplicate_groups(rows, width):
    def get_shingles(text):
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
            if words
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in itertools.combinations(shingle_sets, 2):
        if (
            None not in (left_id, right_id)
            and left
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def make_near_duplicate_texts(width):
    """Generate near-threshold variants, a chain of edits, texts sharing a passage, and a pair at the threshold."""
    base = prose("base", 40 * width)
    variants = [mutate_text(base, seed, seed % 9) for seed in range(150)]
    start = prose("c", 40 * width)
    edit_chain = itertools.accumulate(
        range(25), lambda text, seed: mutate_text(text, seed, 3), initial=start
    )
    overlapping = [
        f"{prose('shared', 70)} {prose(seed, 3 + seed // 2)}" for seed in range(60)
    ]
    words = [f"w{i}" for i in range(99 + width)]
    edge_cases = [
        " ".join(words),
        " ".join(words[:-20]).upper(),
        " ".join(words[21:]),
        "Ä b",
        "ä b",
        "ONE",
    ]
    texts = [
        *variants,
        *edit_chain,
        *overlapping,
        f"{overlapping[7]} more",
        *edge_cases,
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_signatures_follow_the_circulant_definition_and_estimate_jaccard():
    hasher = CirculantMinHash(length=2_000)
    hashes = np.random.default_rng(0).integers(0, 2**64, 1_500, np.uint64)
    buckets = hasher.scatter[hashes >> 44]
    assert hasher.signature(hashes).tolist() == [
        hasher.values[(buckets + shift) % 2**20].min() for shift in range(2_000)
    ]
    assert np.mean(
        hasher.signature(hashes[:1_350]) == hasher.signature(hashes[150:])
    ) == pytest.approx(0.8, abs=0.03)


@pytest.mark.parametrize(
    ("width", "block_bytes"), [(2, 2**20), (2, 8_000), (5, 40_000)]
)
def test_groups_match_brute_force_at_any_block_size(spark, width, block_bytes):
    rows = with_edge_case_rows(make_near_duplicate_texts(width))
    rows += [(None, rows[0][1]), (900, prose("tie b", 60))]
    groups = find_near_duplicate_groups(
        make_documents_df(spark, rows),
        SimilarityConfig(shingle_words=width),
        block_bytes,
    )
    assert normalize_rows(groups) == normalize_rows(
        brute_force_duplicate_groups(rows, width)
    )


@pytest.fixture
def stored(monkeypatch):
    """Capture the operator's materialized intermediate tables, keyed by label."""
    tables = {}
    materialize = near_duplicates.materialize
    monkeypatch.setattr(
        near_duplicates,
        "materialize",
        lambda *args: tables.setdefault(args[1], materialize(*args)),
    )
    return tables


def test_intermediate_row_count_is_linear_for_large_duplicate_group(spark, stored):
    base = prose("family", 200)
    rows = enumerate(
        [base] * 2_000 + [mutate_text(base, seed, 1) for seed in range(2_000)]
    )
    assert normalize_rows(
        find_near_duplicate_groups(make_documents_df(spark, rows))
        .groupBy("component_id")
        .count()
    ) == [(0, 4_000)]
    assert stored["stars"].count() < 10 * 2_000 and stored["neighbourhoods"].isEmpty()


def test_skips_pairwise_comparison_of_templated_texts_below_threshold(spark, stored):
    texts = [f"{prose('template', 170)} {prose(seed, 30)}" for seed in range(3_000)]
    groups = find_near_duplicate_groups(
        make_documents_df(
            spark, enumerate([*texts, *(f"{text} more" for text in texts[:100])])
        )
    )
    dropped = groups.filter("NOT kept").select("doc_id", "component_id")
    assert normalize_rows(dropped) == [(3_000 + i, i) for i in range(100)]
    sizes = (
        stored["kin"]
        .groupBy("hood")
        .agg(count("*").alias("members"), count("kin").alias("compared"))
    )
    large_neighbourhoods = sizes.filter("members > 2700").collect()
    assert large_neighbourhoods and all(
        row.compared <= 2 for row in large_neighbourhoods
    )


def test_keeps_one_row_per_group_with_all_columns(spark):
    text = prose("kept", 200)
    docs = make_documents_df(
        spark,
        with_edge_case_rows(
            [text, mutate_text(text, 1, 1), text.upper(), mutate_text(text, 2, 60)]
        ),
    )
    first_tied_row = min(docs.filter("doc_id = -2").collect())
    expected = {row for row in docs.collect() if row.doc_id not in (1, 2, -2)} | {
        first_tied_row
    }
    assert normalize_rows(drop_near_duplicates(docs)) == normalize_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("max_keys", [0, 10])
def test_broadcast_and_shuffle_joins_return_same_rows(spark, max_keys):
    docs = make_documents_df(spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c")])
    keys = spark.range(2)
    assert normalize_rows(
        join_keys(docs, col("doc_id"), keys, "semi", max_keys)
    ) == normalize_rows(docs.filter("text = 'a'"))
    assert normalize_rows(
        join_keys(docs, col("doc_id"), keys, "anti", max_keys)
    ) == normalize_rows(docs.filter("text > 'a'"))
