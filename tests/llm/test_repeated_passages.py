import random
import re

import numpy as np
import pytest

from kerbflow.llm.count_min import SketchSize, find_candidate_duplicate_keys
from kerbflow.llm.repeated_passages import remove_repeated_passages
from tests.llm.texts import (
    make_documents_df,
    mutate_text,
    prose,
    normalize_rows,
    with_edge_case_rows,
)


def remove_repeated_passages_reference(rows, window):
    tokenized = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows
    ]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized:
        starts = range(len(words) - window + 1) if doc_id is not None else []
        removed = {
            i + offset
            for i in starts
            if first_doc_ids[tuple(words[i : i + window])] < doc_id
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for index, word in enumerate(words) if index not in removed
        )


def make_overlapping_texts(window):
    rng = random.Random(window)
    source_words = prose("source", 6 * window).split()
    texts = []
    for seed in range(80):
        start = rng.randrange(4 * window)
        length = rng.choice((window - 1, window, window + 1, 2 * window))
        passage = rng.choice((" ", "\n", " \t")).join(
            source_words[start : start + length]
        )
        texts.append(
            " ".join(
                [prose(seed, rng.choice((0, 5, 70))), passage] * rng.choice((1, 1, 2))
            )
        )
    long_text = prose("long", 20_000)
    return [
        *texts,
        *texts[:10],
        long_text,
        mutate_text(long_text, 0, 150),
        f"{prose('own', window)} " * 3,
        "la " * window,
    ]


@pytest.mark.parametrize(
    ("window", "sketch"),
    [
        (50, SketchSize()),
        (50, SketchSize(depth=1, counters_per_key=0.1)),
        (3, SketchSize(max_shard_keys=50)),
        (1, SketchSize()),
    ],
)
def test_removal_matches_reference_regardless_of_sketch_size(spark, window, sketch):
    rows = with_edge_case_rows(make_overlapping_texts(window))
    rows += [(None, rows[0][1]), (-2, rows[3][1]), (900, prose("no id", 60))]
    actual_df = remove_repeated_passages(make_documents_df(spark, rows), window, sketch)
    assert normalize_rows(actual_df) == normalize_rows(
        remove_repeated_passages_reference(rows, window)
    )


def test_sketch_finds_all_duplicate_keys_with_few_false_positives(spark):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, (600, 100))
    keys[::3, 0] = 42
    keys[300:, 1] = keys[:300, 1]
    keys_df = spark.createDataFrame(
        enumerate(doc_keys.tobytes() for doc_keys in keys), "doc_id long, keys binary"
    )
    candidates = set(map(tuple, find_candidate_duplicate_keys(keys_df).collect()))
    duplicates = {(doc_id, 42) for doc_id in range(0, 600, 3)} | set(
        enumerate(keys[:, 1].tolist())
    )
    assert duplicates <= candidates and len(candidates - duplicates) < 0.01 * keys.size


def test_empty_table_returns_empty_result(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0
