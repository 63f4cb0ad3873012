import random

import numpy as np
import pytest

from kerbflow.llm import qgram_filter
from kerbflow.llm.corpus import read_table
from kerbflow.llm.decontamination import (
    MatchTolerance,
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from kerbflow.llm.qgram_filter import PassageIndex
from kerbflow.llm.queries import benchmark_contamination
from kerbflow.llm.words import tokenize_words
from tests.llm.texts import (
    make_documents_df,
    prose,
    normalize_rows,
    with_edge_case_rows,
)

BENCHMARK_ITEMS = [
    (1, prose("first item", 60)),
    (2, prose("second item", 6)),
    (3, "yes"),
    (4, None),
    (None, prose("third", 30)),
]


def substring_edit_distance(passage, text):
    """Return the minimum edit distance from ``passage`` to any substring of ``text``, using the full DP table."""
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@pytest.mark.parametrize("hits_at_once", [2**20, 7])
def test_qgram_filter_has_no_false_negatives_or_positives(monkeypatch, hits_at_once):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", hits_at_once)
    rng, trials_with_matches = random.Random(0), 0
    passages = [rng.choices(range(1, 5), k=rng.randint(12, 30)) for _ in range(6)]
    max_edits = [len(passage) // 4 - 1 for passage in passages]
    index = PassageIndex(
        [np.array(passage, np.uint32) for passage in passages], max_edits, q=4
    )
    for _ in range(150):
        mutated = list(rng.choice(passages))
        for _ in range(rng.randint(0, 8)):
            position = rng.randrange(len(mutated))
            mutated[position : position + rng.randint(0, 1)] = rng.choices(
                range(1, 5), k=rng.randint(0, 1)
            )
        text = [
            *rng.choices(range(1, 5), k=rng.choice((0, 9, 30))),
            *mutated,
            *[1] * rng.choice((0, 20)),
        ]
        distances = [substring_edit_distance(passage, text) for passage in passages]
        expected = {
            i: edits for i, edits in enumerate(distances) if edits <= max_edits[i]
        }
        assert (
            dict(
                sorted(
                    (hit[:2] for hit in index.search(np.array(text, np.uint32))),
                    reverse=True,
                )
            )
            == expected
        )
        trials_with_matches += bool(expected)
    assert 50 < trials_with_matches < 150


def test_detects_reformatted_edited_and_partial_quotations(spark):
    item = BENCHMARK_ITEMS[0][1]
    filler = prose("filler", 30_000)
    contaminated = [
        f"{filler} {item}",
        item.upper().replace(" ", " |\n "),
        "".join("q" if i % 11 == 5 else char for i, char in enumerate(item)),
        f"before {item[100:225]} after",
        BENCHMARK_ITEMS[1][1],
        BENCHMARK_ITEMS[4][1],
    ]
    clean = [filler, item[:60], item[60:120], " ".join(reversed(item.split())), "yes"]
    rows = with_edge_case_rows(contaminated + clean)
    docs = make_documents_df(spark, rows)
    benchmark = make_documents_df(spark, BENCHMARK_ITEMS * 2, ("item_id", "text"))
    item_ids = {0: [1], 1: [1], 2: [1], 3: [1], 4: [2], 5: []}
    report = build_contamination_report(docs, benchmark).drop("coverage")
    assert normalize_rows(report) == normalize_rows(
        (doc_id, doc_id in item_ids, item_ids.get(doc_id, [])) for doc_id, _ in rows
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert normalize_rows(clean_df) == normalize_rows(
        row for row in docs.collect() if row.doc_id not in item_ids
    )

    leaks = find_leaks(docs, benchmark)
    assert leaks.filter("doc_id = 0").select("coverage", "edits", "end").first() == (
        1.0,
        0,
        len(contaminated[0]),
    )
    assert normalize_rows(
        find_leaks(docs, benchmark, block_chars=400)
    ) == normalize_rows(leaks)


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    docs = make_documents_df(
        spark,
        [
            (1, BENCHMARK_ITEMS[0][1]),
            (1, "clean"),
            (None, BENCHMARK_ITEMS[0][1]),
            (None, "clean"),
        ],
    )
    clean_df = drop_contaminated(
        docs, make_documents_df(spark, BENCHMARK_ITEMS, ("item_id", "text"))
    )
    assert normalize_rows(clean_df.select("doc_id", "text")) == [
        (1, "clean"),
        (None, "clean"),
    ]


def test_empty_tables_and_invalid_tolerance(spark):
    docs = make_documents_df(spark, BENCHMARK_ITEMS)
    benchmark = make_documents_df(spark, BENCHMARK_ITEMS, ("item_id", "text"))
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(BENCHMARK_ITEMS)
    assert build_contamination_report(docs.limit(0), benchmark).count() == 0
    with pytest.raises(ValueError):
        MatchTolerance(chars_per_edit=4, q=8)


def test_job_flags_all_verbatim_items_and_requires_a_shared_substring(
    spark, small_tables
):
    def load_normalized_texts(name):
        return {
            row[0]: " ".join(tokenize_words(row.text))
            for row in read_table(spark, small_tables, name).collect()
        }

    texts = load_normalized_texts("documents")
    items = load_normalized_texts("benchmark")
    report = benchmark_contamination(spark, small_tables).collect()
    assert len(report) == len(texts) and any(row.contaminated for row in report)
    for row in report:
        assert {
            item_id for item_id, item in items.items() if item in texts[row.doc_id]
        } <= set(row.item_ids)
        for item in map(items.get, row.item_ids):
            assert any(
                item[start : start + 30] in texts[row.doc_id]
                for start in range(len(item) - 29)
            )
