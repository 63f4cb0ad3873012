"""The insult and the email address in this file are synthetic."""

from itertools import pairwise

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from kerbflow.llm.bpe import decode_documents, load_ranks
from kerbflow.llm.corpus import BYTE_RANKS, read_table, vocabulary_path
from kerbflow.scratch import materialize
from tests.llm.texts import (
    make_documents_df,
    mutate_text,
    prose,
    normalize_rows,
    with_edge_case_rows,
)

BENCHMARK_ITEM = prose("item", 40)
TOXIC_DOC_IDS = range(0, 100, 5)
NEAR_COPIES, LEAK, PRIVATE = (100, 101), 102, 103


def write_corpus(spark, output_dir, rows):
    extra_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    docs_df = make_documents_df(spark, rows).withColumns(extra_columns)
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id, _ in rows[:80]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    make_documents_df(
        spark, [(1, BENCHMARK_ITEM)][: len(rows)], ("item_id", "text")
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    segments_per_doc = (
        [prose(f"{doc_id} {segment_index}", 30) for segment_index in range(5)]
        for doc_id in range(100)
    )
    texts = [
        (" quorx " if doc_id in TOXIC_DOC_IDS else " ").join(segments)
        for doc_id, segments in enumerate(segments_per_doc)
    ]
    texts += [
        texts[1],
        mutate_text(texts[2], 0, 1),
        f"{prose('leak', 100)} {BENCHMARK_ITEM}",
        "Write to jo@example.org today",
    ]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), with_edge_case_rows(texts)
    )


def test_each_stage_changes_only_expected_rows(spark, corpus):
    snapshots = [read_table(spark, corpus, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        snapshots.append(materialize(stage(spark, snapshots[-1], corpus), name))
    assert all(df.dtypes == snapshots[0].dtypes for df in snapshots[:-1])

    affected_ids = [
        sorted(row.doc_id for row in before.exceptAll(after).collect())
        for before, after in pairwise(snapshots[:-1])
    ]
    assert affected_ids == [
        list(TOXIC_DOC_IDS),
        [-2, -1, *NEAR_COPIES],
        [LEAK],
        [PRIVATE],
    ]
    masked_row = snapshots[4].filter(col("doc_id") == PRIVATE).first()
    assert (masked_row.text, masked_row.n_chars) == ("Write to [EMAIL] today", 22)
    decoded_df = decode_documents(snapshots[5], load_ranks(vocabulary_path(BYTE_RANKS)))
    assert normalize_rows(decoded_df) == normalize_rows(
        (row.doc_id, (row.text or "").encode()) for row in snapshots[4].collect()
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert (result_df.columns, result_df.count()) == (["doc_id", "ids", "n_tokens"], 0)
