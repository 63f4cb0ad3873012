import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from kerbflow.llm.corpus import read_table
from kerbflow.llm.queries import toxicity_scores
from kerbflow.llm.selection import SampleLimit
from kerbflow.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.texts import (
    make_documents_df,
    generate_words,
    normalize_rows,
    with_edge_case_rows,
)

# Synthetic insults, and non-toxic words that contain one as a substring.
INSULTS = ["quorx", "whelch", "jyxling"]
LOOKALIKES = ["biquorx", "awhelched"]


def sample_text(number: int) -> str:
    rng = random.Random(number)
    words = generate_words(rng, rng.randint(20, 200)) + rng.choices(LOOKALIKES, k=2)
    words += rng.choices(INSULTS, k=3) if number % 4 == 0 else []
    rng.shuffle(words)
    return " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (300, 0),
    ]
    return make_documents_df(
        spark, with_edge_case_rows(map(sample_text, range(300)))
    ), make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity_model(*training)


def test_classifies_unseen_texts_case_insensitively(spark, model):
    texts = {doc_id: sample_text(doc_id) for doc_id in range(1000, 1200)}
    rows = [
        (doc_id, text.upper() if doc_id % 3 else text) for doc_id, text in texts.items()
    ]
    scored_rows = score_toxicity(make_documents_df(spark, rows), model).collect()
    assert {row.doc_id for row in scored_rows if row.predicted} == set(
        range(1000, 1200, 4)
    )


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    clean_text = " ".join(generate_words(random.Random(1), 20_000))
    toxic_suffix = " ".join(
        f"{word} {insult}"
        for word in generate_words(random.Random(2), 20)
        for insult in INSULTS
    )
    scored_df = score_toxicity(
        make_documents_df(
            spark, [(0, clean_text), (1, f"{clean_text} {toxic_suffix}")]
        ),
        model,
    )
    assert normalize_rows(scored_df.select("doc_id", "predicted")) == [(0, 0), (1, 1)]


def test_edge_case_rows_are_scored_and_retained_with_all_columns(spark, model):
    docs_df = make_documents_df(spark, with_edge_case_rows([sample_text(4)]))
    scored_rows = score_toxicity(docs_df, model).collect()
    assert len(scored_rows) == docs_df.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert normalize_rows(drop_toxic(docs_df, model)) == normalize_rows(
        docs_df.filter(~col("doc_id").eqNullSafe(0))
    )
    assert score_toxicity(make_documents_df(spark, []), model).count() == 0


def test_training_does_not_depend_on_partitioning(training, model):
    docs_df, labels_df = training
    assert (
        train_toxicity_model(docs_df.repartition(7), labels_df.repartition(2)) == model
    )


@pytest.mark.parametrize("marks", [[], [(1, 0), (2, 0)]])
def test_drops_no_rows_when_trained_without_toxic_examples(spark, training, marks):
    docs_df, _ = training
    assert (
        drop_toxic(
            docs_df, train_toxicity_model(docs_df, make_labels_df(spark, marks))
        ).count()
        == docs_df.count()
    )


def test_sample_respects_text_and_byte_limits(training):
    docs_df, _ = training
    assert len(SampleLimit(max_texts=10, max_bytes=10**6).texts(docs_df)) == 10
    assert (
        10_000
        < len(
            "".join(
                SampleLimit(max_texts=999, max_bytes=16_000).texts(docs_df)
            ).encode()
        )
        <= 16_000
    )


def test_holdout_auc_precision_and_recall_exceed_thresholds(spark, large_tables):
    scored_df = toxicity_scores(spark, large_tables).join(
        read_table(spark, large_tables, "labels"), "doc_id"
    )
    score, predicted, toxic = np.array(
        scored_df.filter("held_out").select("score", "predicted", "toxic").collect()
    ).T
    roc_auc = np.mean(np.heaviside(score[toxic == 1, None] - score[toxic == 0], 0.5))
    precision = toxic[predicted == 1].mean()
    recall = predicted[toxic == 1].mean()
    assert roc_auc > 0.95 and precision > 0.95 and recall > 0.9
