"""Corpus preprocessing pipeline: remove toxic, near-duplicate and contaminated documents, mask PII, and tokenize.

Each stage takes the Spark session, the previous stage's output, and the directory containing the corpus tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from kerbflow.llm.bpe import encode_documents, load_ranks
from kerbflow.llm.corpus import BYTE_RANKS, is_held_out, read_table, vocabulary_path
from kerbflow.llm.decontamination import drop_contaminated
from kerbflow.llm.near_duplicates import drop_near_duplicates
from kerbflow.llm.pii import fit_span_model, mask_personal_data
from kerbflow.llm.toxicity import drop_toxic, train_toxicity_model
from kerbflow.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the stored ``labels``. Keep all rows if no label is toxic."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(
        docs, train_toxicity_model(read_table(spark, sf_dir, "documents"), labels)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles. Documents with no words are kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. All rows are kept; ``n_chars`` is null for null text."""
    return mask_personal_data(docs, fit_span_model(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, byte-level BPE token ``ids`` and ``n_tokens`` for each row. Null text yields no tokens."""
    encoded = encode_documents(docs, load_ranks(vocabulary_path(BYTE_RANKS)))
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", mask_pii),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
