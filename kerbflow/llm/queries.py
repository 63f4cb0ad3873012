"""Predefined corpus jobs. Each takes a Spark session and a folder of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from kerbflow.llm.bpe import encode_documents, load_ranks
from kerbflow.llm.corpus import (
    BYTE_RANKS,
    WORD_TOKENIZER,
    is_held_out,
    read_table,
    vocabulary_path,
)
from kerbflow.llm.decontamination import build_contamination_report
from kerbflow.llm.html_extraction import extract_main_text, train_content_model
from kerbflow.llm.licenses import scan_licenses
from kerbflow.llm.minhash import SimilarityConfig
from kerbflow.llm.near_duplicates import find_near_duplicate_groups
from kerbflow.llm.pii import detect_pii, fit_span_model
from kerbflow.llm.repeated_passages import remove_repeated_passages
from kerbflow.llm.starter_pages import starter_pages
from kerbflow.llm.token_store import read_token_store, write_token_store
from kerbflow.llm.toxicity import score_toxicity, train_toxicity_model
from kerbflow.scratch import scratch_folder


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity. ``held_out`` marks documents whose labels were excluded from training."""
    docs = read_table(spark, folder, "documents")
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base span counts by PII type, base span digest, and all spans as ``kind:start:end``."""

    def format_spans(column: str) -> Column:
        return array_join(
            transform(
                column, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, folder, "documents")
    detections = detect_pii(docs, fit_span_model(docs)).withColumn(
        "base", F.filter("spans", lambda span: span.base)
    )
    counts = map(count_base_spans, ("email", "ip", "card", "phone"))
    digest = sha2(format_spans("base"), 256).alias("base_sha256")
    return detections.select(
        "doc_id", *counts, digest, format_spans("spans").alias("spans")
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page using a content model trained on the starter pages."""
    return extract_main_text(
        read_table(spark, folder, "pages"), train_content_model(starter_pages(spark))
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and which items it matches."""
    return build_contamination_report(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its group of near duplicates by word pairs, and whether it is the one to keep."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), SimilarityConfig(shingle_words=2)
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages repeated from earlier documents, returning word counts and a digest of each remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def token_store_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None, end_id: int = 2
) -> DataFrame:
    """Write all documents to a token store in the shared scratch folder, then read it back and summarize each one."""
    store_path = scratch_folder(spark, "tokens")
    tokenizer_path = vocabulary_path(WORD_TOKENIZER, tokenizers)
    write_token_store(
        read_table(spark, folder, "documents"), store_path, tokenizer_path, end_id
    )
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses in each document, their locations and any differences from the standard license text."""
    return scan_licenses(read_table(spark, folder, "documents"))


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded bytes."""
    ranks = load_ranks(vocabulary_path(BYTE_RANKS, tokenizers))
    return encode_documents(
        read_table(spark, folder, "documents"), ranks, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
