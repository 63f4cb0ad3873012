import hashlib
import random

import pytest
import tiktoken

from kerbflow.llm.bpe import (
    SPLIT_PATTERN,
    TreeCodec,
    decode_documents,
    encode_documents,
    load_ranks,
)
from kerbflow.llm.corpus import BYTE_RANKS, read_table, vocabulary_path
from kerbflow.llm.queries import bpe_round_trip
from tests.llm.texts import (
    make_documents_df,
    prose,
    normalize_rows,
    with_edge_case_rows,
)


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return load_ranks(vocabulary_path(BYTE_RANKS))


@pytest.mark.parametrize("seed", range(8))
def test_codec_is_associative_and_matches_tiktoken_for_random_ranks(seed):
    rng = random.Random(seed)
    merged = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(90)
    )
    random_ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *merged])
    }
    codec = TreeCodec(random_ranks)
    reference_encode = make_tiktoken_encoder(random_ranks)
    for _ in range(300):
        parts = [bytes(rng.choices(b"aabc", k=rng.randint(0, 40))) for _ in range(3)]
        first, second, third = map(codec.reduce, parts)
        concatenated = b"".join(parts)
        assert codec.join(codec.join(first, second), third) == codec.merge(concatenated)
        assert codec.join(first, codec.join(second, third)) == codec.merge(concatenated)
        assert codec.encode(concatenated.decode()).tolist() == reference_encode(
            concatenated.decode()
        )


def test_random_unicode_encoding_matches_tiktoken(ranks):
    codec = TreeCodec(ranks)
    reference_encode = make_tiktoken_encoder(ranks)
    rng = random.Random(0)
    alphabet = [
        *map(chr, range(0x250)),
        *"    \n\n\t''stdml",
        *"\u2028\u3000漢字٣Ⅷ\U0001f600\u0301",
    ]
    for _ in range(2_000):
        text = "".join(rng.choices(alphabet, k=rng.randint(0, 30)))
        assert codec.encode(text).tolist() == reference_encode(text)


def test_edge_case_and_long_texts_round_trip(spark, ranks):
    unspaced_text = prose("unbroken", 10_000).replace(" ", "")
    rows = with_edge_case_rows(
        [prose("long", 30_000), unspaced_text, "ab" * 20_001, " " * 9_999]
    )
    encoded = encode_documents(make_documents_df(spark, rows), ranks)
    reference_encode = make_tiktoken_encoder(ranks)
    assert normalize_rows(encoded) == normalize_rows(
        (doc_id, reference_encode(text or "")) for doc_id, text in rows
    )
    assert normalize_rows(decode_documents(encoded, ranks)) == normalize_rows(
        (key, (text or "").encode()) for key, text in rows
    )


def test_empty_tables_and_null_ids(spark, ranks):
    assert (
        decode_documents(
            encode_documents(make_documents_df(spark, []), ranks), ranks
        ).count()
        == 0
    )
    null_ids_df = spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")
    assert decode_documents(null_ids_df, ranks).collect() == [(1, b"")]


def test_job_digests_match_tiktoken(spark, small_tables, ranks):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encode = make_tiktoken_encoder(ranks)
    docs = read_table(spark, small_tables, "documents").collect()
    encoded = ((row, encode(row.text)) for row in docs)
    expected = [
        (row.doc_id, len(ids), digest(",".join(map(str, ids))), digest(row.text))
        for row, ids in encoded
    ]
    assert normalize_rows(bpe_round_trip(spark, small_tables)) == normalize_rows(
        expected
    )
