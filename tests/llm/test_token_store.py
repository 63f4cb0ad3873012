import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from kerbflow.llm.corpus import WORD_TOKENIZER, read_table, vocabulary_path
from kerbflow.llm.id_serializer import IdSerializer, supports_per_word_encoding
from kerbflow.llm.queries import token_store_round_trip
from kerbflow.llm.token_store import read_token_store, write_token_store
from kerbflow.session import sql_options
from tests.llm.texts import (
    make_documents_df,
    prose,
    normalize_rows,
    with_edge_case_rows,
)


def encode_with_reference_tokenizer(name, texts, end_id):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


@pytest.mark.parametrize(
    ("name", "end_id"), [(WORD_TOKENIZER, 2), ("byte_bpe_50k.json", 70_000)]
)
def test_store_round_trips_token_ids_in_order(spark, tmp_path, name, end_id):
    rows = with_edge_case_rows(
        [*(prose(seed, 5 * seed) for seed in range(40)), "ΟΔΟΣ a \u0301 's"]
    )
    store_path = str(tmp_path / "a store")
    write_token_store(
        make_documents_df(spark, rows), store_path, vocabulary_path(name), end_id
    )
    stored = read_token_store(spark, store_path).orderBy("start").collect()
    doc_ids, texts = zip(*rows)
    assert normalize_rows((row.doc_id, row.ids) for row in stored) == normalize_rows(
        zip(doc_ids, encode_with_reference_tokenizer(name, texts, end_id))
    )
    assert [row.doc_id for row in stored] == [None, *sorted(doc_ids[:-1])]
    assert [row.start for row in stored] == [
        0,
        *accumulate(len(row.ids) // 4 for row in stored[:-1]),
    ]
    filtered_df = read_token_store(spark, store_path, "doc_id IN (3, 4, 17)")
    assert normalize_rows(filtered_df) == normalize_rows(
        row for row in stored if row.doc_id in (3, 4, 17)
    )


def test_per_word_encoding_matches_reference_on_random_unicode():
    tokenizer_json = Path(vocabulary_path(WORD_TOKENIZER)).read_text()
    rng = random.Random(0)
    assert supports_per_word_encoding(tokenizer_json, [])
    fragments = [
        *map(chr, range(0x600)),
        *"aIJsΣ'.,!1 " * 100,
        *["<|endoftext|>", "<|ENDOFTEXT|>"] * 10,
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(3_000)]
    serializer = IdSerializer(tokenizer_json, 70_000, word_wise=True)
    assert serializer.serialize(pa.array(texts)) == encode_with_reference_tokenizer(
        WORD_TOKENIZER, texts, 70_000
    )


def test_compression_dictionary_shrinks_short_documents_and_is_validated(
    spark, tmp_path
):
    rows = [(seed, prose(seed, 30)) for seed in range(3_000)]
    store_path = tmp_path / "store"
    write_token_store(
        make_documents_df(spark, rows),
        str(store_path),
        vocabulary_path(WORD_TOKENIZER),
        2,
    )
    baseline_size = sum(
        len(zstandard.compress(ids))
        for ids in encode_with_reference_tokenizer(
            WORD_TOKENIZER, [text for _, text in rows], 2
        )
    )
    assert (
        sum(shard.stat().st_size for shard in (store_path / "shards").iterdir())
        < 0.95 * baseline_size
    )
    with pytest.raises(FileExistsError):
        write_token_store(
            make_documents_df(spark, rows),
            str(store_path),
            vocabulary_path(WORD_TOKENIZER),
            2,
        )
    (store_path / "dictionary.bin").write_bytes(b"deliberately wrong")
    with pytest.raises(PythonException, match="not written with the dictionary"):
        read_token_store(spark, str(store_path)).collect()


@pytest.mark.parametrize("rows", [[], [(5, None)], [(5, "a")]])
def test_store_handles_too_few_documents_to_train_dictionary(spark, tmp_path, rows):
    write_token_store(
        make_documents_df(spark, rows),
        str(tmp_path / "store"),
        vocabulary_path(WORD_TOKENIZER),
        2,
    )
    stored = read_token_store(spark, str(tmp_path / "store")).collect()
    assert [row.ids for row in stored] == encode_with_reference_tokenizer(
        WORD_TOKENIZER, [text for _, text in rows], 2
    )


def test_job_computes_global_token_offsets_across_shards(spark, small_tables):
    rows = read_table(spark, small_tables, "documents").orderBy("doc_id").collect()
    packed_ids = encode_with_reference_tokenizer(
        WORD_TOKENIZER, [row.text for row in rows], 2
    )
    offsets = accumulate((len(ids) // 4 for ids in packed_ids), initial=0)
    expected = [
        (row.doc_id, offset, len(ids) // 4, zlib.crc32(ids))
        for row, offset, ids in zip(rows, offsets, packed_ids)
    ]
    with sql_options(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert normalize_rows(
            token_store_round_trip(spark, small_tables)
        ) == normalize_rows(expected)
