"""Binary storage for token ids, with random access by document.

Short documents compress poorly on their own, so all documents share a zstandard dictionary trained on serialized
id arrays. A store is a directory containing:

``dictionary.bin``
    The compression dictionary.
``shards/*.bin``
    A header (``KFTOKENS``, the bytes per id, the dictionary's SHA-256), then one checksummed zstandard frame of
    little-endian ids per document, sorted by ascending ``doc_id``.
``index``
    Parquet, in the same order: ``doc_id``, ``start`` (the token count of all preceding documents), ``n_tokens``,
    and the ``file``, ``offset`` and ``length`` of the document's frame.

Each task attempt writes a uniquely named shard. The index is committed last and references only shards from
successful attempts, so a lost executor leaves at worst an orphaned file. Tasks access the shards through
Arrow's file systems: a shared mount, S3, GCS, Azure or HDFS.
"""

import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from kerbflow.llm.id_serializer import IdSerializer, supports_per_word_encoding
from kerbflow.llm.selection import SampleLimit
from kerbflow.llm.tasks import (
    rows_to_columns,
    select_id_and_text,
    map_slices,
    cache_per_worker,
    row_values,
)
from kerbflow.scratch import materialized
from kerbflow.sources import files

# Sample size limit for training the compression dictionary.
DICTIONARY_SAMPLE = SampleLimit(max_texts=1_000, max_bytes=3 * 2**20)
DICTIONARY_BYTES = 110 * 2**10

_MAGIC = b"KFTOKENS"
_HEADER = "<8sB32s"
_IDS_PER_BATCH = 2**20
_TEXT_BYTES_PER_BATCH = 2**23


def write_token_store(
    docs: DataFrame,
    store_path: str,
    tokenizer_path: str,
    end_id: int,
    sample_limit: SampleLimit = DICTIONARY_SAMPLE,
) -> None:
    """Tokenize ``docs`` with the ``tokenizers`` file at ``tokenizer_path`` and write a new store to ``store_path``.

    A null or empty text is stored as just ``end_id``. Every row is stored: null ``doc_id`` values sort first, and
    ties are broken by text hash. An empty input produces an empty store. ``store_path`` must not already exist.
    """
    spark = docs.sparkSession
    if files.exists(spark, store_path):
        raise FileExistsError(store_path)
    store_path, tokenizer_json = files.qualify_path(spark, store_path), Path(
        tokenizer_path
    ).read_text("utf-8")
    sample_texts = sample_limit.texts(docs)
    build_serializer = partial(
        IdSerializer,
        end_id=end_id,
        word_wise=supports_per_word_encoding(tokenizer_json, sample_texts[:10]),
    )
    dictionary = _train_dictionary(
        build_serializer(tokenizer_json).serialize(pa.array(sample_texts, pa.string()))
    )

    fs, root = _resolve_filesystem(store_path)
    fs.create_dir(f"{root}/shards")
    with fs.open_output_stream(f"{root}/dictionary.bin") as sink:
        sink.write(dictionary)

    get_serializer = cache_per_worker(spark, build_serializer, tokenizer_json)
    # The last two sort keys let range partitioning split a skewed doc_id, even one with a third of all rows.
    keyed_df = select_id_and_text(docs).withColumns(
        {"draw": xxhash64("text"), "origin": spark_partition_id()}
    )
    sorted_df = keyed_df.orderBy("doc_id", "draw", "origin").select("doc_id", "text")
    index_df = map_slices(
        sorted_df,
        lambda batches: _write_shard(batches, store_path, dictionary, get_serializer()),
        "doc_id long, shard int, start long, n_tokens long, file string, offset long, length int",
        _TEXT_BYTES_PER_BATCH,
    )
    with materialized(index_df, "frames") as materialized_df:
        _with_global_offsets(materialized_df).orderBy("start").write.parquet(
            f"{store_path}/index"
        )


def read_token_store(
    spark: SparkSession, store_path: str, predicate: Column | str = "true"
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for documents whose index rows match ``predicate``.

    Only the matching frames are read. ``ids`` is binary and can be decoded with ``np.frombuffer(ids, "<u4")``. The
    job fails if a shard was written with a different dictionary or a frame is corrupt.
    """
    store_path = files.qualify_path(spark, store_path)
    index_df = spark.read.parquet(f"{store_path}/index").filter(predicate)
    # The index is tiny relative to the data it references, so its input splits would give too little parallelism.
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        index_df.select("file").distinct().count(),
    )
    partitioned_df = index_df.repartitionByRange(
        n_partitions, "start"
    ).sortWithinPartitions("start")
    return map_slices(
        partitioned_df.select("file", "offset", "length", "doc_id", "start"),
        lambda batches: _read_frames(batches, store_path),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", path.removeprefix("file:")))


def _train_dictionary(samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data: fall back to using the raw samples as the dictionary content.
        return bytes(8) + b"".join(samples)[:DICTIONARY_BYTES]


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    store_path: str,
    dictionary: bytes,
    serializer: IdSerializer,
) -> Iterator[list]:
    """Write one partition as a shard and yield its index rows, with ``start`` offsets relative to the shard."""
    if (first_batch := next(batches, None)) is None:
        return
    fs, root = _resolve_filesystem(store_path)
    shard_id = TaskContext.get().partitionId()
    filename = f"{shard_id:06d}-{uuid.uuid4().hex}.bin"
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    start, offset = 0, struct.calcsize(_HEADER)
    with fs.open_output_stream(f"{root}/shards/{filename}", buffer_size=2**20) as sink:
        sink.write(
            struct.pack(
                _HEADER,
                _MAGIC,
                serializer.id_bytes,
                hashlib.sha256(dictionary).digest(),
            )
        )
        for batch in chain([first_batch], batches):
            rows = []
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), serializer.serialize(batch["text"])
            ):
                n_tokens, length = len(ids) // serializer.id_bytes, sink.write(
                    compressor.compress(ids)
                )
                rows.append(
                    (doc_id, shard_id, start, n_tokens, filename, offset, length)
                )
                start, offset = start + n_tokens, offset + length
            yield rows_to_columns(rows)


def _with_global_offsets(index_df: DataFrame) -> DataFrame:
    """Add the token count of preceding shards to ``start``. The unpartitioned window has only one row per shard."""
    totals_df = index_df.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    offsets_df = totals_df.select(
        "shard",
        (F.sum("total").over(Window.orderBy("shard")) - col("total")).alias("base"),
    )
    return (
        index_df.join(offsets_df, "shard")
        .withColumn("start", col("base") + col("start"))
        .drop("shard", "base")
    )


def _read_frames(batches: Iterator[pa.RecordBatch], store_path: str) -> Iterator[list]:
    fs, root = _resolve_filesystem(store_path)
    with fs.open_input_file(f"{root}/dictionary.bin") as source:
        dictionary = source.read()
    decompressor = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )
    entries = chain.from_iterable(map(row_values, batches))
    for (filename, _), batch_entries in groupby(
        entries, lambda entry: (entry[0], entry[-1] // _IDS_PER_BATCH)
    ):
        rows = []
        with fs.open_input_file(f"{root}/shards/{filename}") as source:
            magic, id_bytes, digest = struct.unpack(
                _HEADER, source.read(struct.calcsize(_HEADER))
            )
            if (magic, digest) != (_MAGIC, hashlib.sha256(dictionary).digest()):
                raise ValueError(
                    f"shard {filename} was not written with the dictionary of {store_path}"
                )
            for group in _group_contiguous_frames(batch_entries):
                buffer = io.BytesIO(
                    source.read_at(sum(entry[2] for entry in group), group[0][1])
                )
                for _, _, length, doc_id, start in group:
                    ids = np.frombuffer(
                        decompressor.decompress(buffer.read(length)), f"<u{id_bytes}"
                    )
                    rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes()))
        yield rows_to_columns(rows)


def _group_contiguous_frames(entries: Iterator[tuple]) -> list[list[tuple]]:
    """Group a shard's index entries into contiguous byte ranges, so each group needs only one read."""
    groups, end = [], None
    for entry in entries:
        _, offset, length, *_ = entry
        if offset != end:
            groups.append([])
        groups[-1].append(entry)
        end = offset + length
    return groups
