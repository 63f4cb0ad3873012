"""A sharded count-min sketch (Cormode and Muthukrishnan, 2005), sized to its input and never collected on one node.

Each key hashes to one *shard* and to one counter in each of that shard's rows. Every batch in a partition is sketched
locally, and its non-zero counters are shuffled to their shards and summed. Its keys are then sent as probes.
Counters saturate at two, which is enough to detect duplicates.

Keys already flagged as duplicates within their batch skip the probe. Each batch therefore sends a key to its shard
at most once, so even a hot key present in a third of all rows does not cause skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from kerbflow.llm.tasks import rows_to_columns, map_slices, row_values
from kerbflow.llm.words import mix_hashes

_BATCH_BYTES = 4 * 2**20
# Message types, in the order a shard processes them.
_COUNTERS, _PROBES, _SETTLED = range(3)


@dataclass(frozen=True)
class SketchSize:
    """Sketch dimensions: ``depth`` rows, each with ``counters_per_key`` one-byte counters per key.

    Each shard is sized for at most ``max_shard_keys`` keys. The defaults give a false positive rate of about 0.4%.
    """

    depth: int = 2
    counters_per_key: float = 16
    max_shard_keys: int = 2**21


def find_candidate_duplicate_keys(
    df: DataFrame, size: SketchSize = SketchSize()
) -> DataFrame:
    """Return ``doc_id`` and ``key`` for every key that occurs in multiple rows, plus a few false positives.

    ``df`` must be materialized, with a ``doc_id`` and a binary ``keys`` of distinct 64-bit hashes, both non-null.
    """
    total_keys = df.agg(F.sum(length("keys") / 8)).first()[0] or 1
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(math.ceil(total_keys / size.max_shard_keys), 4 * num_partitions)
    width = math.ceil(total_keys / num_shards * size.counters_per_key)
    shard_size = size.depth * width

    def hash_to_cells(keys: np.ndarray) -> np.ndarray:
        offsets = mix_hashes(keys) % num_shards * shard_size
        return np.stack(
            [
                offsets + row * width + mix_hashes(mix_hashes(keys) + row) % width
                for row in range(size.depth)
            ]
        )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            packed = batch["keys"].to_pylist()
            keys = np.frombuffer(b"".join(packed), np.uint64)
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), [len(doc_keys) // 8 for doc_keys in packed]
            )
            entries = np.column_stack((doc_ids, keys.view(np.int64)))
            cells = hash_to_cells(keys)
            unique_cells, inverse, counts = np.unique(
                cells.ravel(), return_inverse=True, return_counts=True
            )
            is_local_dup = counts[inverse].reshape(cells.shape).min(axis=0) > 1
            counters = (unique_cells % shard_size * 2 + (counts > 1)).astype(np.uint32)
            yield _pack_shard_messages(_COUNTERS, unique_cells // shard_size, counters)
            yield _pack_shard_messages(
                _PROBES, cells[0, ~is_local_dup] // shard_size, entries[~is_local_dup]
            )
            yield _pack_shard_messages(
                _SETTLED,
                mix_hashes(doc_ids[is_local_dup].view(np.uint64)) % num_shards,
                entries[is_local_dup],
            )

    def merge_and_probe(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        current_shard = None
        for batch in batches:
            candidates = [np.empty((0, 2), np.int64)]
            for shard, kind, payload in row_values(batch):
                if shard != current_shard:
                    current_shard = shard
                    merged = np.zeros(shard_size, np.uint8)
                if kind == _COUNTERS:
                    cells, is_repeated = np.divmod(np.frombuffer(payload, np.uint32), 2)
                    merged[cells] = np.minimum(merged[cells] + 1 + is_repeated, 2)
                    continue
                entries = np.frombuffer(payload, np.int64).reshape(-1, 2)
                if kind == _PROBES:
                    entries = entries[
                        merged[
                            hash_to_cells(entries[:, 1].view(np.uint64)) % shard_size
                        ].min(axis=0)
                        > 1
                    ]
                candidates.append(entries)
            yield list(np.concatenate(candidates).T)

    messages = map_slices(
        df.select("doc_id", "keys"),
        sketch_batches,
        "shard long, kind byte, payload binary",
        _BATCH_BYTES,
    )
    shuffled = messages.repartition("shard").sortWithinPartitions("shard", "kind")
    return map_slices(shuffled, merge_and_probe, "doc_id long, key long")


def _pack_shard_messages(
    kind: int, shard_ids: np.ndarray, values: np.ndarray
) -> list[tuple]:
    """Group ``values`` by ``shard_ids`` and serialize them into one message per shard."""
    order = np.argsort(shard_ids, kind="stable")
    unique_shards, starts = np.unique(shard_ids[order], return_index=True)
    groups = np.split(values[order], starts[1:])
    return rows_to_columns(
        (shard, kind, group.tobytes())
        for shard, group in zip(unique_shards.tolist(), groups)
    )
