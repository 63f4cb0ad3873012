"""Groups of near duplicates: circulant MinHash, banding, and exact Jaccard verification.

The pairs of a bucket are never listed, yet no link between different groups is left unchecked:

1. Documents with equal sets are represented by one of them.
2. Each member of a bucket is compared with the bucket's lowest member. These *stars* take linear work and unite
   most of a group, however large it is.
3. Buckets whose members still lie in several groups are pooled into *neighbourhoods*, which are compared in tiles
   of bounded size. The largest group of a neighbourhood is not compared with itself again, and a tile returns only
   the links that unite groups.

Links are confirmed on the words themselves, not on hashes.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    col,
    explode,
    first,
    greatest,
    least,
    length,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from kerbflow.llm.minhash import SimilarityConfig, compute_band_signatures
from kerbflow.llm.tasks import (
    rows_to_columns,
    select_id_and_text,
    map_slices,
    row_values,
)
from kerbflow.llm.words import distinct
from kerbflow.operators.components import with_component
from kerbflow.operators.membership import join_keys
from kerbflow.scratch import materialize

# Target block size; a tile holds two blocks. Each text adds _ROW_BYTES of overhead, which also bounds the row count.
BLOCK_BYTES = 2**20
_ROW_BYTES = 2**11
# A neighbourhood with more blocks than this outside its largest component is treated as skewed and pruned.
_SKEW_THRESHOLD_BLOCKS = 8
_COLUMN_BATCH_SIZE = 4_096

_EDGE_SCHEMA = "source long, target long"


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the component) and ``kept`` (whether the
    document has that id).

    Rows that share an id are treated as one document, which matches if any of its rows does. Rows with no words or
    a null id never match and are kept. ``block_bytes`` affects only partitioning, not the result.
    """
    signatures = materialize(compute_band_signatures(docs, config), "signatures")
    valid = signatures.dropna(subset=["doc_id", "digest"])
    unique_sets = valid.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets")
    )
    unique_sets = materialize(unique_sets, "sets")
    exact_matches = valid.join(
        unique_sets.select("digest", col("doc_id").alias("target")), "digest"
    )

    members = materialize(_find_bucket_collisions(unique_sets), "buckets")
    # A single band can collide by chance or through a common line. True near duplicates share a third of all bands.
    candidates = (
        members.groupBy("doc_id")
        .count()
        .filter(col("count") >= min(2, config.bands))
        .select("doc_id")
    )
    texts = materialize(
        join_keys(
            select_id_and_text(docs, "binary"), col("doc_id"), candidates, "semi"
        ).distinct(),
        "texts",
    )

    star_edges = materialize(_build_star_edges(members, texts, config), "stars")
    neighbours = materialize(
        _build_neighbourhoods(members, star_edges).join(texts, "doc_id"),
        "neighbourhoods",
    )
    tile_edges = _build_tile_edges(
        _with_skip_group(neighbours, config, block_bytes), config, block_bytes
    )

    edges = star_edges.union(tile_edges).union(exact_matches.select("doc_id", "target"))
    components = with_component(
        signatures.select("doc_id", "n_shingles"), edges, "doc_id"
    )
    is_root = col("doc_id").eqNullSafe(col("component"))
    return components.select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        is_root.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, breaking ties by text."""
    groups = (
        find_near_duplicate_groups(docs, config)
        .dropna(subset=["doc_id"])
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicates = materialize(
        groups.filter(~col("kept") | (col("count") > 1)), "surplus"
    )
    unique_docs = join_keys(docs, col("doc_id"), duplicates.select("doc_id"), "anti")
    if duplicates.filter("kept").isEmpty():
        return unique_docs
    tied_docs = join_keys(
        docs, col("doc_id"), duplicates.filter("kept").select("doc_id"), "semi"
    )
    rows = tied_docs.select("doc_id", "text", struct("*").alias("row"))
    first_row = min_by("row", struct("text", col("row").cast("string")))
    return unique_docs.union(
        rows.groupBy("doc_id").agg(first_row.alias("row")).select("row.*")
    )


def _find_bucket_collisions(signatures: DataFrame) -> DataFrame:
    """Return the members of multi-member buckets, with each bucket's ``size`` and ``pivot`` (lowest id)."""
    members = signatures.select("doc_id", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    return members.join(buckets.filter(col("size") > 1), "bucket")


def _build_star_edges(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            edges, pivot_cache = [], {}
            for doc_id, pivot, text, pivot_text in row_values(batch):
                if pivot_text not in pivot_cache:
                    pivot_cache[pivot_text] = config.shingles(pivot_text)
                shingles = config.shingles(text)
                pivot_shingles = pivot_cache[pivot_text]
                if config.links(
                    len(shingles & pivot_shingles), len(shingles), len(pivot_shingles)
                ):
                    edges.append((doc_id, pivot))
            yield rows_to_columns(edges)

    id_pairs = (
        members.filter(col("doc_id") != col("pivot"))
        .select("doc_id", "pivot")
        .distinct()
    )
    text_pairs = id_pairs.join(texts, "doc_id").join(
        texts.toDF("pivot", "pivot_text"), "pivot"
    )
    return map_slices(
        text_pairs.select("doc_id", "pivot", "text", "pivot_text"),
        verify_pairs,
        _EDGE_SCHEMA,
    )


def _build_neighbourhoods(members: DataFrame, star_edges: DataFrame) -> DataFrame:
    """Merge multi-component buckets by their lowest component id, to avoid comparing a pair once per band."""
    labeled = with_component(
        members.filter(col("size") > 2).select("bucket", "doc_id"), star_edges, "doc_id"
    )
    ranges = labeled.groupBy("bucket").agg(
        F.min("component").alias("hood"), F.max("component").alias("highest")
    )
    mixed_buckets = ranges.filter(col("hood") < col("highest"))
    return (
        labeled.join(mixed_buckets, "bucket")
        .select("hood", "component", "doc_id")
        .distinct()
    )


def _plan_block_layouts(neighbours: DataFrame, block_bytes: int) -> DataFrame:
    """Return each neighbourhood's largest skip group (``core``) and the block counts for it and the other members."""
    group_sizes = neighbours.groupBy("hood", "kin").agg(
        F.sum(length("text") + _ROW_BYTES).alias("bytes")
    )
    return group_sizes.groupBy("hood").agg(
        max_by("kin", struct("bytes", "kin")).alias("core"),
        ceil(F.max("bytes") / block_bytes).alias("core_blocks"),
        ceil((F.sum("bytes") - F.max("bytes")) / block_bytes).alias("other_blocks"),
    )


def _with_skip_group(
    neighbours: DataFrame, config: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Add ``kin``, a skip group whose members need not be compared with each other. It defaults to the component.

    Templated texts can skew a neighbourhood without being near duplicates. In skewed neighbourhoods, two exact
    bounds keep the work linear. Both use a member's *exclusive* shingles, which occur in no other component. If
    these alone exceed the difference allowed by the similarity threshold, the member is pruned. If they exceed the
    member's half of that allowance, it is assigned to the null skip group shared by all such members.
    """
    neighbours = neighbours.withColumn("kin", col("component"))
    skewed = materialize(
        _plan_block_layouts(neighbours, block_bytes).filter(
            col("other_blocks") > _SKEW_THRESHOLD_BLOCKS
        ),
        "crowds",
    )
    if skewed.isEmpty():
        return neighbours

    keyed = neighbours.withColumn("member", xxhash64("doc_id", "text"))
    counts = _count_exclusive_shingles(keyed.join(skewed, "hood", "semi"), config).join(
        skewed, "hood"
    )
    n_exclusive = col("private")
    size = col("size")
    percent = config.percent
    exceeds_bound = n_exclusive * 100 > size * (100 - percent)
    exceeds_half = (n_exclusive * (100 + percent) > size * (100 - percent)) & (
        col("component") != col("core")
    )
    pruned = keyed.join(counts, ["hood", "member"], "left").filter(
        ~exceeds_bound.eqNullSafe(True)
    )
    pruned = pruned.withColumn(
        "kin", when(exceeds_half, None).otherwise(col("component"))
    )
    return materialize(pruned.select(neighbours.columns), "kin")


def _count_exclusive_shingles(crowd: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Count each member's shingles (``size``) and those exclusive to its component (``private``).

    Members with no exclusive shingles are omitted.
    """
    key_cols = ["hood", "component", "member"]

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            shingle_sets = [
                config.shingle_hashes(text) for text in batch["text"].to_pylist()
            ]
            sizes = np.array([len(hashes) for hashes in shingle_sets])
            per_member = *(batch[name].to_numpy() for name in key_cols), sizes
            yield [
                *(np.repeat(values, sizes) for values in per_member),
                np.concatenate(shingle_sets).view(np.int64),
            ]

    schema = "hood long, component long, member long, size long, shingle long"
    shingles = map_slices(crowd.select(*key_cols, "text"), explode_shingles, schema)
    flags = shingles.groupBy("hood", "shingle").agg(
        (F.min("component") == F.max("component")).alias("one_group")
    )
    exclusive = shingles.join(flags.filter("one_group"), ["hood", "shingle"], "semi")
    return exclusive.groupBy("hood", "member", "size").agg(
        F.count("*").alias("private")
    )


def _build_tile_edges(
    neighbours: DataFrame, config: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Find edges by comparing each non-core block with every other block in its neighbourhood, core included."""
    n_other = col("other_blocks")
    n_core = col("core_blocks")
    in_core = col("kin").eqNullSafe(col("core"))
    row_hash = xxhash64("doc_id", "text")
    block = when(in_core, n_other + pmod(row_hash, n_core)).otherwise(
        pmod(row_hash, n_other)
    )
    partner_blocks = sequence(
        lit(0).cast("long"), when(in_core, n_other).otherwise(n_other + n_core) - 1
    )
    tiles = (
        neighbours.join(
            _plan_block_layouts(neighbours, block_bytes).filter(n_other > 0), "hood"
        )
        .withColumn("block", block)
        .withColumn("partner", explode(array_except(partner_blocks, array("block"))))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select("hood", "low", "high", "component", "text")
    )
    return tiles.groupBy("hood", "low", "high").applyInArrow(
        lambda tile: _build_spanning_forest(tile, config), _EDGE_SCHEMA
    )


def _build_spanning_forest(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of the edges between components in one tile."""
    sizes, intersections = _compute_intersection_sizes(
        [config.shingles(text) for text in tile["text"].to_pylist()]
    )
    components = tile["component"].to_numpy().copy()
    edges = []
    for member, is_similar in enumerate(
        config.links(intersections, sizes[:, None], sizes)
    ):
        adjacent = distinct(components[is_similar & (components != components[member])])
        if len(adjacent):
            edges += [(components[member], other) for other in adjacent]
            components[np.isin(components, adjacent)] = components[member]
    sources, targets = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"source": sources, "target": targets})


def _compute_intersection_sizes(sets: list[set]) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each set and a matrix of pairwise intersection sizes.

    The matrix is the incidence matrix times its transpose. Only off-diagonal entries are valid.
    """
    sizes = np.array([len(items) for items in sets])
    shingle_ids = {}
    counter = count()
    shingles = np.concatenate(
        [
            np.fromiter(map(shingle_ids.setdefault, items, counter), np.int64)
            for items in sets
        ]
    )
    is_shared = np.bincount(shingles) > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared[shingles]]
    columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = int(is_shared.sum())
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, n_columns - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return sizes, intersections
