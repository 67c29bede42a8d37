"""Near-duplicate text detection using a multi-index Hamming join on MinHash signatures.

Texts with identical shingle sets collapse into one *node*. Nodes that share a multi-index key form a *bucket*. The
result matches an all-pairs comparison within every bucket, but most pairs are never generated:

1. Each member is compared with the most central member of its bucket, the *pivot*. This connects a cluster of
   near-duplicates with about one comparison per member.
2. Members still outside the pivot's group are compared with the whole bucket, in tiles. A large cluster produces many
   heavily overlapping buckets. These are merged (*pooled*) so that each member is shuffled only once.

Pairs are first filtered by the Hamming distance between their signatures. Candidates within the radius are then
verified against their full shingle sets, fetching only the texts involved.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from xxhash import xxh3_128_digest

from blackspot.llm.batches import (
    iter_values,
    iter_row_groups,
    to_list_array,
    with_memory_release,
    matrix_row_offsets,
    encode_utf8,
)
from blackspot.llm.joins import (
    ROW_KEY,
    selective_join,
    select_with_row_key,
    select_keyed_texts,
    unwrap_document,
    with_group_aggregates,
    join_document_results,
)
from blackspot.llm.minhash import MultiIndex, shingle_sets
from blackspot.llm.tiles import read_tiles, find_collision_buckets, tiled
from blackspot.operators.components import connected_components
from blackspot.workspace import materialize, materialize_with_metric, scratch_space

_SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "signature": pa.binary()}
)
_CELL_SCHEMA = pa.schema(
    {"cell": pa.int64(), "node": pa.int64(), "partners": pa.list_(pa.int64())}
)
# Limits the number of shingles and pairs a task verifies at a time.
_CELL_LOAD = 2**20
# Estimated cost of shuffling one signature to a tile, in signature comparisons.
_SENDING_COST = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Lower thresholds require an ``index`` with a larger radius. ``block_size`` only limits the work per tile.
    """

    percent: int = 75
    shingle_words: int = 5
    index: MultiIndex = MultiIndex()
    block_size: int = 1024


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept`` for each row.

    Texts are tokenized on ASCII whitespace, and A-Z are lowercased. A text shorter than the shingle size produces a
    single shingle. Null and blank texts have no shingles and never match, even with identical texts.

    Duplicate input rows are preserved. A row with a null id is matched as usual, but never provides the group's id
    and is never ``kept``. Other columns are ignored, and empty input returns an empty result.
    """
    sketches = materialize(_compute_sketches(documents, similarity))
    groups = _cluster_sketches(documents, sketches, similarity)
    component_ids = with_group_aggregates(
        groups, "group", F.min("first_id").alias("component_id")
    ).select("digest", "component_id")
    rows = sketches.join(component_ids, "digest", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )
    is_representative = coalesce(col("doc_id") == col("component_id"), lit(False))
    return rows.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, with all columns unchanged.

    The row with the smallest id is kept; null ids sort last and ties are broken by text hash. All rows with null or
    blank text are kept.
    """
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    with scratch_space(documents.sparkSession) as persist_result:
        sketches = materialize(_compute_sketches(documents, similarity))
        grouped = sketches.join(
            _cluster_sketches(documents, sketches, similarity), "digest"
        )
        row_counts = materialize(
            grouped.groupBy("group", "doc_id", *ROW_KEY).agg(count("*").alias("copies"))
        )
        keep_flags = with_group_aggregates(
            row_counts, "group", F.min(sort_key).alias("first")
        )
        keep_flags = keep_flags.withColumn("stays", sort_key == col("first")).where(
            "NOT stays OR copies > 1"
        )
        flagged = join_document_results(
            documents, persist_result(keep_flags.select(*ROW_KEY, "stays"))
        )
    return unwrap_document(
        flagged.where("stays IS NULL").unionByName(
            flagged.where("stays").dropDuplicates(ROW_KEY)
        )
    )


def _cluster_sketches(
    documents: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``group`` and ``first_id`` for each shingle set ``digest`` that has an exact or near duplicate."""
    with scratch_space(documents.sparkSession) as persist_result:
        nodes = materialize(
            sketches.where("n_shingles > 0")
            .groupBy("digest", "n_shingles", "signature")
            .agg(
                count("*").alias("copies"),
                F.min("doc_id").alias("first_id"),
                F.min(struct(ROW_KEY)).alias("row"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        members = _bucket_members(nodes, similarity.index)
        edges = materialize(
            _confirm(
                _pivot_candidates(members, nodes, similarity.index),
                nodes,
                documents,
                similarity,
            )
        )
        components = connected_components(edges)

        cross_edges = _confirm(
            _cross_group_candidates(members, components, nodes, similarity),
            nodes,
            documents,
            similarity,
        )
        cross_edges, n_cross_edges = materialize_with_metric(cross_edges, count("*"))
        if n_cross_edges:
            components = connected_components(edges.union(cross_edges))
        groups = nodes.join(components, "node", "left").where(
            "copies > 1 OR component IS NOT NULL"
        )
        return persist_result(
            groups.select(
                "digest", "first_id", coalesce("component", "node").alias("group")
            )
        )


def _compute_sketches(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    @arrow_udf(from_arrow_type(_SKETCH_TYPE))
    def sketch(texts: pa.Array) -> pa.Array:
        sketches = [
            (
                len(shingles),
                xxh3_128_digest(shingles),
                similarity.index.signature(shingles).tobytes(),
            )
            for shingles in shingle_sets(iter_values(texts), similarity.shingle_words)
        ]
        return pa.array(sketches, _SKETCH_TYPE)

    sketched = select_with_row_key(
        documents, "doc_id", sketch(encode_utf8(col("text"))).alias("sketch")
    )
    return sketched.select(*ROW_KEY, "doc_id", "sketch.*")


def _bucket_members(nodes: DataFrame, index: MultiIndex) -> DataFrame:
    """Return ``bucket``, ``key_number``, ``size``, ``pivot`` and ``node`` for buckets with at least two nodes."""

    @arrow_udf("array<bigint>")
    def index_keys(signatures: pa.Array) -> pa.Array:
        keys = index.keys(index.unpack(signatures))
        return to_list_array(keys.ravel(), matrix_row_offsets(keys))

    entries = nodes.select(
        "node", posexplode(index_keys("signature")).alias("key_number", "bucket")
    )
    collision_buckets = find_collision_buckets(
        nodes.select("signature"),
        lambda batch: index.keys(index.unpack(batch["signature"])),
    )
    # An original text shares more keys with its near-duplicates than they share with each other.
    centrality = F.sum("size").over(Window.partitionBy("node"))
    members = materialize(
        selective_join(entries, collision_buckets, ["bucket"]).withColumn(
            "centrality", centrality
        )
    )
    pivot = F.max(struct("centrality", "node"))["node"].alias("pivot")
    return materialize(
        with_group_aggregates(members, "bucket", pivot).drop("centrality")
    )


def _pivot_candidates(
    members: DataFrame, nodes: DataFrame, index: MultiIndex
) -> DataFrame:
    """Return the (pivot, member) pairs within the Hamming radius, batched into cells."""

    def iter_candidate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            mismatches = index.unpack(batch["signature"]) != index.unpack(
                batch["pivot_signature"]
            )
            candidates = batch.filter(
                np.count_nonzero(mismatches, axis=1) <= index.radius
            )
            yield from zip(
                *(
                    candidates[name].to_pylist()
                    for name in ("pivot", "pivot_shingles", "node", "n_shingles")
                )
            )

    node_signatures = nodes.select("node", "n_shingles", "signature")
    return (
        members.where("node != pivot")
        .select("node", "pivot")
        .distinct()
        .join(node_signatures, "node")
        .join(
            node_signatures.toDF("pivot", "pivot_shingles", "pivot_signature"), "pivot"
        )
        .mapInArrow(
            lambda batches: _batch_pairs_into_cells(iter_candidate_pairs(batches)),
            from_arrow_schema(_CELL_SCHEMA),
        )
    )


def _cross_group_candidates(
    members: DataFrame,
    components: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the remaining pairs within the Hamming radius that span two groups, batched into cells."""
    index = similarity.index

    def iter_candidate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for rows, tiles in read_tiles(batches):
            node_ids, sizes, group_ids = (
                rows[name].to_numpy() for name in ("node", "n_shingles", "group")
            )
            signatures = index.unpack(rows["signature"])
            key_numbers = rows["key_numbers"]
            keys = index.keys(signatures)
            key_mask = np.zeros(keys.shape, dtype=bool)
            key_mask[
                np.arange(len(node_ids)).repeat(key_numbers.value_lengths()),
                key_numbers.flatten().to_numpy(),
            ] = True
            for left, right in tiles:
                is_candidate = index.within_radius(
                    signatures[left], signatures[right]
                ) & (group_ids[left, None] != group_ids[right])
                a, b = np.nonzero(
                    np.triu(is_candidate) if left == right else is_candidate
                )
                a, b = a + left.start, b + right.start
                # Emit each pair only from its first shared bucket to avoid duplicates.
                first_key = _first_shared_key(keys, a, b)
                should_emit = key_mask[a, first_key] & key_mask[b, first_key]
                a, b = a[should_emit], b[should_emit]
                yield from zip(
                    node_ids[a].tolist(),
                    sizes[a].tolist(),
                    node_ids[b].tolist(),
                    sizes[b].tolist(),
                )

    non_pivot_members = materialize(
        members.where("size > 2 AND node != pivot")
        .join(components, "node", "left")
        .join(components.toDF("pivot", "pivot_component"), "pivot", "left")
        .withColumns(
            {
                "group": coalesce("component", "node"),
                "pool": coalesce("pivot_component", "pivot"),
            }
        )
        .select(
            "pool",
            "bucket",
            "key_number",
            "node",
            "group",
            expr("group = pool").alias("settled"),
        )
    )
    with_counts = with_group_aggregates(
        non_pivot_members,
        "bucket",
        *_member_counts(),
        (F.min("group") != F.max("group")).alias("divided")
    )
    multi_group_buckets = _pool_buckets(
        materialize(with_counts.where("divided").drop("divided"))
    )
    tiles = tiled(
        multi_group_buckets.join(
            nodes.select("node", "n_shingles", "signature"), "node"
        ),
        similarity.block_size,
    )
    return tiles.mapInArrow(
        lambda batches: _batch_pairs_into_cells(iter_candidate_pairs(batches)),
        from_arrow_schema(_CELL_SCHEMA),
    )


def _member_counts() -> tuple[Column, Column]:
    return count_if(~col("settled")).alias("n_open"), count_if("settled").alias(
        "n_settled"
    )


def _pool_buckets(members: DataFrame) -> DataFrame:
    """Merge buckets whose pivots are in the same group (``pool``) when that lowers the estimated cost.

    ``key_numbers`` identifies each member's original buckets. ``members`` is read twice, so materialize it first.
    """
    cost = col("n_open") + _SENDING_COST
    distinct_members = materialize(
        members.groupBy("pool", "node", "group", "settled").agg(
            collect_list("key_number").alias("key_numbers"),
            F.min("bucket").alias("first"),
            F.sum(cost).alias("cost"),
        )
    )
    pools = materialize(
        distinct_members.groupBy("pool")
        .agg(
            F.min("first").alias("bucket"),
            *_member_counts(),
            F.sum("cost").alias("cost_apart")
        )
        .where((col("n_open") + col("n_settled")) * cost < col("cost_apart"))
        .drop("cost_apart")
    )
    unpooled = (
        members.join(pools, "pool", "anti")
        .withColumn("key_numbers", array("key_number"))
        .drop("key_number")
    )
    return (
        distinct_members.drop("first", "cost")
        .join(pools, "pool")
        .unionByName(unpooled)
        .drop("pool")
    )


def _first_shared_key(keys: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the index of the first key shared by each pair of rows. Pairs within the radius always share a key."""
    first_key = np.zeros(len(a), dtype=np.int32)
    unmatched = np.arange(len(a))
    for key in keys.T:
        if not len(unmatched):
            break
        unmatched = unmatched[key[a[unmatched]] != key[b[unmatched]]]
        first_key[unmatched] += 1
    return first_key


def _batch_pairs_into_cells(
    pairs: Iterable[tuple[int, int, int, int]],
) -> Iterator[pa.RecordBatch]:
    """Batch node pairs into *cells* bounded by shingle and pair count, so each text is fetched once per cell."""
    cell_id, partners, load = TaskContext.get().partitionId() << 32, {}, 0

    def build_batch() -> pa.RecordBatch:
        return pa.record_batch(
            [[cell_id] * len(partners), list(partners), list(partners.values())],
            schema=_CELL_SCHEMA,
        )

    for a, size_a, b, size_b in pairs:
        load += 1 + size_a * (a not in partners) + size_b * (b not in partners)
        partners.setdefault(a, []).append(b)
        partners.setdefault(b, [])
        if load >= _CELL_LOAD:
            yield build_batch()
            cell_id, partners, load = cell_id + 1, {}, 0
    yield build_batch()


def _confirm(
    cells: DataFrame,
    nodes: DataFrame,
    documents: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity and return edges (``a``, ``b``) spanning the matches."""

    def verify_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_row_groups(batches):
            _, node_ids, partners, texts = zip(*rows)
            shingles = dict(
                zip(node_ids, shingle_sets(texts, similarity.shingle_words))
            )
            edges = list(
                _find_spanning_edges(
                    shingles, zip(node_ids, partners), similarity.percent
                )
            )
            yield pa.record_batch(
                list(np.array(edges, dtype=np.int64).reshape(-1, 2).T), names=["a", "b"]
            )

    candidate_rows = materialize(
        materialize(cells).join(nodes.select("node", "row.*"), "node")
    )
    return (
        selective_join(
            select_keyed_texts(documents), candidate_rows, ROW_KEY, distinct=True
        )
        .select("cell", "node", "partners", "data")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(with_memory_release(verify_cells), "a bigint, b bigint")
    )


def _find_spanning_edges(
    shingles: dict[int, np.ndarray], partners: Iterable[tuple], min_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield pairs that meet the Jaccard threshold, using union-find to skip those already connected."""
    parent = {node: node for node in shingles}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, candidates in partners:
        for b in candidates:
            if find_root(a) != find_root(b):
                n_shared = len(
                    np.intersect1d(shingles[a], shingles[b], assume_unique=True)
                )
                if 100 * n_shared >= min_percent * (
                    len(shingles[a]) + len(shingles[b]) - n_shared
                ):
                    parent[find_root(b)] = find_root(a)
                    yield a, b
