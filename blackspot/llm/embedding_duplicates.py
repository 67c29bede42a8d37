"""Group near-duplicate embeddings using Euclidean p-stable locality-sensitive hashing (LSH; Datar et al., 2004).

For unit vectors, high cosine similarity means short Euclidean distance. Each hash table partitions the space with
several random projections quantised to a fixed width, so nearby vectors often share a bucket and distant ones rarely
do. Similarities are computed only within buckets, one tile at a time. Instead of all matching pairs, a tile emits each
member's link count and one link that preserves connectivity. Members of a clique are already known to be linked, so
they are only compared with vectors outside it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from blackspot.functions.reshape import pushdown_barrier
from blackspot.llm.batches import to_list_array, matrix_row_offsets, mix64
from blackspot.llm.joins import selective_join, with_group_aggregates
from blackspot.llm.tiles import label_components, read_tiles, tiled
from blackspot.llm.vectors import as_matrix, l2_normalize, is_valid_vector
from blackspot.operators.components import connected_components
from blackspot.workspace import materialize

MIN_COSINE = 0.93
_VECTOR_KEY = ["digest", "second_digest"]
_PROJECTIONS_AT_ONCE = 2**20
# For buckets of at least this size, finding a clique is cheaper than comparing all pairs.
_CROWD = 32
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class StableHashing:
    """P-stable LSH with ``n_tables`` hash tables of ``n_projections`` Gaussian projections quantised to ``width``."""

    dimension: int
    width: float
    n_projections: int
    n_tables: int

    @classmethod
    def sized(
        cls, dimension: int, n_vectors: int, min_cosine: float, miss_chance: float
    ) -> "StableHashing":
        """Choose LSH parameters that separate unrelated vectors and cap the false negative rate at ``miss_chance``."""
        max_distance = math.sqrt(max(2 - 2 * min_cosine, 1e-4))
        width = 4 * max_distance
        n_projections = math.ceil(
            math.log(4 * n_vectors + 1)
            / -math.log(_collision_probability(width / math.sqrt(2)))
        )
        table_recall = _collision_probability(width / max_distance) ** n_projections
        return cls(
            dimension,
            width,
            n_projections,
            math.ceil(math.log(miss_chance) / math.log1p(-table_recall)),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket of each vector in each hash table. The vectors must have unit length."""
        axes, shifts, multipliers = self._functions
        buckets = np.empty((len(vectors), self.n_tables), dtype=np.int64)
        step = max(1, _PROJECTIONS_AT_ONCE // len(shifts))
        for start in range(0, len(vectors), step):
            cells = np.floor(
                (_quantize(vectors[start : start + step]) @ axes + shifts) / self.width
            ).astype(np.int64)
            cell_hashes = (2 * cells + 1).view(np.uint64) * multipliers
            table_hashes = cell_hashes.reshape(
                -1, self.n_tables, self.n_projections
            ).sum(axis=2)
            buckets[start : start + step] = mix64(table_hashes).view(np.int64)
        return buckets

    @cached_property
    def _functions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rng = np.random.default_rng(0)
        n_hashes = self.n_tables * self.n_projections
        axes = _quantize(rng.standard_normal((self.dimension, n_hashes)))
        return (
            axes,
            rng.uniform(0, self.width, n_hashes),
            rng.integers(2**64, size=n_hashes, dtype=np.uint64),
        )


def find_embedding_duplicate_groups(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_chance: float = 1e-3,
    block_size: int = 1024,
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` cosine similarity of at least ``min_cosine``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of directly linked rows), ``component_id``
    (the smallest ID in its connected component) and ``kept``. Similarities use double precision, and there are no
    false positives. A pair at the threshold is missed with probability at most ``miss_chance``, regardless of input
    size, and closer pairs are missed far less often.

    A row has no links if its label is null, or its vector is null, zero or has a null or non-finite component.
    Shorter vectors are zero-padded. Duplicate rows are preserved and linked to each other. A null ID never identifies
    a group and is not ``kept``. Other columns are ignored; empty input gives an empty result.
    """
    is_valid = col("label").isNotNull() & is_valid_vector(col("embedding"))
    hash_cols = ("label", size("embedding"), "embedding")
    digests = {
        name: when(is_valid, xxhash64(lit(name), *hash_cols)) for name in _VECTOR_KEY
    }
    hashed = embeddings.select("vec_id", "label", "embedding").withColumns(digests)
    nodes = materialize(
        hashed.filter(is_valid)
        .groupBy(*_VECTOR_KEY, "label", "embedding")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    label_stats = nodes.groupBy("label").agg(
        F.max(size("embedding")).alias("dimension"), count("*").alias("n")
    )
    dimension, n_vectors = label_stats.agg(F.max("dimension"), F.max("n")).first()
    hashing = StableHashing.sized(
        dimension or 1, n_vectors or 1, min_cosine, miss_chance
    )

    members = _bucket_members(nodes, hashing)
    cliques = _find_cliques(members, nodes, hashing.dimension, min_cosine)
    candidates = _mark_largest_cliques(members, cliques).join(
        nodes.select("node", "copies", "embedding"), "node"
    )
    matches = materialize(_compare(tiled(candidates, block_size), hashing, min_cosine))
    links = (
        matches.select("node", "linked_to")
        .union(cliques.select("node", "clique"))
        .toDF("a", "b")
    )
    clique_links = with_group_aggregates(
        cliques, "clique", F.sum("copies").alias("size")
    ).selectExpr("node", "size - copies")
    n_links = (
        matches.select("node", "n_links")
        .union(clique_links)
        .groupBy("node")
        .agg(expr("sum(n_links) n_links"))
    )
    grouped = (
        nodes.join(n_links, "node", "left")
        .join(connected_components(links), "node", "left")
        .withColumn("group", coalesce("component", "node"))
        .withColumn("n_links", zeroifnull("n_links") + col("copies") - 1)
    )
    linked_nodes = materialize(
        grouped.filter("n_links > 0").select(
            *_VECTOR_KEY, "group", "first_id", "n_links"
        )
    )
    group_ids = with_group_aggregates(
        linked_nodes, "group", F.min("first_id").alias("component_id")
    )
    result = hashed.join(group_ids, _VECTOR_KEY, "left").withColumn(
        "component_id", coalesce("component_id", "vec_id")
    )
    is_canonical = coalesce(col("vec_id") == col("component_id"), lit(False))
    return result.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        "component_id",
        is_canonical.alias("kept"),
    )


def _bucket_members(nodes: DataFrame, hashing: StableHashing) -> DataFrame:
    """Return ``bucket``, ``table``, ``size`` and ``node`` for each member of a bucket with at least two nodes."""

    @arrow_udf("array<bigint>")
    def hash_to_buckets(vectors: pa.Array) -> pa.Array:
        buckets = hashing.buckets(l2_normalize(as_matrix(vectors, hashing.dimension)))
        return to_list_array(buckets.ravel(), matrix_row_offsets(buckets))

    entries = nodes.select(
        "node", "label", posexplode(hash_to_buckets("embedding")).alias("table", "cell")
    )
    entries = entries.select("node", "table", xxhash64("label", "cell").alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("size"))
    return materialize(
        selective_join(
            entries, materialize(bucket_sizes.filter("size > 1")), ["bucket"]
        )
    )


def _find_cliques(
    members: DataFrame, nodes: DataFrame, dimension: int, min_cosine: float
) -> DataFrame:
    """Assign a ``clique`` to each member of a large bucket within half the threshold angle of that bucket's centre.

    The centre is the node with the smallest ID, which also serves as the clique ID. By the triangle inequality, all
    members of a clique are linked to each other.
    """

    @arrow_udf("double")
    def cosine_similarity(vectors: pa.Array, centres: pa.Array) -> pa.Array:
        left, right = (
            l2_normalize(as_matrix(side, dimension)) for side in (vectors, centres)
        )
        return pa.array((left * right).sum(axis=1))

    candidates = with_group_aggregates(
        members.filter(col("size") >= _CROWD), "bucket", F.min("node").alias("clique")
    )
    return materialize(
        candidates.select("node", "clique")
        .distinct()
        .join(nodes.select("node", "copies", "embedding"), "node")
        .join(nodes.selectExpr("node AS clique", "embedding AS centre"), "clique")
        .select(
            "node",
            "copies",
            "clique",
            pushdown_barrier(cosine_similarity("embedding", "centre")).alias("cosine"),
        )
        .filter(col("cosine") > math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN)
        .groupBy("node", "copies")
        .agg(F.min("clique").alias("clique"))
    )


def _mark_largest_cliques(members: DataFrame, cliques: DataFrame) -> DataFrame:
    """Mark the members of each bucket's largest clique as ``settled`` and drop buckets with no other members."""
    labelled_members = members.join(cliques.select("node", "clique"), "node", "left")
    clique_sizes = (
        labelled_members.filter("clique IS NOT NULL")
        .groupBy("bucket", "clique")
        .count()
    )
    largest = materialize(
        clique_sizes.groupBy("bucket").agg(
            F.max(struct("count", "clique")).alias("largest")
        )
    )
    return (
        labelled_members.join(largest, "bucket", "left")
        .selectExpr(
            "bucket",
            "table",
            "node",
            "coalesce(clique, -1 - node) AS clique",
            "(clique = largest.clique) IS TRUE AS settled",
            "zeroifnull(largest.count) AS n_settled",
            "size - zeroifnull(largest.count) AS n_open",
        )
        .filter("n_open > 0")
    )


def _compare(tiles: DataFrame, hashing: StableHashing, min_cosine: float) -> DataFrame:
    """Compare vectors within each tile and return ``n_links`` and ``linked_to`` for each ``node`` linked in it."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, blocks in read_tiles(batches):
            node, table, copies, clique = (
                rows[name].to_numpy() for name in ("node", "table", "copies", "clique")
            )
            vectors = l2_normalize(as_matrix(rows["embedding"], hashing.dimension))
            n_links = np.zeros_like(copies)
            linked_to = node.copy()
            for left, right in blocks:
                is_match = (vectors[left] @ vectors[right].T >= min_cosine) & (
                    clique[left, None] != clique[right]
                )
                a, b = np.nonzero(is_match)
                b += right.start - left.start
                a, b = a[a < b], b[a < b]
                if not len(a):
                    continue
                tile = slice(left.start, right.stop)
                # Count each link only in the first hash table where the pair collides.
                for earlier_buckets in hashing.buckets(vectors[tile]).T[
                    : table[tile.start]
                ]:
                    no_collision = earlier_buckets[a] != earlier_buckets[b]
                    a, b = a[no_collision], b[no_collision]
                np.add.at(n_links[tile], a, copies[tile][b])
                np.add.at(n_links[tile], b, copies[tile][a])
                linked_to[tile] = node[tile][
                    label_components(a, b, tile.stop - tile.start)
                ]
            yield pa.record_batch(
                {"node": node, "linked_to": linked_to, "n_links": n_links}
            ).filter(n_links > 0)

    return tiles.mapInArrow(
        compare_tiles, "node bigint, linked_to bigint, n_links bigint"
    )


def _collision_probability(width_ratio: float) -> float:
    """Return the probability that two points collide under one quantised projection, given ``width / distance``."""
    correction = (
        math.sqrt(2 / math.pi) / width_ratio * -math.expm1(-(width_ratio**2) / 2)
    )
    return math.erf(width_ratio / math.sqrt(2)) - correction


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to fixed precision so that dot products are exact and every task assigns a vector to the same buckets."""
    return np.round(values * 2**20) / 2**20
