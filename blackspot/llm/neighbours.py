"""Approximate nearest neighbour search by inner product, using a permutation index (Amato and Savino, 2008).

Each vector is represented by a ranked list of its nearest pivots; similar vectors have similar rankings. The nearest
pivot is the vector's *home* and defines its cluster. Vectors are range-partitioned by cluster into shards of bounded
size, each with an inverted file mapping pivots to (vector, position) postings. A query is routed to the shards that
hold the clusters of its nearest pivots. Each shard scans only the posting lists of the query's pivots, ranks vectors
by Spearman's footrule, and reranks the top candidates by exact inner product.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)

from blackspot.llm.batches import (
    lengths_to_offsets,
    batch_by_size,
    to_list_array,
    concat_ranges,
    matrix_row_offsets,
    run_start_mask,
    sorted_distinct,
)
from blackspot.llm.vectors import as_matrix, l2_normalize, is_valid_vector
from blackspot.workspace import prepare_join_lookup, materialize

_ROWS_PER_BATCH = 512
_VISITS_PER_BATCH = 2**20


class SearchParams(NamedTuple):
    """Arguments for :meth:`PermutationIndex.search` and the recall they achieved on a sample of queries."""

    candidates: int
    n_probes: int
    recall: float


@dataclass(frozen=True)
class Layout:
    """Partitioning of clusters into shards of about ``shard_size`` vectors. ``bounds`` holds the cluster offsets.

    Small clusters share a shard, and large clusters are split across as many shards as needed.
    """

    bounds: np.ndarray
    shard_size: int

    @classmethod
    def of(cls, entries: DataFrame, n_pivots: int, shard_size: int) -> "Layout":
        cluster_sizes = dict(entries.groupBy(col("permutation")[0]).count().collect())
        n_entries = max(1, sum(cluster_sizes.values()))
        balanced_size = math.ceil(n_entries / math.ceil(n_entries / shard_size))
        return cls(
            lengths_to_offsets(
                [cluster_sizes.get(cluster, 0) for cluster in range(n_pivots)]
            ),
            balanced_size,
        )

    def shard_of_entry(self) -> Column:
        bounds = lit(self.bounds)
        cluster = col("permutation")[0]
        slot = bounds[cluster] + pmod(
            xxhash64("embedding", "vec_id"), bounds[cluster + 1] - bounds[cluster]
        )
        return floor(slot / self.shard_size)

    def shards_of(self, clusters: np.ndarray) -> np.ndarray:
        """Return the shards holding ``clusters``. An empty cluster maps to the next entry's shard, or to the last."""
        starts = np.minimum(self.bounds[clusters], self.bounds[-1] - 1)
        first = starts // self.shard_size
        last = np.maximum(starts, self.bounds[clusters + 1] - 1) // self.shard_size
        return sorted_distinct(concat_ranges(first, last - first + 1))


@dataclass(frozen=True)
class PermutationIndex:
    """An index whose ``entries`` hold each valid vector and its ``permutation`` (indices of its nearest ``pivots``)."""

    entries: DataFrame
    layout: Layout
    pivots: Broadcast
    prefix: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        n_pivots: int = 2048,
        prefix: int = 64,
        shard_size: int = 16_384,
    ) -> "PermutationIndex":
        """Index the ``embedding`` of every ``vec_id``, sampling ``n_pivots`` vectors by hash to use as pivots.

        Rows are skipped if the id is null, or the vector is null, zero or has a null or non-finite component.
        Shorter vectors are zero-padded. Other columns are ignored.
        """
        vectors = _filter_valid_embeddings(embeddings)
        dimension = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
        sample = (
            _sample_vectors(vectors, n_pivots).toArrow()["embedding"].combine_chunks()
        )
        pivots = _order_pivots_by_proximity(
            np.unique(
                l2_normalize(as_matrix(sample, dimension)).astype(np.float32), axis=0
            )
        )
        broadcast_pivots = embeddings.sparkSession.sparkContext.broadcast(pivots)
        prefix = min(prefix, len(pivots))
        entries = materialize(_with_permutation(vectors, broadcast_pivots, prefix))
        return cls(
            entries,
            Layout.of(entries, len(pivots), shard_size),
            broadcast_pivots,
            prefix,
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory so it can be reused after the application exits."""
        pivots = self.pivots.value
        metadata = {
            "pivots": pivots.ravel(),
            "dimension": pivots.shape[1],
            "prefix": self.prefix,
        } | vars(self.layout)
        self.entries.write.parquet(f"{path}/entries")
        self.entries.sparkSession.createDataFrame(
            pa.Table.from_pylist([metadata])
        ).write.parquet(f"{path}/shape")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PermutationIndex":
        metadata = spark.read.parquet(f"{path}/shape").first()
        pivots = spark.sparkContext.broadcast(
            np.array(metadata.pivots, dtype=np.float32).reshape(-1, metadata.dimension)
        )
        layout = Layout(np.array(metadata.bounds), metadata.shard_size)
        return cls(
            spark.read.parquet(f"{path}/entries"), layout, pivots, metadata.prefix
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        candidates: int = 1024,
        n_probes: int | None = None,
        block_size: int = 16_384,
    ) -> DataFrame:
        """Return the approximate top ``k`` neighbours by inner product for each query (``vec_id``, ``embedding``).

        The output has ``query_id``, ``rank`` (1-based, ties broken by smaller id), ``vec_id`` and the exact ``score``.
        Each query probes the shards of its ``n_probes`` nearest pivots (all by default), and each shard reranks its top
        ``candidates``; use :meth:`tune` to choose both. A task handles about ``block_size`` queries per shard at a time.

        A query never matches its own id, and invalid queries produce no rows. Duplicate ids in the queries or the
        index are deduplicated, keeping the highest score.
        """

        def search_shard(shard: _Shard, query: _Query) -> tuple:
            return shard.best(
                query,
                _top_k_indices(
                    shard.promise(query), max(candidates, k + 1 + shard.n_repeats)
                ),
                k,
            )

        return self._nearest(self.route(queries, n_probes), k, block_size, search_shard)

    def search_exactly(
        self, queries: DataFrame, k: int, block_size: int = 16_384
    ) -> DataFrame:
        """Run a brute-force version of :meth:`search`, to use as ground truth for :func:`recall`."""
        return self._nearest(
            self.route(queries),
            k,
            block_size,
            lambda shard, query: shard.best(query, shard.rows, k),
        )

    def tune(
        self,
        queries: DataFrame,
        k: int,
        min_recall: float = 0.97,
        sample_size: int = 256,
    ) -> SearchParams:
        """Find search parameters that reach ``min_recall`` on ``sample_size`` queries sampled by hash.

        A single exact search of the full index gives the number of probes and candidates needed to find each true
        neighbour. Clustered vectors need few probes; uniform high-dimensional vectors need nearly all pivots probed.
        """
        pivots = self.pivots

        def search_shard(shard: _Shard, query: _Query) -> tuple:
            rows, scores = shard.best(query, shard.rows, k)
            return (
                rows,
                scores,
                _ranks(shard.promise(query))[rows],
                _ranks(query.cosines(pivots))[shard.homes[rows]],
            )

        sample = self.route(
            _sample_vectors(_filter_valid_embeddings(queries).distinct(), sample_size)
        )
        ground_truth = self._nearest(
            sample, k, sample_size, search_shard, "candidates", "n_probes"
        ).toArrow()
        if not len(ground_truth):
            return SearchParams(k + 1, len(pivots.value), 1.0)
        candidate_ranks = ground_truth["candidates"].to_numpy()
        probe_ranks = ground_truth["n_probes"].to_numpy()
        # Allocate a third of the allowed recall loss to unprobed shards.
        n_probes = int(
            np.quantile(probe_ranks, 1 - (1 - min_recall) / 3, method="inverted_cdf")
        )
        reachable_ranks = np.sort(candidate_ranks[probe_ranks <= n_probes])
        n_candidates = int(
            reachable_ranks[: math.ceil(min_recall * len(ground_truth))].max(
                initial=k + 1
            )
        )
        return SearchParams(
            n_candidates,
            n_probes,
            float(np.sum(reachable_ranks <= n_candidates) / len(ground_truth)),
        )

    def route(self, queries: DataFrame, n_probes: int | None = None) -> DataFrame:
        """Return each distinct valid query with its ``permutation`` and the ``shards`` to probe."""
        pivots, layout = self.pivots, self.layout

        def with_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cosines = (
                    query.cosines(pivots) for query in _iter_queries(batch, pivots)
                )
                routes = (
                    layout.shards_of(_top_k_indices(scores, n_probes or len(scores)))
                    for scores in cosines
                )
                for chunk in batch_by_size(routes, _VISITS_PER_BATCH):
                    shards = to_list_array(
                        np.concatenate(chunk),
                        lengths_to_offsets([len(route) for route in chunk]),
                    )
                    yield batch.slice(0, len(chunk)).append_column("shards", shards)
                    batch = batch.slice(len(chunk))

        encoded_queries = _with_permutation(
            _filter_valid_embeddings(queries), pivots, self.prefix
        )
        return encoded_queries.mapInArrow(
            with_shards,
            encoded_queries.withColumn(
                "shards", lit(None).cast("array<bigint>")
            ).schema,
        )

    def _nearest(
        self,
        routed_queries: DataFrame,
        k: int,
        block_size: int,
        search_shard: Callable,
        *metric_cols: str,
    ) -> DataFrame:
        """Search each query's shards and merge the results into its top ``k``.

        ``search_shard`` returns a query's top rows in one shard, their scores, and an integer array per metric column.
        """
        pivots = self.pivots
        columns = ["query_id", "vec_id", "score", *metric_cols]

        def rerank(query_block: pa.Table, entries: pa.Table) -> pa.Table:
            results = [
                [
                    np.empty(0, np.float64 if name == "score" else np.int64)
                    for name in columns
                ]
            ]
            if len(query_block) and len(entries):
                shard = _Shard(_sort_by_id(entries), pivots)
                for query in _iter_queries(_sort_by_id(query_block), pivots):
                    rows, *values = search_shard(shard, query)
                    results.append(
                        [np.full(len(rows), query.vec_id), shard.ids[rows], *values]
                    )
            return pa.table(list(map(np.concatenate, zip(*results))), names=columns)

        probes = (
            materialize(routed_queries)
            .withColumn("shard", explode("shards"))
            .drop("shards")
        )
        block_counts = prepare_join_lookup(
            probes.groupBy("shard").agg(
                ceil(count("*") / block_size).alias("n_blocks")
            ),
            lit(64),
        )
        query_blocks = probes.join(block_counts, "shard").withColumn(
            "block", pmod(F.hash("vec_id", "embedding"), "n_blocks")
        )
        probed_entries = self.entries.withColumn(
            "shard", self.layout.shard_of_entry()
        ).join(block_counts, "shard")
        replicated_entries = probed_entries.withColumn(
            "block", explode(sequence(lit(0), col("n_blocks") - 1))
        )
        schema = ", ".join(
            f"{name} {'double' if name == 'score' else 'bigint'}" for name in columns
        )
        shard_results = (
            _group_by_shard_block(query_blocks)
            .cogroup(_group_by_shard_block(replicated_entries))
            .applyInArrow(rerank, schema)
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            shard_results.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(*(F.max(name).alias(name) for name in ("score", *metric_cols)))
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
                *metric_cols,
            )
            .filter(col("rank") <= k)
        )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if ``exact`` is empty."""
    hits = exact.join(
        retrieved.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


class InvertedFile:
    """Posting lists mapping each pivot to the vectors whose permutation contains it and its position from the end."""

    def __init__(self, permutations: np.ndarray, n_pivots: int):
        self._n_vectors, prefix = permutations.shape
        self._vectors, positions = np.divmod(
            np.argsort(permutations, axis=None, kind="stable"), prefix
        )
        self._from_end = (prefix - positions).astype(np.int16)
        self._bounds = lengths_to_offsets(
            np.bincount(permutations.ravel(), minlength=n_pivots)
        )

    def closeness(self, permutation: np.ndarray) -> np.ndarray:
        """Return the maximum possible footrule distance minus each vector's distance to ``permutation``.

        A pivot missing from a permutation is ranked just past its end, so only shared pivots reduce the distance.
        """
        starts = self._bounds[permutation]
        sizes = np.diff(self._bounds)[permutation]
        posting_indices = concat_ranges(starts, sizes)
        query_from_end = np.repeat(
            np.arange(len(permutation), 0, -1, dtype=np.int16), sizes
        )
        contributions = 2 * np.minimum(self._from_end[posting_indices], query_from_end)
        return np.bincount(
            self._vectors[posting_indices], contributions, minlength=self._n_vectors
        )


class _Query(NamedTuple):
    vec_id: int
    vector: np.ndarray
    unit: np.ndarray
    permutation: np.ndarray

    def cosines(self, pivots: Broadcast) -> np.ndarray:
        return pivots.value @ self.unit


class _Shard:
    """A task's in-memory copy of one shard's entries, sorted by id."""

    def __init__(self, entries: pa.RecordBatch, pivots: Broadcast):
        n_pivots, dimension = pivots.value.shape
        permutations = _permutation_matrix(entries)
        self.rows = np.arange(len(entries))
        self.ids = entries["vec_id"].to_numpy()
        self.homes = permutations[:, 0]
        self.n_repeats = np.count_nonzero(~run_start_mask(self.ids))
        self._vectors = as_matrix(entries["embedding"], dimension)
        self._postings = InvertedFile(permutations, n_pivots)
        norms = (self._vectors * l2_normalize(self._vectors)).sum(axis=1)
        # Closeness scales roughly with the squared cosine. Vectors with equal norms are ranked by footrule alone.
        self._weights = _round_significand(norms / norms.max()) ** 2

    def promise(self, query: _Query) -> np.ndarray:
        """Return a score for each row that increases with the inner product estimated from its footrule distance."""
        return (
            self._postings.closeness(query.permutation) + len(query.permutation)
        ) * self._weights

    def best(
        self, query: _Query, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a row and score for each of the top ``k`` ids, excluding the query's. ``rows`` must be ascending."""
        rows = rows[self.ids[rows] != query.vec_id]
        # Unlike a matrix product, this sums every row in the same order, so equal vectors get identical scores.
        scores = (self._vectors[rows] * query.vector).sum(axis=1)
        run_starts = np.flatnonzero(run_start_mask(self.ids[rows]))
        scores = np.maximum.reduceat(scores, run_starts)
        top_k = _top_k_indices(scores, k)
        return rows[run_starts[top_k]], scores[top_k]


def _iter_queries(batch: pa.RecordBatch, pivots: Broadcast) -> Iterator[_Query]:
    vectors = as_matrix(batch["embedding"], pivots.value.shape[1])
    return map(
        _Query,
        batch["vec_id"].to_numpy(),
        vectors,
        l2_normalize(vectors).astype(np.float32),
        _permutation_matrix(batch),
    )


def _group_by_shard_block(df: DataFrame) -> GroupedData:
    # The two sides of a cogroup must not share column references, so re-alias every column.
    columns = ("shard", "block", "vec_id", "embedding", "permutation")
    return df.select(*columns).toDF(*columns).groupBy("shard", "block")


def _sort_by_id(table: pa.Table) -> pa.RecordBatch:
    return table.sort_by("vec_id").combine_chunks().to_batches()[0]


def _sample_vectors(vectors: DataFrame, size: int) -> DataFrame:
    return vectors.orderBy(xxhash64("vec_id", "embedding")).limit(size)


def _order_pivots_by_proximity(pivots: np.ndarray) -> np.ndarray:
    """Order pivots by greedy nearest-neighbour traversal, so the clusters a query probes span few shards."""
    order = np.zeros(len(pivots), dtype=np.int64)
    unvisited = np.ones(len(pivots), dtype=bool)
    for step in range(1, len(pivots)):
        unvisited[order[step - 1]] = False
        order[step] = np.where(
            unvisited, pivots @ pivots[order[step - 1]], -np.inf
        ).argmax()
    return pivots[order]


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(col("vec_id").cast("bigint"), "embedding")
    return vectors.filter(col("vec_id").isNotNull() & is_valid_vector(col("embedding")))


def _with_permutation(vectors: DataFrame, pivots: Broadcast, prefix: int) -> DataFrame:
    """Deduplicate rows and add the indices of each vector's ``prefix`` nearest pivots, nearest first."""

    @arrow_udf("array<int>")
    def nearest_pivots(embeddings: pa.Array) -> pa.Array:
        unit_vectors = l2_normalize(
            as_matrix(embeddings, pivots.value.shape[1])
        ).astype(np.float32)
        permutations = np.empty((len(unit_vectors), prefix), dtype=np.int32)
        for start in range(0, len(unit_vectors) if prefix else 0, _ROWS_PER_BATCH):
            distances = -unit_vectors[start : start + _ROWS_PER_BATCH] @ pivots.value.T
            nearest = np.argpartition(distances, prefix - 1, axis=1)[:, :prefix]
            order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
            permutations[start : start + _ROWS_PER_BATCH] = np.take_along_axis(
                nearest, order, axis=1
            )
        return to_list_array(permutations.ravel(), matrix_row_offsets(permutations))

    return vectors.distinct().withColumn("permutation", nearest_pivots("embedding"))


def _permutation_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["permutation"].flatten().to_numpy().reshape(len(batch), -1)


def _ranks(values: np.ndarray) -> np.ndarray:
    """Return each value's 1-based descending rank: the smallest ``k`` at which :func:`_top_k_indices` selects it."""
    ranks = np.empty(len(values), dtype=np.int64)
    ranks[np.argsort(-values, kind="stable")] = np.arange(1, len(values) + 1)
    return ranks


def _round_significand(values: np.ndarray) -> np.ndarray:
    """Round to ten significant bits so floating-point error in the norms of unit vectors does not affect ranking."""
    significands, exponents = np.frexp(values)
    return np.ldexp(np.round(significands * 2**10), exponents - 10)


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest values, in index order. Ties are broken by lower index."""
    if len(values) <= k:
        return np.arange(len(values))
    threshold = np.partition(values, -k)[-k]
    selected = values > threshold
    selected[np.flatnonzero(values == threshold)[: k - np.count_nonzero(selected)]] = (
        True
    )
    return np.flatnonzero(selected)
