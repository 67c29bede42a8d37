"""Pairwise comparison of hash bucket members in bounded-size tiles, emitting only the edges that connect them."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from blackspot.llm.batches import with_memory_release, run_start_mask
from blackspot.workspace import materialize

TILE_KEY = ["bucket", "low_block", "high_block"]


def find_collision_buckets(
    nodes: DataFrame, bucket_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return ``bucket`` and ``size`` for every bucket with at least two members.

    Nearly all buckets are singletons, so counts are pre-aggregated by sorting each batch. This reduces skewed buckets
    as well as Spark's partial aggregation would, without building a huge hash table before the shuffle.
    """

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = np.sort(bucket_fn(batch), axis=None)
            starts = np.flatnonzero(run_start_mask(buckets))
            yield pa.record_batch(
                {
                    "bucket": buckets[starts],
                    "size": np.diff(starts, append=len(buckets)),
                }
            )

    partial_counts = nodes.mapInArrow(
        with_memory_release(count_buckets), "bucket bigint, size bigint"
    ).repartition("bucket")
    return materialize(
        partial_counts.groupBy("bucket")
        .agg(F.sum("size").alias("size"))
        .filter("size > 1")
    )


def tiled(members: DataFrame, block_size: int) -> DataFrame:
    """Replicate each member to its bucket's tiles, partitioned and sorted for :func:`read_tiles`.

    ``members`` has ``bucket``, ``node`` and ``settled``, plus the per-bucket counts ``n_open`` and ``n_settled``. Each
    bucket is hashed into blocks of about ``block_size`` members, and a tile is a pair of blocks. Any two members are
    compared in exactly one tile, unless both are settled. This spreads a skewed bucket across many tasks, and keeps it
    cheap when few of its members are open (not settled).
    """
    n_open_blocks, n_settled_blocks = (
        ceil(col(count_col) / block_size).cast("int")
        for count_col in ("n_open", "n_settled")
    )
    node_hash = F.hash("node")
    block = when(
        col("settled"), n_open_blocks + pmod(node_hash, n_settled_blocks)
    ).otherwise(pmod(node_hash, n_open_blocks))
    n_partners = when(col("settled"), n_open_blocks).otherwise(
        n_open_blocks + n_settled_blocks
    )
    return (
        members.filter("n_open > 0")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .drop("partner", "settled", "n_open", "n_settled")
        .repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, "block")
    )


def read_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[tuple[slice, slice]]]]:
    """Yield batches of complete tiles, with the row slices of each tile's two blocks.

    A block paired with itself has the same slice on both sides.
    """
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        last_start = _tile_starts(rows)[-1]
        complete_tiles = rows.slice(0, last_start)
        remainder = rows.slice(last_start)
        if last_start:
            yield complete_tiles, _block_slices(complete_tiles)
    if remainder is not None:
        yield remainder, _block_slices(remainder)


def label_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the lowest node id in its connected component, given the edges."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        src, dst = root[src], root[dst]
        src, dst = src[src != dst], dst[src != dst]
    return root


def _tile_starts(rows: pa.RecordBatch) -> list[int]:
    return np.flatnonzero(
        np.any([run_start_mask(rows[name].to_numpy()) for name in TILE_KEY], axis=0)
    ).tolist()


def _block_slices(rows: pa.RecordBatch) -> list[tuple[slice, slice]]:
    block, low, high = (
        rows[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    starts = _tile_starts(rows)
    low_counts, high_counts = (
        np.add.reduceat(block == side, starts, dtype=np.int64).tolist()
        for side in (low, high)
    )
    return [
        (slice(start, start + n_low), slice(end - n_high, end))
        for start, end, n_low, n_high in zip(
            starts, [*starts[1:], len(rows)], low_counts, high_counts
        )
    ]
