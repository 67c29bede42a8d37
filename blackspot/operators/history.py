"""Count the prior accidents near each accident without materializing a pairwise self-join.

Space and time are divided into grid cells, which are hashed into buckets (the ``bundle`` column). Each accident is a
query in its own cell's bucket and a candidate in the bucket of every cell within range. Skewed buckets are salted into
blocks on both sides (``asking`` for queries, ``answering`` for candidates).

Each task splits its candidates by position, as in a k-d tree, until a node is entirely inside or outside a query's
radius or small enough for brute force. A node inside the radius is counted by binary search on its sorted timestamps,
so a hotspot costs little more than a sort.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    ceil,
    col,
    cos,
    count,
    explode,
    expr,
    flatten,
    floor,
    lit,
    pmod,
    radians,
    sin,
    transform,
    try_divide,
    xxhash64,
)

from blackspot.functions.geometry import EARTH_RADIUS_KM
from blackspot.functions.measures import is_high_risk, sum_aggs
from blackspot.functions.times import MICROS_PER_MINUTE, to_epoch_micros
from blackspot.operators.cleaning import deduplicate_accidents
from blackspot.workspace import prepare_join_lookup, materialize_with_metric

# Pickle this module's helpers by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_AXES = ("x", "y", "z")
# Grid cell width in search radii, large enough that few accidents are replicated to spatially adjacent cells.
_PATCH_RADII = 64
_PAIRS_PER_BATCH = 2**14


def nearby_history(
    cleaned: DataFrame,
    radius_m: float = 200,
    days: int = 365,
    block_size: int = 200_000,
) -> DataFrame:
    """For each distinct accident, count those within ``radius_m`` that started strictly earlier, by at most ``days``.

    Returns ``n_prior``, ``n_prior_high_risk``, ``prior_rate`` and ``last_prior_time`` per ``id``. The last two are null
    if there are no prior accidents. Distances are great-circle distances.
    """
    chord = 2 * math.sin(radius_m / (2000 * EARTH_RADIUS_KM))
    lookback_micros = days * 24 * 60 * MICROS_PER_MINUTE
    lat = radians("start_lat")
    lng = radians("start_lng")
    position = dict(zip(_AXES, (cos(lat) * cos(lng), cos(lat) * sin(lng), sin(lat))))
    deduped = deduplicate_accidents(
        cleaned, "start_time", "start_lat", "start_lng", "severity"
    ).withColumns(position)
    deduped = deduped.select(
        "id", "start_time", *_AXES, is_high_risk(col("severity")).alias("high_risk")
    )
    accidents, n_accidents = materialize_with_metric(deduped, count("*"))
    n_buckets = max(
        cleaned.sparkSession.sparkContext.defaultParallelism,
        4 * n_accidents // block_size,
    )

    period = call_function(
        "div", to_epoch_micros(col("start_time")), lit(lookback_micros)
    )

    def to_cell(value: Column) -> Column:
        return floor(value / (_PATCH_RADII * chord))

    def explode_buckets(indices_by_axis: list[Column]) -> Column:
        """Emit one row per distinct bucket for the Cartesian product of the per-axis cell indices."""
        hashes = array(lit(0).cast("bigint"))
        for indices in indices_by_axis:
            hashes = _hash_cartesian_product(hashes, array_distinct(indices))
        return explode(
            array_distinct(transform(hashes, lambda h: pmod(h, lit(n_buckets))))
        )

    own_cell = [array(period), *(array(to_cell(col(axis))) for axis in _AXES)]
    nearby_cells = [array(period, period + 1)]
    nearby_cells += [
        array(to_cell(col(axis) - 1.01 * chord), to_cell(col(axis) + 1.01 * chord))
        for axis in _AXES
    ]
    queries, candidates = (
        accidents.withColumn("bundle", explode_buckets(cells))
        for cells in (own_cell, nearby_cells)
    )
    block_counts = prepare_join_lookup(
        candidates.groupBy("bundle").agg(
            ceil(count("*") / block_size).alias("n_blocks")
        ),
        lit(64),
    )

    def salt_and_group(
        df: DataFrame, salt_col: str, other_salt_col: str, *columns: str
    ) -> GroupedData:
        salted = df.join(block_counts, "bundle").withColumn(
            salt_col, pmod(xxhash64("id"), "n_blocks")
        )
        replicated = salted.withColumn(
            other_salt_col, expr("explode(sequence(0, n_blocks - 1))")
        )
        group_keys = ("bundle", "asking", "answering")
        # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
        aliased = [
            col(name).alias(name)
            for name in (*group_keys, *_AXES, "start_time", *columns)
        ]
        return replicated.select(aliased).groupBy(*group_keys)

    def count_group(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _count_prior(query_table, candidate_table, chord, lookback_micros)

    cogrouped = salt_and_group(queries, "asking", "answering", "id").cogroup(
        salt_and_group(candidates, "answering", "asking", "high_risk")
    )
    return (
        cogrouped.applyInArrow(
            count_group,
            "id string, n_prior bigint, n_prior_high_risk bigint, last_prior_time timestamp_ntz",
        )
        .groupBy("id")
        .agg(
            *sum_aggs("n_prior", "n_prior_high_risk"),
            try_divide(F.sum("n_prior_high_risk"), F.sum("n_prior")).alias(
                "prior_rate"
            ),
            F.max("last_prior_time").alias("last_prior_time"),
        )
    )


def _hash_cartesian_product(hashes: Column, values: Column) -> Column:
    return flatten(
        transform(hashes, lambda h: transform(values, lambda value: xxhash64(h, value)))
    )


def _count_prior(
    queries: pa.Table, candidates: pa.Table, chord: float, lookback_micros: int
) -> pa.Table:
    candidates = candidates.sort_by("start_time")
    query_xyz, candidate_xyz = (
        np.column_stack([table[axis].to_numpy() for axis in _AXES])
        for table in (queries, candidates)
    )
    query_times, candidate_times = (
        table["start_time"].cast(pa.int64()).to_numpy()
        for table in (queries, candidates)
    )
    high_risk = candidates["high_risk"].to_numpy()
    null_time = np.iinfo(np.int64).min
    n_prior = np.zeros_like(query_times)
    n_high_risk = np.zeros_like(query_times)
    last_time = np.full_like(query_times, null_time)

    stack = (
        [(np.arange(len(query_times)), np.arange(len(candidate_times)))]
        if len(candidate_times)
        else []
    )
    while stack:
        query_idx, candidate_idx = stack.pop()
        node_xyz = candidate_xyz[candidate_idx]
        node_times = candidate_times[candidate_idx]
        bbox_min = node_xyz.min(axis=0)
        bbox_max = node_xyz.max(axis=0)
        lower_gap = bbox_min - query_xyz[query_idx]
        upper_gap = query_xyz[query_idx] - bbox_max
        intersects_bbox = (np.maximum(np.maximum(lower_gap, upper_gap), 0) ** 2).sum(
            axis=1
        ) <= chord**2
        encloses_bbox = (np.minimum(lower_gap, upper_gap) ** 2).sum(axis=1) <= chord**2

        enclosing_idx, query_idx = (
            query_idx[encloses_bbox],
            query_idx[intersects_bbox & ~encloses_bbox],
        )
        start = node_times.searchsorted(query_times[enclosing_idx] - lookback_micros)
        end = node_times.searchsorted(query_times[enclosing_idx])
        high_risk_cumsum = np.append(0, high_risk[candidate_idx].cumsum())
        n_prior[enclosing_idx] += end - start
        n_high_risk[enclosing_idx] += high_risk_cumsum[end] - high_risk_cumsum[start]
        last_time[enclosing_idx] = np.maximum(
            last_time[enclosing_idx],
            np.where(end > start, node_times[end - 1], null_time),
        )

        if len(query_idx) * len(candidate_idx) > _PAIRS_PER_BATCH:
            split_coords = node_xyz[:, (bbox_max - bbox_min).argmax()]
            halves = np.array_split(
                np.argpartition(split_coords, (len(candidate_idx) + 1) // 2), 2
            )
            stack += [(query_idx, candidate_idx[np.sort(half)]) for half in halves]
        elif len(query_idx):
            elapsed = query_times[query_idx, None] - node_times
            is_prior = (
                (((query_xyz[query_idx, None] - node_xyz) ** 2).sum(axis=2) <= chord**2)
                & (elapsed > 0)
                & (elapsed <= lookback_micros)
            )
            n_prior[query_idx] += is_prior.sum(axis=1)
            n_high_risk[query_idx] += (is_prior & high_risk[candidate_idx]).sum(axis=1)
            last_time[query_idx] = np.maximum(
                last_time[query_idx],
                np.where(is_prior, node_times, null_time).max(axis=1),
            )
    counts = {"id": queries["id"], "n_prior": n_prior, "n_prior_high_risk": n_high_risk}
    return pa.table(
        counts
        | {
            "last_prior_time": pa.array(
                last_time, pa.timestamp("us"), mask=n_prior == 0
            )
        }
    )
