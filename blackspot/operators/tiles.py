"""Aggregate accidents into square grid cells, independent of county boundaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    min_by,
)

from blackspot.functions.measures import (
    risk_count_aggs,
    sum_aggs,
    suppress_small_sample,
)
from blackspot.operators.components import connected_components
from blackspot.workspace import materialize_with_metric

ZOOM_LEVELS = (1, 4, 16, 64)

# A cell's id is cell_x * _CELL_X_STRIDE + cell_y, so ids sort by x and then y.
_CELL_X_STRIDE = 2**32
# Offsets to the four of a cell's eight neighbours that have larger ids.
_FORWARD_NEIGHBOUR_OFFSETS = (1, _CELL_X_STRIDE - 1, _CELL_X_STRIDE, _CELL_X_STRIDE + 1)


def cell_columns(cells_per_degree: int) -> list[Column]:
    """Return ``cell_x`` and ``cell_y`` for the start point. A cell includes its western and southern edges."""
    return [
        floor(col(source_column) * cells_per_degree).cast("int").alias(name)
        for name, source_column in (("cell_x", "start_lng"), ("cell_y", "start_lat"))
    ]


def density_tiles(cleaned: DataFrame, levels: Sequence[int] = ZOOM_LEVELS) -> DataFrame:
    """Count accidents per cell at each zoom level. Coarser levels are rolled up from the finest level's counts."""
    finest_level = max(levels)
    if any(finest_level % level for level in levels):
        raise ValueError("every level must divide the finest one")
    level = col("cells_per_degree")
    parent_cell_columns = [
        floor(col(name) / (finest_level / level)).cast("int").alias(name)
        for name in ("cell_x", "cell_y")
    ]
    return (
        cleaned.groupBy(*cell_columns(finest_level))
        .agg(*risk_count_aggs())
        .withColumn("cells_per_degree", explode(lit(list(levels))))
        .groupBy(level, *parent_cell_columns)
        .agg(*sum_aggs("n_accidents", "n_high_risk"))
        .withColumn(
            "high_risk_rate",
            suppress_small_sample(
                expr("n_high_risk / n_accidents"), col("n_accidents")
            ),
        )
    )


def hotspot_clusters(
    cleaned: DataFrame,
    cells_per_degree: int = 32,
    min_accidents: int = 2,
    min_share_denominator: int = 50_000,
) -> DataFrame:
    """Cluster adjacent dense cells using connected components.

    A cell is dense if it has at least ``min_accidents`` and at least ``1 / min_share_denominator`` of all accidents.
    """
    cells, n_total = materialize_with_metric(
        cleaned.groupBy(*cell_columns(cells_per_degree)).agg(
            *risk_count_aggs(),
            F.sum("start_lat").alias("lat_sum"),
            F.sum("start_lng").alias("lng_sum"),
        ),
        coalesce(F.sum("n_accidents"), lit(0)),
    )
    n_accidents = col("n_accidents")
    dense_cells = cells.filter(
        (n_accidents >= min_accidents)
        & (n_accidents * min_share_denominator >= n_total)
    ).withColumn("node", col("cell_x") * _CELL_X_STRIDE + col("cell_y"))
    node = col("node")
    candidate_edges = dense_cells.select(
        node.alias("a"),
        explode(array(*(node + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS))).alias(
            "b"
        ),
    )
    clusters = connected_components(
        candidate_edges.join(dense_cells.select(node.alias("b")), "b")
    )
    return (
        dense_cells.join(clusters, "node", "left")
        .groupBy(coalesce("component", "node").alias("cluster"))
        .agg(
            min_by("cell_x", "node").alias("cell_x"),
            min_by("cell_y", "node").alias("cell_y"),
            count("*").alias("n_cells"),
            F.sum(n_accidents).alias("n_accidents"),
            (F.sum("n_high_risk") / F.sum(n_accidents)).alias("high_risk_rate"),
            (F.sum("lat_sum") / F.sum(n_accidents)).alias("mean_lat"),
            (F.sum("lng_sum") / F.sum(n_accidents)).alias("mean_lng"),
        )
        .drop("cluster")
    )
