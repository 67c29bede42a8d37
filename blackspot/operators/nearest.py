"""Planar distances from accidents to shape boundaries, in degrees.

Boundaries are split into chunks of consecutive edges. Most chunks can be pruned by bounding box,
so exact distances are computed for only a few edges per point.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    inline_outer,
    isnull,
    least,
    lit,
    min_by,
    sequence,
    shiftright,
    struct,
    when,
)

from blackspot.functions.geometry import (
    EDGE_COLUMNS,
    distance_to_edge,
    distance_to_interval,
    length,
)
from blackspot.operators.boundaries import county_shapes, state_shapes
from blackspot.operators.cleaning import deduplicate_accidents
from blackspot.operators.edges import outline_edges
from blackspot.operators.regions import (
    POINT_COLUMNS,
    county_index,
    build_county_state_index,
    with_true_state,
)
from blackspot.workspace import prepare_join_lookup, materialize_with_metric

EDGES_PER_STRETCH = 48
# Tolerance within which distances are treated as equal.
TIE_DISTANCE = 1e-9

# Width of the finest grid cell, in degrees. A cell at zoom level z is 2 ** z times as wide.
_CELL_SIZE = 1 / 16
_ZOOMS = (6, 3, 0)
_POINTS_PER_TASK = 200_000
_BOX_BYTES = 160
_STRETCH_BYTES = f"{_BOX_BYTES} + 48 * size(edges)"


def _chunk_edges(shapes: DataFrame, key: str) -> DataFrame:
    return (
        outline_edges(shapes, key)
        .groupBy(key, "ring_no", expr(f"edge_no div {EDGES_PER_STRETCH} AS stretch_no"))
        .agg(
            expr("min(least(x1, x2)) AS west"),
            expr("max(greatest(x1, x2)) AS east"),
            expr("min(y1) AS south"),
            expr("max(y2) AS north"),
            collect_list(struct(*EDGE_COLUMNS)).alias("edges"),
        )
    )


def _start_point() -> list[Column]:
    return [col(name) for name in POINT_COLUMNS]


def _box_distance(x: Column, y: Column) -> Column:
    return length(
        distance_to_interval(x, col("west"), col("east")),
        distance_to_interval(y, col("south"), col("north")),
    )


def _edge_distance() -> Column:
    return distance_to_edge(*_start_point(), *map(col, EDGE_COLUMNS))


def _vertex_distance(x: Column, y: Column, vertex: str) -> Column:
    return length(x - col(f"{vertex}.x1"), y - col(f"{vertex}.y1"))


def distance_to_named_shape(
    points: DataFrame, shapes: DataFrame, key: str
) -> DataFrame:
    """Add ``distance_deg``, the distance from each distinct point to the boundary of the shape with the same ``key``.

    The search is coarse-to-fine and has no distance limit. Only the few coarsest grid cells scan a full boundary. Each
    finer occupied cell prunes its parent's candidate chunks, and each point is compared with the candidates of its
    finest cell. The distance is null if no shape matches the key.
    """
    chunks = prepare_join_lookup(_chunk_edges(shapes, key), expr(_STRETCH_BYTES))
    cell_keys = [key, "cell_x", "cell_y"]
    chunk_keys = [key, "ring_no", "stretch_no"]
    gridded, n_points = materialize_with_metric(
        points.withColumns(
            {
                name: floor(coord / _CELL_SIZE)
                for name, coord in zip(cell_keys[1:], _start_point())
            }
        ),
        count("*"),
    )
    occupied_cells = gridded.select(*cell_keys).distinct()
    candidates = chunks.withColumn(
        "vertex", expr("struct(edges[0].x1 AS x1, edges[0].y1 AS y1)")
    ).drop("edges")
    for parent_zoom, zoom in pairwise((None, *_ZOOMS)):
        candidates = _shortlist(
            _refine_candidates(occupied_cells, candidates, key, zoom, parent_zoom),
            key,
            zoom,
        )
    n_partitions = max(
        points.sparkSession.sparkContext.defaultParallelism,
        n_points // _POINTS_PER_TASK,
    )
    could_be_nearer = _box_distance(*_start_point()) <= _vertex_distance(
        *_start_point(), "nearest"
    )
    point_edges = (
        gridded.repartition(n_partitions, *points.columns)
        .join(prepare_join_lookup(candidates, lit(_BOX_BYTES + 64)), cell_keys, "left")
        .filter(isnull("ring_no") | could_be_nearer)
        .join(chunks.select(*chunk_keys, "edges"), chunk_keys, "left")
        .select(*points.columns, inline_outer("edges"))
    )
    return point_edges.groupBy(*points.columns).agg(
        F.min(_edge_distance()).alias("distance_deg")
    )


def _refine_candidates(
    occupied_cells: DataFrame,
    chunks: DataFrame,
    key: str,
    zoom: int,
    parent_zoom: int | None,
) -> DataFrame:
    """Join each occupied cell at ``zoom`` to its parent's chunks, or to all its shape's chunks at the top level."""
    cells = occupied_cells.select(
        key, *(shiftright(name, zoom).alias(name) for name in ("cell_x", "cell_y"))
    ).distinct()
    if parent_zoom is None:
        return cells.join(chunks, key)
    parent_keys = {
        f"around_{axis}": shiftright(f"cell_{axis}", parent_zoom - zoom)
        for axis in "xy"
    }
    parent_chunks = chunks.drop("nearest").withColumnsRenamed(
        {"cell_x": "around_x", "cell_y": "around_y"}
    )
    return (
        cells.withColumns(parent_keys)
        .join(parent_chunks, [key, *parent_keys])
        .drop(*parent_keys)
    )


def _shortlist(candidates: DataFrame, key: str, zoom: int) -> DataFrame:
    """Find the ``nearest`` vertex to each cell's centre and keep the chunks that may be closer anywhere in the cell.

    The points closer to a vertex than to a bounding box form a convex set, so checking the cell's corners is enough.
    """

    def get_cell_point(x_offset: float, y_offset: float) -> tuple[Column, Column]:
        return (col("cell_x") + x_offset) * _CELL_SIZE * 2**zoom, (
            col("cell_y") + y_offset
        ) * _CELL_SIZE * 2**zoom

    nearest = min_by("vertex", _vertex_distance(*get_cell_point(0.5, 0.5), "vertex"))
    corners = [
        get_cell_point(x_offset, y_offset) for x_offset in (0, 1) for y_offset in (0, 1)
    ]
    min_distance_diff = least(
        *(
            _box_distance(*corner) - _vertex_distance(*corner, "nearest")
            for corner in corners
        )
    )
    with_nearest = candidates.withColumn(
        "nearest", nearest.over(Window.partitionBy(key, "cell_x", "cell_y"))
    )
    return with_nearest.filter(min_distance_diff <= TIE_DISTANCE)


def nearest_shape(
    points: DataFrame, shapes: DataFrame, key: str, reach: float
) -> DataFrame:
    """For each distinct point, add the ``key`` and ``distance_deg`` of the shape with the nearest boundary.

    Both are null if the distance exceeds ``reach``. Ties are broken by the smallest key. Each chunk is replicated
    to the grid cells within ``reach`` of it, so a point only needs to join on its own cell.
    """
    padding = reach + 2 * TIE_DISTANCE
    cell_size = max(4 * reach, 0.5)

    def to_cell(value: Column) -> Column:
        return floor(value / cell_size)

    def explode_cell_range(min_col: str, max_col: str) -> Column:
        return explode(
            sequence(to_cell(col(min_col) - padding), to_cell(col(max_col) + padding))
        )

    chunks = prepare_join_lookup(
        _chunk_edges(shapes, key)
        .withColumn("_cell_x", explode_cell_range("west", "east"))
        .withColumn("_cell_y", explode_cell_range("south", "north")),
        expr(_STRETCH_BYTES),
    )
    x, y = _start_point()
    is_nearby = (
        (to_cell(x) == col("_cell_x"))
        & (to_cell(y) == col("_cell_y"))
        & (_box_distance(x, y) <= padding)
    )
    distance = F.min(_edge_distance())
    candidates = (
        points.join(chunks, is_nearby, "left")
        .select(*points.columns, key, inline_outer("edges"))
        .groupBy(*points.columns, key)
        .agg(when(distance < TIE_DISTANCE, 0.0).otherwise(distance).alias("distance"))
        .groupBy(*points.columns)
        .agg(
            F.min("distance").alias("distance_deg"),
            collect_list(struct(key, "distance")).alias("shapes"),
        )
    )
    min_distance = col("distance_deg")
    nearest_key = array_min(
        F.filter(
            "shapes", lambda shape: shape["distance"] <= min_distance + TIE_DISTANCE
        )[key]
    )
    return candidates.select(
        *points.columns,
        when(min_distance <= reach, nearest_key).alias(key),
        when(min_distance <= reach, min_distance).alias("distance_deg"),
    )


def mismatch_border_distance(
    cleaned: DataFrame, counties: DataFrame, states: DataFrame
) -> DataFrame:
    """Compute the distance from each mislabelled accident to the boundary of its labelled state."""
    located = with_true_state(
        cleaned.select("id", "state", *POINT_COLUMNS),
        build_county_state_index(counties, states),
    )
    mislabelled = deduplicate_accidents(
        located.filter("state != poly_state"),
        col("state").alias("labeled_state"),
        "poly_state",
        *POINT_COLUMNS,
    )
    state_boundaries = state_shapes(states).withColumnRenamed("stusps", "labeled_state")
    return distance_to_named_shape(mislabelled, state_boundaries, "labeled_state").drop(
        *POINT_COLUMNS
    )


def unmatched_nearest_county(
    cleaned: DataFrame, counties: DataFrame, reach: float = 0.1
) -> DataFrame:
    """Find the nearest county for accidents that no county contains, e.g. on a boundary, in a lake or offshore."""
    unmatched = county_index(counties).join(
        cleaned.select("id", *POINT_COLUMNS), "anti"
    )
    nearest_counties = nearest_shape(
        deduplicate_accidents(unmatched, *POINT_COLUMNS),
        county_shapes(counties),
        "geoid",
        reach,
    )
    return nearest_counties.drop(*POINT_COLUMNS)
