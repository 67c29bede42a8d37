"""Explode polygon boundaries into edges and map the edges to the grid cells they intersect."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, flatten, posexplode

from blackspot.functions.geometry import ring_edges

# Padding for computed coordinates, in degrees. Larger than any floating-point rounding error.
ROUNDING_MARGIN = 1e-9
MAX_LATITUDE = 90


def outline_edges(shapes: DataFrame, *keys: str) -> DataFrame:
    """Return one row per ring edge, with the keys, ``ring_no``, ``edge_no`` and ``x1, y1, x2, y2``.

    Edges are normalized to run south to north (west to east if horizontal), so an edge shared by two shapes
    has the same representation in both. Zero-length edges from repeated vertices are dropped.
    """
    rings = shapes.select(
        *keys, posexplode(flatten("coordinates")).alias("ring_no", "ring")
    )
    edges = rings.select(
        *keys, "ring_no", posexplode(ring_edges(col("ring"))).alias("edge_no", "side")
    )
    edge_keys = (*keys, "ring_no", "edge_no")
    return (
        edges.selectExpr(
            *edge_keys,
            "side.tail[0] xa",
            "side.tail[1] ya",
            "side.head[0] xb",
            "side.head[1] yb",
        )
        .filter("xa != xb OR ya != yb")
        .withColumn("forward", expr("ya < yb OR (ya = yb AND xa < xb)"))
        .selectExpr(
            *edge_keys,
            "if(forward, xa, xb) AS x1",
            "if(forward, ya, yb) AS y1",
            "if(forward, xb, xa) AS x2",
            "if(forward, yb, ya) AS y2",
        )
    )


def grid_column(x: str, cells_per_degree: int) -> str:
    """Return SQL for the grid column of a longitude. Out-of-range values are clamped to keep the grid finite."""
    return f"floor(greatest(-180D, least({x}, 180D)) * {cells_per_degree})"


def grid_row(y: str, cells_per_degree: int) -> str:
    """Return SQL for the grid row of a latitude, clamped as in :func:`grid_column`."""
    return f"floor(greatest(-{MAX_LATITUDE}D, least({y}, {MAX_LATITUDE}D)) * {cells_per_degree})"


def edge_cells(edges: DataFrame, cells_per_degree: int) -> DataFrame:
    """Explode each edge into one row per grid cell it intersects.

    Adds ``cell_x``, ``cell_y`` and ``first_cell_x``, the edge's westernmost cell in that grid row.
    Edges are clipped to each grid row, so the output scales with edge length rather than bounding box area.
    """

    def interpolate_x(row: str) -> str:
        return f"x1 + (x2 - x1) * (({row}) / {cells_per_degree} - y1) / (y2 - y1)"

    first_row = grid_row("y1", cells_per_degree)
    last_row = grid_row("y2", cells_per_degree)
    entry_x = f"if({first_row} < cell_y, {interpolate_x('cell_y')}, x1)"
    exit_x = f"if({last_row} > cell_y, {interpolate_x('cell_y + 1')}, x2)"
    west = f"greatest(least({entry_x}, {exit_x}) - {ROUNDING_MARGIN}, least(x1, x2))"
    east = f"least(greatest({entry_x}, {exit_x}) + {ROUNDING_MARGIN}, greatest(x1, x2))"
    return (
        edges.selectExpr("*", f"explode(sequence({first_row}, {last_row})) AS cell_y")
        .selectExpr("*", f"{grid_column(west, cells_per_degree)} AS first_cell_x")
        .selectExpr(
            "*",
            f"explode(sequence(first_cell_x, {grid_column(east, cells_per_degree)})) AS cell_x",
        )
    )
