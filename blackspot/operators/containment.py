"""Point-in-polygon join, implemented as an equi-join on grid cells followed by an exact ray-casting test.

A shape contains a point if the point is on none of its edges and an eastward ray from the point crosses an
odd number of them. This even-odd rule handles holes, islands and exclaves. The index allows a point to be
tested using only its own cell. For each cell and shape it stores:

* ``edges``: the edges that intersect the cell, which are tested individually.
* ``beyond`` and ``exits``: a summary of all edges further east. Those edges form chains that end north of
  the cell's row (``beyond`` holds the parity of these endpoints), south of it, or at one of the cell's own
  edges (``exits`` lists these latitudes). A chain crosses the ray an odd number of times if and only if
  exactly one of its endpoints is north of the point, so counting those endpoints gives the parity.

An interior cell has no edges and only lists the shapes that cover it. A cell with many edges is split into
horizontal strips, which keeps the number of edges tested per point low even for detailed boundaries.

An index within the broadcast limit is broadcast in full. For a larger index, only the cell classes (interior or
boundary) are broadcast, if they fit. They resolve interior points, so only points in boundary cells are shuffled.
"""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    lead,
    least,
    lit,
    log2,
    size,
    struct,
)

from blackspot.functions.measures import finite_or_null
from blackspot.functions.reshape import pushdown_barrier
from blackspot.operators.edges import (
    MAX_LATITUDE,
    edge_cells,
    grid_column,
    grid_row,
    outline_edges,
)
from blackspot.sources import files
from blackspot.workspace import broadcast_limit, materialize_with_metric, total_bytes

GRID_SETTING = "spark.blackspot.cellsPerDegree"
DEFAULT_CELLS_PER_DEGREE = 8
EDGES_PER_STRIP = 16
MAX_STRIPS_PER_CELL = 256

_METADATA_FILE = "_index.json"

# An edge's bounding box resolves most points; inside it, a cross product determines the side. A point on
# the edge matches no branch, which makes the crossing count null and excludes the shape.
_CONTAINING_REGIONS_SQL = """
    filter(_outlines, outline -> aggregate(
        outline.edges,
        outline.beyond + size(filter(outline.exits, latitude -> latitude > _y)),
        (crossings, e) -> CASE
            WHEN _y < e.y1 OR _y > e.y2 OR (_x > e.x1 AND _x > e.x2) THEN crossings
            WHEN _x < e.x1 AND _x < e.x2 THEN if(_y < e.y2, crossings + 1, crossings)
            WHEN (e.x2 - e.x1) * (_y - e.y1) < (e.y2 - e.y1) * (_x - e.x1) THEN crossings
            WHEN (e.x2 - e.x1) * (_y - e.y1) > (e.y2 - e.y1) * (_x - e.x1) THEN if(_y < e.y2, crossings + 1, crossings)
        END
    ) % 2 = 1).region
"""

_CLASS_BYTES_SQL = (
    "64 + coalesce(48 * size(_covering) + octet_length(string(_covering)), 0)"
)
_STRIP_BYTES_SQL = """
    64 + coalesce(
        48 * size(_covering) + octet_length(string(_covering)),
        aggregate(_outlines, 0L, (total, outline) ->
            total + 96 + octet_length(string(outline.region)) + 48 * size(outline.edges) + 8 * size(outline.exits)))
"""


@dataclass(frozen=True)
class RegionIndex:
    """Spatial index for point-in-polygon lookups. Build it once and reuse it across joins."""

    strips: DataFrame
    n_bytes: int
    keys: tuple[str, ...]
    cells_per_degree: int
    cell_classes: DataFrame | None = None

    @classmethod
    def build(
        cls, shapes: DataFrame, *keys: str, cells_per_degree: int | None = None
    ) -> "RegionIndex":
        """Build an index from the shapes' ``coordinates``. ``keys`` identify a shape and are added to matching points.

        A finer grid needs fewer ray-casting tests but produces a larger index. The resolution defaults to
        the session's ``GRID_SETTING`` config.
        """
        if cells_per_degree is None:
            cells_per_degree = int(
                shapes.sparkSession.conf.get(
                    GRID_SETTING, str(DEFAULT_CELLS_PER_DEGREE)
                )
            )
        if cells_per_degree < 1 or cells_per_degree.bit_count() != 1:
            raise ValueError(
                "cells_per_degree must be a power of two, so that cell borders are exact"
            )
        cell_edges = edge_cells(outline_edges(shapes, *keys), cells_per_degree)
        outlines = _cell_outlines(cell_edges, keys, cells_per_degree)
        cells = outlines.groupBy("cell_y", "cell_x").agg(
            collect_list("outline").alias("outlines"),
            F.sum(size("outline.edges")).alias("n_edges"),
        )
        strips = _split_into_strips(cells, cells_per_degree)
        return cls._planned(
            *materialize_with_metric(strips, total_bytes(expr(_STRIP_BYTES_SQL))),
            keys,
            cells_per_degree,
        )

    @classmethod
    def _planned(
        cls,
        strips: DataFrame,
        n_bytes: int,
        keys: tuple[str, ...],
        cells_per_degree: int,
    ) -> "RegionIndex":
        """Choose the join strategy by size: broadcast the full index, only the cell classes, or nothing."""
        limit = broadcast_limit(strips.sparkSession)
        if n_bytes <= limit:
            return cls(strips.hint("broadcast"), n_bytes, keys, cells_per_degree)
        classes = strips.select("_cell", "_covering").distinct()
        classes, class_bytes = materialize_with_metric(
            classes, total_bytes(expr(_CLASS_BYTES_SQL))
        )
        classes = classes.hint("broadcast") if class_bytes <= limit else None
        return cls(strips.hint("merge"), n_bytes, keys, cells_per_degree, classes)

    def save(self, path: str, source: str = "") -> None:
        """Write the index for reuse by later jobs. ``source`` optionally identifies the input it was built from."""
        self.strips.write.mode("overwrite").parquet(path)
        metadata = {
            name: getattr(self, name)
            for name in ("n_bytes", "keys", "cells_per_degree")
        } | {"source": source}
        files.write_text(
            self.strips.sparkSession, f"{path}/{_METADATA_FILE}", json.dumps(metadata)
        )

    @staticmethod
    def saved_source(spark: SparkSession, path: str) -> str | None:
        """Return the ``source`` of the index saved at ``path``, or None if there is no index."""
        metadata_json = files.read_text_or_empty(spark, f"{path}/{_METADATA_FILE}")
        return json.loads(metadata_json).get("source", "") if metadata_json else None

    @classmethod
    def is_saved(cls, spark: SparkSession, path: str) -> bool:
        return cls.saved_source(spark, path) is not None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RegionIndex":
        metadata = json.loads(files.read_text(spark, f"{path}/{_METADATA_FILE}"))
        return cls._planned(
            spark.read.parquet(path),
            metadata["n_bytes"],
            tuple(metadata["keys"]),
            metadata["cells_per_degree"],
        )

    def locate(
        self,
        points: DataFrame,
        x: str = "start_lng",
        y: str = "start_lat",
        into: str = "regions",
    ) -> DataFrame:
        """Add the array column ``into``, with a struct of keys for each shape that strictly contains the point."""
        # Null, NaN and infinite coordinates get a null join key and never match.
        normalized = points.withColumns(
            {"_x": finite_or_null(col(x)), "_y": finite_or_null(col(y))}
        )
        cell_key_sql = _cell_key(
            grid_column("_x", self.cells_per_degree),
            grid_row("_y", self.cells_per_degree),
        )
        in_cell = expr(f"if(_x IS NULL OR _y IS NULL, NULL, {cell_key_sql}) = _cell")

        def match_regions(df: DataFrame, strips: DataFrame) -> DataFrame:
            regions = pushdown_barrier(
                expr(f"coalesce(_covering, {_CONTAINING_REGIONS_SQL}, array())")
            )
            in_strip = in_cell & expr("_y >= _south AND _y < _north")
            return df.join(strips, in_strip, "left").select(
                *points.columns, regions.alias(into)
            )

        if self.cell_classes is None:
            return match_regions(normalized, self.strips)
        classified = normalized.join(self.cell_classes, in_cell, "left")
        in_boundary_cell = expr("_cell IS NOT NULL AND _covering IS NULL")
        resolved = classified.filter(~in_boundary_cell).select(
            *points.columns, expr("coalesce(_covering, array())").alias(into)
        )
        unresolved = classified.filter(in_boundary_cell).drop("_cell", "_covering")
        return resolved.union(
            match_regions(unresolved, self.strips.filter("_covering IS NULL"))
        )

    def join(
        self,
        points: DataFrame,
        how: str = "inner",
        x: str = "start_lng",
        y: str = "start_lat",
    ) -> DataFrame:
        """Join points to the shapes that strictly contain them. ``how`` is ``inner``, ``left`` or ``anti``."""
        if how not in ("inner", "left", "anti"):
            raise ValueError(f"unknown join type {how!r}")
        located = self.locate(points, x, y, into="_regions")
        pairs = located.select(
            *points.columns, explode_outer("_regions").alias("_region")
        )
        if how == "anti":
            return pairs.filter("_region IS NULL").drop("_region")
        if how == "inner":
            pairs = pairs.filter("_region IS NOT NULL")
        return pairs.select(*points.columns, "_region.*")


def _cell_key(cell_x: str, cell_y: str) -> str:
    return f"shiftleft({cell_y}, 32) + {cell_x}"


def _cell_outlines(
    cell_edges: DataFrame, keys: tuple[str, ...], cells_per_degree: int
) -> DataFrame:
    """Build an ``outline`` struct for every boundary and interior cell of each shape."""

    def is_exit(x: str, y: str) -> str:
        return f"{grid_row(y, cells_per_degree)} = cell_y AND {grid_column(x, cells_per_degree)} > cell_x"

    boundary_cells = (
        cell_edges.selectExpr(
            "cell_y",
            *keys,
            "cell_x",
            "struct(x1, y1, x2, y2) AS edge",
            f"CASE WHEN {is_exit('x1', 'y1')} THEN y1 WHEN {is_exit('x2', 'y2')} THEN y2 END AS exit",
            f"int(cell_x = first_cell_x AND {grid_row('y2', cells_per_degree)} > cell_y) AS northward",
        )
        # All later steps operate within a single grid row, so this is the only shuffle.
        .repartition("cell_y")
        .groupBy("cell_y", *keys, "cell_x")
        .agg(
            expr("collect_list(edge) AS edges"),
            expr("collect_list(exit) AS exits"),
            expr("sum(northward) AS northward"),
        )
    )
    sweep_window = Window.partitionBy("cell_y", *keys).orderBy(desc("cell_x"))
    running_counts = boundary_cells.withColumns(
        {
            "from_here": F.sum("northward").over(
                sweep_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "next_border_x": lead("cell_x").over(sweep_window),
        }
    )
    # An odd running count means the shape covers every cell up to the next boundary cell to the west.
    covered_range = expr(
        "sequence(if(from_here % 2 = 1, next_border_x + 1, cell_x), cell_x)"
    )
    outline = struct(
        struct(*keys).alias("region"),
        expr(
            "int(if(covered_x = cell_x, from_here - northward, from_here) % 2) AS beyond"
        ),
        expr("if(covered_x = cell_x, exits, array()) AS exits"),
        expr("if(covered_x = cell_x, edges, array()) AS edges"),
    )
    return running_counts.withColumn("covered_x", explode(covered_range)).select(
        "cell_y", col("covered_x").alias("cell_x"), outline.alias("outline")
    )


def _split_into_strips(cells: DataFrame, cells_per_degree: int) -> DataFrame:
    """Split each cell into a power-of-two number of strips, each holding the edges that overlap its latitude range."""
    target_strips = least(
        greatest(col("n_edges") / EDGES_PER_STRIP, lit(1)), lit(MAX_STRIPS_PER_CELL)
    )
    strip_outlines_sql = """
        if(n_strips = 1, outlines, transform(outlines, outline -> struct(
            outline.region AS region, outline.beyond AS beyond, outline.exits AS exits,
            filter(outline.edges, e -> e.y1 < _north AND e.y2 >= _south) AS edges)))
    """
    return (
        cells.withColumn("n_strips", F.pow(2, ceil(log2(target_strips))).cast("int"))
        .selectExpr("*", "explode(sequence(0, n_strips - 1)) AS strip_no")
        .selectExpr(
            "*",
            f"(cell_y + strip_no / n_strips) / {cells_per_degree} AS _south",
            f"(cell_y + (strip_no + 1) / n_strips) / {cells_per_degree} AS _north",
        )
        .select(
            expr(_cell_key("cell_x", "cell_y")).alias("_cell"),
            expr(f"if(_south = -{MAX_LATITUDE}, double('-inf'), _south) AS _south"),
            expr(
                f"if(_north = {MAX_LATITUDE} + 1 / {cells_per_degree}, double('inf'), _north) AS _north"
            ),
            expr("if(n_edges = 0, outlines.region, NULL) AS _covering"),
            expr(f"if(n_edges > 0, {strip_outlines_sql}, NULL) AS _outlines"),
        )
    )
