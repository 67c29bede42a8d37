"""Cluster duplicate reports of an incident by transitively linking reports that are close in space and time.

Comparing all nearby reports would be quadratic at a hotspot. Instead, space and time are divided into grid
cells small enough that all reports in a cell are linked. This reduces the problem to checking whether at
least one link connects each pair of neighbouring cells:

1. Prune pairs whose bounding boxes are too far apart.
2. Accept pairs whose representative reports, one per cell, are linked.
3. If either cell has few reports, compare the two cells' reports pairwise.
4. If both cells are dense, bisect them along every axis and repeat these steps on the subcells.

Points are converted to 3D Cartesian coordinates and compared by chord length, so the poles and the
antimeridian need no special handling.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    radians,
    sequence,
    sin,
    struct,
    xxhash64,
)

from blackspot.functions.geometry import EARTH_RADIUS_KM
from blackspot.functions.times import MICROS_PER_MINUTE, to_epoch_micros
from blackspot.operators.cleaning import deduplicate_accidents
from blackspot.operators.components import connected_components
from blackspot.workspace import (
    prepare_join_lookup,
    materialize,
    materialize_with_metric,
)

FEW_REPORTS = 16

_RADIUS_M = EARTH_RADIUS_KM * 1000
# Cell key: time slot, spatial cube and subcell id. ``part`` starts at 0 and gains four bits per subdivision.
_CELL = ("slot", "cube", "part")
# At this depth subcells are a few millimetres wide, and their distinct points are compared pairwise.
_MAX_HALVINGS = 15
# Size of the blocks used as join keys, in multiples of the link thresholds. Bounds the number of cells per block.
_BLOCK_REACHES, _BLOCK_SLOTS = 12, 4


@dataclass(frozen=True)
class LinkRule:
    """Inclusive distance and time thresholds. Two reports are linked if they are within both."""

    metres: float = 200.0
    minutes: float = 10.0

    def __post_init__(self):
        if self.metres < 11 or self.minutes <= 0:
            raise ValueError(
                "a link must reach some time and at least 11 metres, so that a cube's number fits 64 bits"
            )

    @property
    def chord(self) -> float:
        return 2 * _RADIUS_M * math.sin(self.metres / (2 * _RADIUS_M))

    @property
    def micros(self) -> int:
        return round(self.minutes * MICROS_PER_MINUTE)

    @property
    def cube_side(self) -> float:
        """Side length that keeps a cube's diagonal just below the distance threshold."""
        return self.chord / 1.74

    def allows(self, delta_sql: str) -> Column:
        """Check a per-axis difference against both thresholds. ``delta_sql`` is a template with ``{0}`` as the axis."""
        squared_distance = " + ".join(
            f"{delta_sql.format(axis)} * {delta_sql.format(axis)}" for axis in "xyz"
        )
        return expr(
            f"{delta_sql.format('t')} <= {self.micros} AND {squared_distance} <= {self.chord**2}D"
        )


DEFAULT_LINK_RULE = LinkRule()


def incident_groups(
    cleaned: DataFrame, rule: LinkRule = DEFAULT_LINK_RULE
) -> DataFrame:
    """Return each accident's ``id`` with ``incident_id`` (the smallest id in its incident) and ``n_reports``."""
    gridded = _assign_grid_cells(
        materialize(
            deduplicate_accidents(cleaned, "start_time", "start_lat", "start_lng")
        ),
        rule,
    )
    reports, isolated = _split_isolated_reports(gridded, rule)
    cells = materialize(
        reports.groupBy(*_CELL)
        .agg(F.min("id").alias("first_id"), *_extent_aggs())
        .withColumn("node", monotonically_increasing_id())
    )
    clustered_cells = (
        cells.select("slot", "cube", "node", "first_id", "n")
        .join(
            connected_components(_find_cell_links(reports.drop("id"), cells, rule)),
            "node",
            "left",
        )
        .filter("n > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "node"))
    )
    incidents = clustered_cells.groupBy("component").agg(
        F.min("first_id").alias("incident_id"), F.sum("n").alias("n_reports")
    )
    clustered_reports = reports.join(
        clustered_cells.join(incidents, "component"), ["slot", "cube"], "left"
    )
    return clustered_reports.unionByName(isolated, allowMissingColumns=True).selectExpr(
        "id",
        "coalesce(incident_id, id) AS incident_id",
        "coalesce(n_reports, 1) AS n_reports",
    )


def _split_isolated_reports(
    reports: DataFrame, rule: LinkRule
) -> tuple[DataFrame, DataFrame]:
    """Return the reports that may be linked and the ids of the isolated reports.

    A report is isolated if no other report is within range of its block, which is the common case.
    """
    search_radii = {"t": rule.micros + 1000, **dict.fromkeys("xyz", rule.chord + 1)}

    def to_block(axis: str, direction: int) -> Column:
        return floor(
            (col(axis) + direction * search_radii[axis])
            / (_BLOCK_REACHES * search_radii[axis])
        )

    replicated = reports
    for axis in search_radii:
        replicated = replicated.withColumn(
            f"block_{axis}", explode(sequence(to_block(axis, -1), to_block(axis, 1)))
        )
    block_counts = replicated.groupBy(
        xxhash64(*(f"block_{axis}" for axis in search_radii)).alias("block")
    ).count()
    shared_blocks = prepare_join_lookup(
        block_counts.filter("count > 1").select("block"), lit(64)
    )
    in_block = xxhash64(*(to_block(axis, 0) for axis in search_radii)) == col("block")
    return materialize(reports.join(shared_blocks, in_block, "semi")), reports.join(
        shared_blocks, in_block, "anti"
    ).select("id")


def _assign_grid_cells(accidents: DataFrame, rule: LinkRule) -> DataFrame:
    lat = radians("start_lat")
    lng = radians("start_lng")
    cube_sql = " + ".join(
        f"shiftleft(floor({axis} / {rule.cube_side}D), {shift})"
        for axis, shift in zip("xyz", (42, 21, 0))
    )
    return accidents.select(
        "id",
        to_epoch_micros(col("start_time")).alias("t"),
        (_RADIUS_M * cos(lat) * cos(lng)).alias("x"),
        (_RADIUS_M * cos(lat) * sin(lng)).alias("y"),
        (_RADIUS_M * sin(lat)).alias("z"),
    ).selectExpr(
        "*", f"t div {rule.micros} AS slot", f"{cube_sql} AS cube", "0L AS part"
    )


def _extent_aggs() -> list[Column]:
    """Return aggregate expressions for a cell's row count, bounding box and representative point."""
    templates = ("min({0}) AS {0}_low", "max({0}) AS {0}_high", "first({0}) AS {0}")
    return [
        count("*").alias("n"),
        *(expr(template.format(axis)) for template in templates for axis in "txyz"),
    ]


def _find_cell_links(points: DataFrame, cells: DataFrame, rule: LinkRule) -> DataFrame:
    """Return linked cells as node id pairs ``a`` and ``b``. ``p`` and ``q`` are the subcells being compared."""
    pairs = _neighbouring_cells(cells, rule)
    link_dfs = []
    for depth in range(_MAX_HALVINGS + 1):
        needs_split = expr(
            f"least(n_p, n_q) > {FEW_REPORTS} AND {depth} < {_MAX_HALVINGS}"
        )
        pairs, n_to_split = materialize_with_metric(
            pairs, count_if(needs_split & ~col("linked"))
        )
        linked = pairs.filter("linked").select("a", "b")
        unresolved = pairs.filter("NOT linked")
        if depth:
            linked = linked.distinct()
            unresolved = unresolved.join(linked, ["a", "b"], "anti")
        unresolved_cells = unresolved.selectExpr("inline(array(p, q))")
        points = materialize(
            points.join(unresolved_cells, list(_CELL), "semi").distinct()
        )
        link_dfs += [
            linked,
            _compare_points(unresolved.filter(~needs_split), points, rule),
        ]
        if not n_to_split:
            break
        points = _subdivide_cells(points, rule, depth + 1)
        pairs = _subcell_pairs(unresolved.filter(needs_split), points, rule)
    return reduce(DataFrame.union, link_dfs)


def _filter_nearby_pairs(
    candidates: DataFrame, rule: LinkRule, a: str, b: str
) -> DataFrame:
    """Keep cell pairs (``p``, ``q``) whose bounding boxes are in range, and flag those with linked representatives."""
    return candidates.filter(
        rule.allows("greatest(p.{0}_low - q.{0}_high, q.{0}_low - p.{0}_high, 0)")
    ).select(
        col(a).alias("a"),
        col(b).alias("b"),
        rule.allows("abs(p.{0} - q.{0})").alias("linked"),
        *(struct(*(f"{side}.{name}" for name in _CELL)).alias(side) for side in "pq"),
        *(col(f"{side}.n").alias(f"n_{side}") for side in "pq"),
    )


def _neighbouring_cells(cells: DataFrame, rule: LinkRule) -> DataFrame:
    """Find pairs of neighbouring cells with a self-join on a blocking key.

    One side keys each cell by the block containing its minimum corner. The other replicates each cell to every
    block that may contain a neighbour preceding it in (``slot``, ``cube``) order.
    """
    block_width = _BLOCK_REACHES * rule.chord
    # Maximum offsets from a cell's bounding box to a neighbour's minimum corner, plus one metre for rounding error.
    lower_pad = rule.chord + rule.cube_side + 1
    upper_pad = rule.chord + 1
    own_block = [
        f"slot div {_BLOCK_SLOTS}",
        *(f"floor({axis}_low / {block_width}D)" for axis in "xyz"),
    ]
    min_block = [
        f"(slot - 1) div {_BLOCK_SLOTS}",
        *(f"floor(({axis}_low - {lower_pad}D) / {block_width}D)" for axis in "xyz"),
    ]
    max_block = [
        own_block[0],
        *(f"floor(({axis}_high + {upper_pad}D) / {block_width}D)" for axis in "xyz"),
    ]
    block_cols = [f"block_{axis}" for axis in "txyz"]

    replicated = cells
    for block_col, low, high in zip(block_cols, min_block, max_block):
        replicated = replicated.withColumn(
            block_col, expr(f"explode(sequence({low}, {high}))")
        )
    # A hashed join key sorts faster than four columns, and collisions only add candidate pairs.
    replicated = replicated.withColumn("block", xxhash64(*block_cols))
    keyed_cells = cells.withColumn("block", xxhash64(*map(expr, own_block)))
    candidates = keyed_cells.alias("p").join(replicated.alias("q"), "block")
    return _filter_nearby_pairs(
        candidates.filter("p.slot < q.slot OR (p.slot = q.slot AND p.cube < q.cube)"),
        rule,
        "p.node",
        "q.node",
    )


def _compare_points(pairs: DataFrame, points: DataFrame, rule: LinkRule) -> DataFrame:
    """Return the cell pairs in which any point of the smaller cell is linked to a point of the larger cell."""
    cell_points = points.select(struct(*_CELL), struct(*"txyz"))
    return (
        pairs.selectExpr(
            "a",
            "b",
            "if(n_p <= n_q, p, q) AS smaller",
            "if(n_p <= n_q, q, p) AS larger",
        )
        .join(cell_points.toDF("smaller", "here"), "smaller")
        .join(cell_points.toDF("larger", "there"), "larger")
        .filter(rule.allows("abs(here.{0} - there.{0})"))
        .select("a", "b")
        .distinct()
    )


def _subdivide_cells(points: DataFrame, rule: LinkRule, depth: int) -> DataFrame:
    grid_coords = [
        f"t % {rule.micros} / {rule.micros}",
        *(f"{axis} / {rule.cube_side}D" for axis in "xyz"),
    ]
    bits = " + ".join(
        f"{2**bit} * pmod(floor({coord} * {2**depth}), 2)"
        for bit, coord in enumerate(grid_coords)
    )
    return points.withColumn("part", expr(f"part * 16 + {bits}"))


def _subcell_pairs(
    pairs: DataFrame, subcell_points: DataFrame, rule: LinkRule
) -> DataFrame:
    subcells = materialize(subcell_points.groupBy(*_CELL).agg(*_extent_aggs()))
    subcells = subcells.selectExpr(
        "struct(slot, cube, part div 16 AS part)", "struct(*)"
    )
    candidates = (
        pairs.selectExpr("a", "b", "p AS whole_p", "q AS whole_q")
        .join(subcells.toDF("whole_p", "p"), "whole_p")
        .join(subcells.toDF("whole_q", "q"), "whole_q")
    )
    return _filter_nearby_pairs(candidates, rule, "a", "b")
