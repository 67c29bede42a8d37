"""Planar geometry on native arrays.

A shape's ``coordinates`` are nested as in a GeoJSON MultiPolygon: polygons, their rings (the outer one
first), the rings' positions, and ``[longitude, latitude]``. An edge is the columns ``x1, y1, x2, y2``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_zip,
    concat,
    concat_ws,
    flatten,
    greatest,
    least,
    lit,
    radians,
    regexp_extract_all,
    rtrim,
    sin,
    size,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    trim,
    try_divide,
    when,
)

COORDINATES_TYPE = "array<array<array<array<double>>>>"
EDGE_COLUMNS = ("x1", "y1", "x2", "y2")
EARTH_RADIUS_KM = 6371.0


def is_multipolygon(wkt: Column) -> Column:
    return wkt.rlike(r"(?i)^\s*MULTI")


def wkt_coordinates(wkt: Column) -> Column:
    """The coordinates of a ``POLYGON`` or ``MULTIPOLYGON`` text."""

    def ring(text: Column) -> Column:
        return transform(
            split(text, ","), lambda pair: split(trim(pair), " ").cast("array<double>")
        )

    def polygon(text: Column) -> Column:
        return transform(regexp_extract_all(text, lit(r"\(\s*([^()\s][^()]*)")), ring)

    return transform(split(wkt, r"\)\s*\)\s*,"), polygon)


def transform_positions(
    coordinates: Column, change: Callable[[Column], Column]
) -> Column:
    """The same nesting with every position changed."""
    return transform(
        coordinates,
        lambda polygon: transform(polygon, lambda ring: transform(ring, change)),
    )


def positions(coordinates: Column) -> Column:
    return flatten(flatten(coordinates))


def plain_decimal(value: Column) -> Column:
    """A number to six places, without exponent, trailing zeros or a trailing point."""
    fixed = value.try_cast("decimal(38,6)").cast("string")
    return rtrim(rtrim(fixed, lit("0")), lit("."))


def to_wkt(coordinates: Column, is_multi: Column) -> Column:
    def listed(items: Column, spell: Callable[[Column], Column]) -> Column:
        return concat(lit("("), array_join(transform(items, spell), ", "), lit(")"))

    def ring(items: Column) -> Column:
        return listed(
            items,
            lambda pair: concat_ws(" ", plain_decimal(pair[0]), plain_decimal(pair[1])),
        )

    def polygon(items: Column) -> Column:
        return listed(items, ring)

    return when(
        is_multi, concat(lit("MULTIPOLYGON "), listed(coordinates, polygon))
    ).otherwise(concat(lit("POLYGON "), polygon(coordinates[0])))


def to_geojson_geometry(coordinates: Column, is_multi: Column) -> Column:
    def geometry(kind: str, nested: Column) -> Column:
        return to_json(struct(lit(kind).alias("type"), nested.alias("coordinates")))

    return when(is_multi, geometry("MultiPolygon", coordinates)).otherwise(
        geometry("Polygon", coordinates[0])
    )


def to_geojson_feature(geometry_json: Column, *properties: str) -> Column:
    """One line of GeoJSON. Null properties are written out, so that all features have the same keys."""
    return concat(
        lit('{"type":"Feature","properties":'),
        to_json(struct(*properties), {"ignoreNullFields": "false"}),
        lit(',"geometry":'),
        geometry_json,
        lit("}"),
    )


def ring_edges(ring: Column) -> Column:
    """The pairs of consecutive positions of a closed ring, as structs of ``tail`` and ``head``."""
    n_sides = size(ring) - 1
    return arrays_zip(
        F.slice(ring, 1, n_sides).alias("tail"), F.slice(ring, 2, n_sides).alias("head")
    )


def area_km2(coordinates: Column) -> Column:
    """Area in the cylindrical equal-area projection. Holes subtract, whichever way the rings run."""

    def total(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda so_far, value: so_far + value)

    def ring_area(ring: Column, ring_no: Column) -> Column:
        # Heights are taken from the ring's first position, which keeps small rings precise.
        def height(position: Column) -> Column:
            return sin(radians(position[1])) - sin(radians(ring[0][1]))

        def trapezoid(side: Column) -> Column:
            return (
                radians(side["head"][0] - side["tail"][0])
                * (height(side["head"]) + height(side["tail"]))
                / 2
            )

        return F.abs(total(transform(ring_edges(ring), trapezoid))) * when(
            ring_no == 0, 1
        ).otherwise(-1)

    return (
        total(
            transform(coordinates, lambda polygon: total(transform(polygon, ring_area)))
        )
        * EARTH_RADIUS_KM**2
    )


def length(dx: Column, dy: Column) -> Column:
    return sqrt(dx * dx + dy * dy)


def distance_to_interval(value: Column, low: Column, high: Column) -> Column:
    """How far a value lies outside an interval."""
    return greatest(low - value, value - high, lit(0))


def distance_to_edge(
    x: Column, y: Column, x1: Column, y1: Column, x2: Column, y2: Column
) -> Column:
    dx, dy = x2 - x1, y2 - y1
    projected = try_divide((x - x1) * dx + (y - y1) * dy, dx * dx + dy * dy)
    along = least(greatest(projected, lit(0.0)), lit(1.0))
    return length(x - x1 - along * dx, y - y1 - along * dy)
