"""Parse state and county boundaries into geometries, and derive lookup, bounding box and adjacency tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, transform

from blackspot.functions.geometry import (
    EDGE_COLUMNS,
    is_multipolygon,
    length,
    positions,
    wkt_coordinates,
)
from blackspot.operators.edges import outline_edges
from blackspot.workspace import repartition_across_cores


def geoid() -> Column:
    """Build the county key by concatenating the state and county FIPS codes."""
    return concat("statefp", "countyfp").alias("geoid")


def _with_geometry(boundaries: DataFrame, partition_key: str) -> DataFrame:
    wkt = col("wkt")
    geometry_cols = {
        "coordinates": wkt_coordinates(wkt),
        "is_multi": is_multipolygon(wkt),
    }
    return (
        repartition_across_cores(boundaries, partition_key)
        .withColumns(geometry_cols)
        .drop("wkt")
    )


def county_shapes(counties: DataFrame, *keep_cols: str) -> DataFrame:
    """Parse counties into ``geoid``, ``statefp``, ``county_name``, ``keep_cols``, ``coordinates`` and ``is_multi``."""
    boundaries = counties.select(
        geoid(), "statefp", col("name").alias("county_name"), *keep_cols, "wkt"
    )
    return _with_geometry(boundaries, "geoid")


def state_shapes(states: DataFrame) -> DataFrame:
    """Parse states into ``statefp``, ``stusps``, ``name``, ``coordinates`` and ``is_multi``."""
    return _with_geometry(states, "statefp")


def with_poly_state(df: DataFrame, states: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``poly_state``, the state's postal abbreviation, by joining on ``statefp``."""
    return df.join(states.selectExpr("statefp", "stusps AS poly_state"), "statefp", how)


def build_county_lookup(counties: DataFrame, states: DataFrame) -> DataFrame:
    """Return ``geoid``, ``poly_state`` and ``county_name`` for every county. Unmatched states are null."""
    return with_poly_state(counties, states, "left").select(
        geoid(), "poly_state", col("name").alias("county_name")
    )


def polygon_table(counties: DataFrame, states: DataFrame) -> DataFrame:
    """Return the coordinates, bounding box, and polygon, hole and vertex counts of every state and county."""
    boundaries = states.selectExpr("'state' AS layer", "statefp AS geoid", "wkt").union(
        counties.select(lit("county"), geoid(), "wkt")
    )
    return (
        _with_geometry(boundaries, "geoid")
        .withColumn("positions", positions(col("coordinates")))
        .withColumns(
            {
                "xs": transform("positions", lambda p: p[0]),
                "ys": transform("positions", lambda p: p[1]),
            }
        )
        .selectExpr(
            "layer",
            "geoid",
            "coordinates",
            "size(coordinates) AS n_polygons",
            "size(flatten(coordinates)) - size(coordinates) AS n_holes",
            "size(positions) AS n_positions",
            "array_min(xs) AS min_lng",
            "array_min(ys) AS min_lat",
            "array_max(xs) AS max_lng",
            "array_max(ys) AS max_lat",
        )
    )


def county_adjacency(counties: DataFrame) -> DataFrame:
    """Return the pairs of counties that share an edge, with their border length in degrees.

    Counties don't overlap, so an edge belongs to at most two counties and grouping by edge finds both.
    """
    shared_edges = (
        outline_edges(county_shapes(counties), "geoid")
        .groupBy(*EDGE_COLUMNS)
        .agg(F.min("geoid").alias("geoid_a"), F.max("geoid").alias("geoid_b"))
        .filter("geoid_a < geoid_b")
    )
    border_length = F.sum(length(expr("x2 - x1"), expr("y2 - y1")))
    return shared_edges.groupBy("geoid_a", "geoid_b").agg(
        border_length.alias("border_length")
    )


def symmetrize_adjacency(adjacency: DataFrame) -> DataFrame:
    """Return each adjacent pair in both directions, as ``geoid`` and ``neighbour``."""
    return adjacency.selectExpr(
        "stack(2, geoid_a, geoid_b, geoid_b, geoid_a) AS (geoid, neighbour)"
    )
