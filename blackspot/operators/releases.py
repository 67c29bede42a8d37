"""Parse and validate raw boundary releases.

Each input row holds one GeoJSON Feature, with columns ``feature_id``, ``layer`` and ``feature_json``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    expr,
    from_json,
    json_array_length,
    lit,
    struct,
    when,
)

from blackspot.functions.geometry import COORDINATES_TYPE, EDGE_COLUMNS, to_wkt
from blackspot.operators.edges import outline_edges
from blackspot.workspace import materialize, repartition_across_cores

_PROPERTIES = ("statefp", "countyfp", "stusps", "name")

# Polygon and MultiPolygon nest to different depths, so the coordinates are first read as a string.
_FEATURE_TYPE = """struct<
    properties: struct<STATEFP: string, COUNTYFP: string, STUSPS: string, NAME: string>,
    geometry: struct<type: string, coordinates: string>
>"""
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_FIRST_DEFECT_SQL = """
    CASE
        WHEN NOT well_formed THEN 'bad_json'
        WHEN statefp IS NULL OR CASE layer WHEN 'state' THEN stusps WHEN 'county' THEN countyfp END IS NULL
            THEN 'missing_code'
        WHEN (size(coordinates) > 0 AND forall(coordinates, polygon -> size(polygon) > 0)) IS NOT TRUE
            THEN 'not_polygon'
        WHEN forall(flatten(coordinates), ring ->
            size(ring) >= 4
            AND slice(try_element_at(ring, 1), 1, 2) = slice(try_element_at(ring, -1), 1, 2)
            AND forall(ring, position -> get(position, 0) IS NOT NULL AND get(position, 1) IS NOT NULL)
        ) IS NOT TRUE THEN 'bad_ring'
    END
"""

# A vertex within this distance (in degrees) of an edge's line is treated as collinear,
# because decimal coordinates are inexact as doubles.
_TOUCH_TOLERANCE = 1e-13


def parse_features(features: DataFrame) -> DataFrame:
    """Parse a release's features, setting ``defect`` to the first validation failure, or null if there is none."""
    json_text = col("feature_json")
    # Spark's parser stops after the first JSON value. To reject trailing content, parse the text
    # wrapped in an object and in an array: only a single value is valid in both.
    wrapped_object = from_json(
        concat(lit('{"value":'), json_text, lit(',"end":true}')),
        "end boolean",
        _STRICT_JSON,
    )
    wrapped_array_length = json_array_length(concat(lit("["), json_text, lit("]")))
    decoded = repartition_across_cores(features, "feature_id").select(
        "feature_id",
        "layer",
        (wrapped_object["end"].isNotNull() & wrapped_array_length.eqNullSafe(1)).alias(
            "well_formed"
        ),
        from_json(json_text, _FEATURE_TYPE, _STRICT_JSON).alias("feature"),
    )
    geom_type = col("feature.geometry.type")
    coords = col("feature.geometry.coordinates")
    multipolygon_coords = when(geom_type == "MultiPolygon", coords).when(
        geom_type == "Polygon", concat(lit("["), coords, lit("]"))
    )
    parsed = decoded.select(
        "feature_id",
        "layer",
        "well_formed",
        *(
            col(f"feature.properties.{name.upper()}").alias(name)
            for name in _PROPERTIES
        ),
        (geom_type == "MultiPolygon").alias("is_multi"),
        from_json(multipolygon_coords, COORDINATES_TYPE, _STRICT_JSON).alias(
            "coordinates"
        ),
    )
    return materialize(
        parsed.withColumn("defect", expr(_FIRST_DEFECT_SQL)).drop("well_formed")
    )


def get_usable_boundaries(parsed: DataFrame) -> DataFrame:
    """Return the valid features with their geometry as WKT."""
    wkt = to_wkt(col("coordinates"), col("is_multi")).alias("wkt")
    return parsed.filter("defect IS NULL").select(
        "feature_id", "layer", *_PROPERTIES, wkt
    )


def flag_duplicate_codes(parsed: DataFrame) -> DataFrame:
    """Among valid features sharing a code, set ``defect`` to ``repeated_code`` on all but the lowest ``feature_id``."""
    with_code = parsed.withColumn(
        "code",
        expr("struct(layer, statefp, if(layer = 'county', countyfp, '') AS countyfp)"),
    )
    first_ids = (
        with_code.filter("defect IS NULL")
        .groupBy("code")
        .agg(F.min("feature_id").alias("first_id"))
    )
    defect = expr("coalesce(defect, if(first_id < feature_id, 'repeated_code', NULL))")
    return (
        with_code.join(first_ids, "code", "left")
        .withColumn("defect", defect)
        .select(*parsed.columns)
    )


def validate_features(parsed: DataFrame) -> DataFrame:
    """Return each feature's ``status``: its parse defect, otherwise ``self_crossing``, ``repeated_code`` or ``ok``."""
    self_intersecting = self_crossing(
        parsed.filter("defect IS NULL"), "feature_id"
    ).withColumn("crossed", lit("self_crossing"))
    validated = flag_duplicate_codes(parsed).join(
        self_intersecting, "feature_id", "left"
    )
    return validated.selectExpr(
        "feature_id", "layer", "coalesce(crossed, defect, 'ok') AS status"
    )


def self_crossing(shapes: DataFrame, key: str) -> DataFrame:
    """Return the keys of self-intersecting shapes, where two edges cross at a point interior to both."""
    return (
        find_candidate_edge_pairs(shapes, key)
        .filter(_straddles("a", "b") & _straddles("b", "a"))
        .select(key)
        .distinct()
    )


def find_candidate_edge_pairs(shapes: DataFrame, key: str) -> DataFrame:
    """Return candidate edge pairs ``a``, ``b`` within each shape, a superset of the pairs that cross.

    Edges are bucketed by length, and each bucket has a grid with cells just larger than its edges. Each pair is joined
    on the longer edge's grid, so short edges are never paired in the coarse cells caused by an outlying vertex.
    """
    edges = outline_edges(shapes, key).withColumn(
        "own_grid", expr("ceil(log(4, greatest(abs(x2 - x1), y2 - y1)))")
    )
    grids = edges.groupBy(key).agg(collect_set("own_grid").alias("grids"))
    edges_by_grid = edges.join(grids, key).withColumn(
        "grid", expr("explode(filter(grids, grid -> grid >= own_grid))")
    )

    def assign_to_cells(df: DataFrame, edge_alias: str) -> DataFrame:
        def explode_cell_range(low: str, high: str) -> Column:
            return expr(
                f"explode(sequence(floor({low} / pow(4, grid)), floor({high} / pow(4, grid))))"
            )

        with_cell_x = df.withColumn(
            "cell_x", explode_cell_range("least(x1, x2)", "greatest(x1, x2)")
        )
        edge = struct(
            struct("own_grid", "ring_no", "edge_no").alias("place"), *EDGE_COLUMNS
        )
        return with_cell_x.select(
            key,
            "grid",
            "cell_x",
            explode_cell_range("y1", "y2").alias("cell_y"),
            edge.alias(edge_alias),
        )

    shorter_edges = assign_to_cells(edges_by_grid, "a")
    longer_edges = assign_to_cells(edges.withColumn("grid", col("own_grid")), "b")
    return shorter_edges.join(longer_edges, [key, "grid", "cell_x", "cell_y"]).filter(
        "a.place < b.place"
    )


def _straddles(edge: str, line: str) -> Column:
    """Check whether an edge's endpoints lie strictly on opposite sides of the line through another edge."""
    dx = f"({line}.x2 - {line}.x1)"
    dy = f"({line}.y2 - {line}.y1)"
    cross_products = [
        f"{dx} * ({edge}.y{end} - {line}.y1) - {dy} * ({edge}.x{end} - {line}.x1)"
        for end in (1, 2)
    ]
    tolerance = f"{_TOUCH_TOLERANCE} * (abs({dx}) + {dy})"
    return expr(
        f"greatest({', '.join(cross_products)}) > {tolerance} AND least({', '.join(cross_products)}) < -{tolerance}"
    )
