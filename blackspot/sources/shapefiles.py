"""Read polygon shapefiles as a raw boundary release, using native Spark expressions.

Each file is split into records in the task that reads it, using the offsets in the ``.shx`` index. The records are then
repartitioned across the cluster for decoding and conversion to WGS 84. The format itself limits a file to 2 GB.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_prepend,
    btrim,
    coalesce,
    col,
    expr,
    floor,
    get,
    length,
    lit,
    map_from_entries,
    nullif,
    posexplode,
    sequence,
    shiftleft,
    struct,
    substring,
    substring_index,
    transform,
    upper,
    when,
)

from blackspot.functions.binary import (
    read_big_endian_int,
    decode_text,
    read_little_endian_int,
    read_little_endian_double,
)
from blackspot.functions.datum import Datum, parse_datum, to_wgs84
from blackspot.functions.geometry import (
    transform_positions,
    ring_edges,
    to_geojson_feature,
    to_geojson_geometry,
)
from blackspot.functions.reshape import let_bind, pushdown_barrier, index_range
from blackspot.workspace import repartition_across_cores

ATTRIBUTES = ("STATEFP", "COUNTYFP", "STUSPS", "NAME")

# Shape type codes for Polygon, PolygonZ and PolygonM, whose records start with the same layout.
_POLYGON_TYPES = (5, 15, 25)
_FILE_HEADER_BYTES = 100
_RECORD_BITS = 28


def read_shapefiles(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shapefile under a folder as one row of ``shapefile_id``, ``shp``, ``shx``, ``dbf`` and ``prj``."""

    def read_component(extension: str) -> DataFrame:
        reader = spark.read.format("binaryFile").options(
            recursiveFileLookup="true", pathGlobFilter=f"*.{extension}"
        )
        return reader.load(folder).selectExpr(
            "left(path, length(path) - 4) AS stem", f"content AS {extension}"
        )

    sidecars_df = (
        read_component("shx")
        .join(read_component("dbf"), "stem")
        .join(read_component("prj"), "stem")
    )
    if (
        unmatched := read_component("shp")
        .join(sidecars_df, "stem", "anti")
        .select("stem")
        .first()
    ):
        raise ValueError(f"{unmatched.stem}.shp lacks its .shx, .dbf or .prj file")
    if read_component("shp").select("stem").isEmpty():
        raise ValueError(f"there is no shapefile under {folder}")
    joined_df = read_component("shp").join(sidecars_df, "stem")
    return joined_df.selectExpr(
        "xxhash64(stem) AS shapefile_id", "shp", "shx", "dbf", "string(prj) AS prj"
    )


def shapefile_features(shapefiles_df: DataFrame) -> DataFrame:
    """Convert each non-deleted record to ``feature_id``, ``layer`` and GeoJSON ``feature_json`` in WGS 84.

    Each file is converted from its own datum. Files with a ``COUNTYFP`` field hold counties; all others hold states.
    IDs follow the record order within a file, so the first record takes precedence when two share a code.
    """
    datums = {
        prj: parse_datum(prj)
        for (prj,) in shapefiles_df.select("prj").distinct().toLocalIterator()
    }
    wgs84_coords = col("coordinates")
    for prj, datum in datums.items():
        wgs84_coords = when(
            col("prj") == prj, _transform_to_wgs84(col("coordinates"), datum)
        ).otherwise(wgs84_coords)
    return (
        repartition_across_cores(_extract_records(shapefiles_df), "feature_id")
        .withColumns(
            {
                name: _parse_dbf_attribute(col("row"), col("fields")[name])
                for name in ATTRIBUTES
            }
        )
        .withColumn("rings", pushdown_barrier(_parse_rings(col("shape"))))
        .withColumn("coordinates", pushdown_barrier(_assemble_polygons(col("rings"))))
        .withColumn("coordinates", pushdown_barrier(wgs84_coords))
        .select(
            "feature_id",
            expr(
                "if(map_contains_key(fields, 'COUNTYFP'), 'county', 'state') AS layer"
            ),
            to_geojson_feature(
                to_geojson_geometry(col("coordinates"), F.size("coordinates") != 1),
                *ATTRIBUTES,
            ).alias("feature_json"),
        )
    )


def _transform_to_wgs84(coordinates: Column, datum: Datum) -> Column:
    return transform_positions(coordinates, lambda position: to_wgs84(position, datum))


def _extract_records(shapefiles_df: DataFrame) -> DataFrame:
    """Extract each record's ``shape`` and dBASE ``row`` as bytes, along with its file's ``fields`` and ``prj``."""

    def split_records(shp: Column, shx: Column, dbf: Column) -> Column:
        header_size = read_little_endian_int(dbf, 8, 2)
        row_size = read_little_endian_int(dbf, 10, 2)

        def read_record(index: Column) -> Column:
            start, size = (
                2 * read_big_endian_int(shx, _FILE_HEADER_BYTES + 8 * index + offset, 4)
                for offset in (0, 4)
            )
            row = dbf.substr(header_size + index * row_size + 1, row_size)
            return struct(shp.substr(start + 9, size).alias("shape"), row.alias("row"))

        return transform(index_range(read_little_endian_int(dbf, 4, 4)), read_record)

    records = let_bind(col("shp"), col("shx"), col("dbf"), into=split_records)
    return (
        shapefiles_df.withColumn(
            "fields",
            _parse_dbf_fields(
                col("dbf").substr(lit(1), read_little_endian_int(col("dbf"), 8, 2))
            ),
        )
        .select(
            "shapefile_id",
            "prj",
            "fields",
            posexplode(records).alias("record_no", "record"),
        )
        .withColumn(
            "feature_id", shiftleft("shapefile_id", _RECORD_BITS) + col("record_no")
        )
        .select("feature_id", "prj", "fields", "record.*")
        .filter(substring("row", 1, 1) != lit(b"*"))
    )


def _parse_dbf_fields(header: Column) -> Column:
    """Parse a dBASE header into a map from each field name to its ``start`` and ``width`` within a row."""

    def parse_header(header: Column) -> Column:
        def read_width(index: Column) -> Column:
            return read_little_endian_int(header, 32 * index + 48, 1)

        def parse_field(index: Column) -> Column:
            name = upper(
                substring_index(
                    decode_text(header.substr(32 * index + 33, lit(11))), "\0", 1
                )
            )
            start = aggregate(
                index_range(index),
                lit(2).cast("bigint"),
                lambda acc, i: acc + read_width(i),
            )
            return struct(
                name, struct(start.alias("start"), read_width(index).alias("width"))
            )

        return map_from_entries(
            transform(index_range(floor((length(header) - 33) / 32)), parse_field)
        )

    return let_bind(header, into=parse_header)


def _parse_dbf_attribute(row: Column, field: Column) -> Column:
    return nullif(
        btrim(decode_text(row.substr(field["start"], field["width"])), lit(" \0")),
        lit(""),
    )


def _parse_rings(shape: Column) -> Column:
    """Parse the rings of a polygon record. Other shape types yield no rings."""

    def decode_rings(shape: Column, n_rings: Column, n_points: Column) -> Column:
        def get_ring_start(ring_index: Column) -> Column:
            return when(
                ring_index < n_rings,
                read_little_endian_int(shape, 44 + 4 * ring_index, 4),
            ).otherwise(n_points)

        def read_position(point_index: Column) -> Column:
            return array(
                *(
                    read_little_endian_double(
                        shape, 44 + 4 * n_rings + 16 * point_index + offset
                    )
                    for offset in (0, 8)
                )
            )

        def read_ring(ring_index: Column) -> Column:
            return transform(
                sequence(
                    get_ring_start(ring_index), get_ring_start(ring_index + 1) - 1
                ),
                read_position,
            )

        return transform(index_range(n_rings), read_ring)

    n_rings = when(
        read_little_endian_int(shape, 0, 4).isin(*_POLYGON_TYPES),
        read_little_endian_int(shape, 36, 4),
    ).otherwise(0)
    return let_bind(
        shape, n_rings, read_little_endian_int(shape, 40, 4), into=decode_rings
    )


def _assemble_polygons(rings: Column) -> Column:
    """Group rings into polygons.

    Outer rings (shells) run clockwise. Each hole is assigned to the smallest shell that contains it, or becomes its
    own polygon if there is none.
    """

    def annotate_ring(ring: Column, ring_index: Column) -> Column:
        def add_trapezoid(area: Column, edge: Column) -> Column:
            return area + (edge["head"][0] - edge["tail"][0]) * (
                edge["head"][1] + edge["tail"][1]
            )

        area = aggregate(ring_edges(ring), lit(0.0), add_trapezoid)
        return struct(
            area.alias("area"), ring_index.alias("number"), ring.alias("ring")
        )

    def group_rings(parts: Column) -> Column:
        def find_shell_index(part: Column) -> Column:
            x, y = (
                (part["ring"][0][axis] + get(part["ring"], 1)[axis]) / 2
                for axis in (0, 1)
            )
            enclosing_shells = F.filter(
                parts,
                lambda other: (other["area"] > 0)
                & _ring_contains_point(other["ring"], x, y),
            )
            return coalesce(
                when(part["area"] <= 0, array_min(enclosing_shells)["number"]),
                part["number"],
            )

        def build_polygons(shell_indices: Column) -> Column:
            def build_polygon(shell: Column) -> Column:
                holes = F.filter(
                    parts,
                    lambda part, i: (shell_indices[i] == shell["number"])
                    & (i != shell["number"]),
                )
                return array_prepend(holes["ring"], shell["ring"])

            return transform(
                F.filter(parts, lambda _, i: shell_indices[i] == i), build_polygon
            )

        return let_bind(transform(parts, find_shell_index), into=build_polygons)

    return let_bind(transform(rings, annotate_ring), into=group_rings)


def _ring_contains_point(ring: Column, x: Column, y: Column) -> Column:
    def crosses_eastward_ray(edge: Column) -> Column:
        x1 = edge["tail"][0] - x
        y1 = edge["tail"][1] - y
        x2 = edge["head"][0] - x
        y2 = edge["head"][1] - y
        return ((y1 > 0) != (y2 > 0)) & ((x1 * y2 > x2 * y1) == (y2 > 0))

    return F.size(F.filter(ring_edges(ring), crosses_eastward_ray)) % 2 == 1
