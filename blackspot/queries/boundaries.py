"""Queries that ingest, validate and parse boundaries."""

from pyspark.sql import DataFrame, SparkSession

from blackspot.operators import boundaries, choropleth, regions, releases
from blackspot.operators.containment import RegionIndex
from blackspot.plans import maps
from blackspot.queries import sql_parts as sql
from blackspot.queries.inputs import read_valid_accidents
from blackspot.sources.shapefiles import shapefile_features
from blackspot.sources.tables import read_counties, read_states, read_table
from blackspot.workspace import new_output_path


def boundary_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw boundary release and return its usable features with WKT geometry."""
    release = read_table(spark, data_dir, "boundary_features")
    return maps.ingest_boundaries(release, new_output_path(spark, "boundaries")).table


_PARSED_FEATURES = """(
    WITH decoded AS (
        SELECT feature_id, layer, if(json_valid(feature_json), feature_json, NULL) AS doc FROM boundary_features),
    parsed AS (
        SELECT *, doc ->> '$.properties.STATEFP' AS statefp, doc ->> '$.properties.COUNTYFP' AS countyfp,
               doc ->> '$.properties.STUSPS' AS stusps, doc ->> '$.properties.NAME' AS name,
               doc ->> '$.geometry.type' AS kind,
               try_cast(CASE kind WHEN 'MultiPolygon' THEN (doc ->> '$.geometry.coordinates')
                                  WHEN 'Polygon' THEN '[' || (doc ->> '$.geometry.coordinates') || ']'
                        END AS DOUBLE[][][][]) AS nested
        FROM decoded)
    SELECT *,
           CASE WHEN doc IS NULL THEN 'bad_json'
                WHEN statefp IS NULL OR CASE layer WHEN 'state' THEN stusps WHEN 'county' THEN countyfp END IS NULL
                    THEN 'missing_code'
                WHEN coalesce(list_min([len(polygon) FOR polygon IN nested]), 0) = 0 THEN 'not_polygon'
                WHEN list_bool_or([len(ring) < 4 OR ring[1][1:2] <> ring[-1][1:2] FOR ring IN flatten(nested)])
                    THEN 'bad_ring'
           END AS defect
    FROM parsed)"""

_FORMATTED_NUMBER = "rtrim(rtrim(round(number, 6)::DECIMAL(18, 6)::TEXT, '0'), '.')"
BOUNDARY_INGEST_JOB_SQL = f"""
    SELECT feature_id, layer, statefp, countyfp, stusps, name,
           upper(kind) || ' ' || if(kind = 'Polygon', polygons, '(' || polygons || ')') AS wkt
    FROM (SELECT *, array_to_string(['(' || array_to_string(['(' || array_to_string([
                        array_to_string([{_FORMATTED_NUMBER} FOR number IN pair[1:2]], ' ')
                    FOR pair IN ring], ', ') || ')' FOR ring IN polygon], ', ') || ')' FOR polygon IN nested], ', ')
                        AS polygons
          FROM {_PARSED_FEATURES} WHERE defect IS NULL)
"""


def boundary_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first validation error for each raw feature, or ``ok``."""
    return releases.validate_features(
        releases.parse_features(read_table(spark, data_dir, "boundary_features"))
    )


BOUNDARY_VALIDITY_SQL = f"""
    WITH feature AS MATERIALIZED (
        SELECT *, (layer, statefp, if(layer = 'county', countyfp, ''))::TEXT AS code FROM {_PARSED_FEATURES}),
    edge AS MATERIALIZED (
        SELECT feature_id, round(COLUMNS('^[xy][12]$') * 1e6)::BIGINT
        FROM {sql.edges(f"({BOUNDARY_INGEST_JOB_SQL})", "feature_id")}),
    crossing AS (
        SELECT feature_id FROM edge a JOIN edge b USING (feature_id)
        WHERE sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
            * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) < 0
          AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
            * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) < 0)
    SELECT feature_id, layer,
           CASE WHEN defect IS NOT NULL THEN defect
                WHEN feature_id IN (FROM crossing) THEN 'self_crossing'
                WHEN feature_id > min(feature_id) FILTER (defect IS NULL) OVER (PARTITION BY code) THEN 'repeated_code'
                ELSE 'ok' END AS status
    FROM feature
"""


def boundary_release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accidents whose county would change under the raw release's boundaries."""
    release = releases.parse_features(
        read_table(spark, data_dir, "boundary_features").filter("layer = 'county'")
    )
    # Keep duplicate features as separate shapes: if merged, their edges would cancel out in the point-in-polygon test.
    shapes = boundaries.county_shapes(
        releases.get_usable_boundaries(release), "feature_id"
    )
    proposed_index = RegionIndex.build(shapes, "geoid", "feature_id")
    current_index = regions.county_index(read_counties(spark, data_dir))
    return regions.release_impact(
        read_valid_accidents(spark, data_dir), current_index, proposed_index
    )


BOUNDARY_RELEASE_IMPACT_SQL = f"""
    WITH proposal AS MATERIALIZED (
        SELECT statefp || countyfp AS geoid, * FROM ({BOUNDARY_INGEST_JOB_SQL}) WHERE layer = 'county'),
    current AS (SELECT start_lng, start_lat, min(geoid) AS old_geoid FROM {sql.point_in_polygon(sql.CLEAN)} GROUP BY ALL),
    proposed AS (
        SELECT start_lng, start_lat, min(geoid) AS new_geoid
        FROM {sql.point_in_polygon(sql.CLEAN, "proposal", "feature_id")} JOIN proposal USING (feature_id) GROUP BY ALL)
    SELECT old_geoid, new_geoid, count(*) AS n_accidents, {sql.N_HIGH_RISK} AS n_high_risk
    FROM {sql.CLEAN} LEFT JOIN current USING (start_lng, start_lat) LEFT JOIN proposed USING (start_lng, start_lat)
    WHERE old_geoid IS DISTINCT FROM new_geoid GROUP BY ALL
"""


def polygon_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates, bounding box and polygon, hole and vertex counts of each state and county."""
    return boundaries.polygon_table(
        read_counties(spark, data_dir), read_states(spark, data_dir)
    )


POLYGON_TABLE_SQL = f"""
    SELECT layer, geoid, coordinates, len(coordinates)::INT AS n_polygons,
           (len(flatten(coordinates)) - len(coordinates))::INT AS n_holes, len(points)::INT AS n_positions,
           list_min([p[1] FOR p IN points]) AS min_lng, list_min([p[2] FOR p IN points]) AS min_lat,
           list_max([p[1] FOR p IN points]) AS max_lng, list_max([p[2] FOR p IN points]) AS max_lat
    FROM (SELECT *, {sql.WKT_COORDINATES} AS coordinates, flatten(flatten(coordinates)) AS points
          FROM (SELECT 'state' AS layer, statefp AS geoid, wkt FROM state_boundaries
                UNION ALL SELECT 'county', geoid, wkt FROM {sql.COUNTIES}))
"""


def simplify_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify county geometries for display."""
    return choropleth.simplify_boundaries(
        boundaries.county_shapes(read_counties(spark, data_dir))
    )


def county_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of adjacent counties with the length of their shared border."""
    return boundaries.county_adjacency(read_counties(spark, data_dir))


COUNTY_ADJACENCY_SQL = f"FROM {sql.ADJACENCY}"


def shapefile_reprojection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable boundary shapefile records, reprojected from each file's datum to WGS 84."""
    release = shapefile_features(read_table(spark, data_dir, "boundary_shapefiles"))
    return maps.ingest_boundaries(release, new_output_path(spark, "boundaries")).table
