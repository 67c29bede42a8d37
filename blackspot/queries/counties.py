"""Queries that spatially join accidents to counties and states, and audit their state labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blackspot.operators import nearest, regions
from blackspot.operators.boundaries import build_county_lookup, county_shapes
from blackspot.operators.containment import RegionIndex
from blackspot.plans import reports
from blackspot.plans.reports import DEFAULT_STATE
from blackspot.plans.running_reports import refresh_county_report, start_county_report
from blackspot.queries import sql_parts as sql
from blackspot.queries.inputs import (
    read_accidents,
    load_features,
    write_temp_layer,
    read_valid_accidents,
)
from blackspot.queries.layers import ACCIDENT_UPSERT_SQL
from blackspot.sources.tables import read_counties, read_states, table_path
from blackspot.workspace import new_output_path


def point_in_polygon_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each accident to the county that strictly contains it."""
    index = RegionIndex.build(
        county_shapes(read_counties(spark, data_dir)), "geoid", "county_name"
    )
    return index.join(
        read_accidents(spark, data_dir).select("id", "start_lat", "start_lng")
    )


POINT_IN_POLYGON_JOIN_SQL = f"""
    SELECT id, start_lat, start_lng, geoid, county_name
    FROM {sql.join_counties("accidents")} JOIN {sql.COUNTY_LOOKUP} USING (geoid)
"""


def county_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, high-risk rate and mean severity per county in one pass over the accidents."""
    counties = read_counties(spark, data_dir)
    aggregates = regions.aggregate_by_region(
        read_valid_accidents(spark, data_dir), regions.county_index(counties)
    )
    return regions.county_risk(
        aggregates, build_county_lookup(counties, read_states(spark, data_dir))
    )


COUNTY_RISK_SQL = f"FROM {sql.county_risk('accidents')}"


def county_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the county report from a stored feature layer and return it."""
    features_path = write_temp_layer(load_features(spark, data_dir))
    return reports.county_report(
        spark, features_path, data_dir, new_output_path(spark, "reports")
    ).table


COUNTY_RISK_JOB_SQL = COUNTY_RISK_SQL


def county_risk_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored county report with the feed's updates and return the metrics before and after."""
    report_dir = new_output_path(spark, "county-risk")
    start_county_report(spark, table_path(data_dir, "accidents"), data_dir, report_dir)
    return refresh_county_report(
        spark, table_path(data_dir, "accident_updates"), data_dir, report_dir
    ).table


COUNTY_RISK_REFRESH_SQL = f"""
    SELECT geoid, poly_state, county_name, coalesce(b.n_accidents, 0) AS n_before,
           coalesce(a.n_accidents, 0) AS n_accidents,
           b.high_risk_rate AS rate_before, a.high_risk_rate, a.avg_severity
    FROM {sql.county_risk("(SELECT DISTINCT * FROM accidents)")} b
    FULL JOIN {sql.county_risk(f"({ACCIDENT_UPSERT_SQL})")} a USING (geoid, poly_state, county_name)
"""


def state_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accident count, high-risk rate and mean severity within every state boundary."""
    return regions.state_risk(
        read_valid_accidents(spark, data_dir), read_states(spark, data_dir)
    )


STATE_RISK_SQL = f"""
    SELECT statefp, stusps, name, count(id) AS n_accidents,
           {sql.HIGH_RISK_RATE} AS high_risk_rate, {sql.AVG_SEVERITY} AS avg_severity
    FROM {sql.CLEAN} JOIN {sql.point_in_polygon(sql.CLEAN, "state_boundaries", "statefp")} USING (start_lng, start_lat)
    RIGHT JOIN state_boundaries USING (statefp) GROUP BY ALL
"""


def _count_by_state_label(spark: SparkSession, data_dir: str) -> DataFrame:
    index = regions.build_county_state_index(
        read_counties(spark, data_dir), read_states(spark, data_dir)
    )
    return regions.aggregate_by_region(
        read_valid_accidents(spark, data_dir), index, "state"
    )


def state_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents whose state label doesn't match their coordinates, per pair of states."""
    return regions.state_mismatch(_count_by_state_label(spark, data_dir))


STATE_MISMATCH_SQL = f"""
    SELECT state AS labeled_state, poly_state, count(*) AS count
    FROM {sql.join_counties(sql.CLEAN)} JOIN {sql.COUNTY_LOOKUP} USING (geoid) WHERE state <> poly_state GROUP BY ALL
"""


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched, unmatched and mislabelled accidents in the spatial join."""
    return regions.join_coverage(_count_by_state_label(spark, data_dir))


JOIN_COVERAGE_SQL = f"""
    WITH placed AS (
        SELECT DISTINCT start_lng, start_lat, true AS found
        FROM {sql.point_in_polygon(sql.CLEAN)} JOIN {sql.COUNTY_LOOKUP} USING (geoid) WHERE poly_state IS NOT NULL),
    mismatch AS MATERIALIZED ({STATE_MISMATCH_SQL})
    SELECT count(*) AS n_total, count(found) AS n_joined, n_total - n_joined AS n_outside,
           (SELECT coalesce(sum(count), 0)::BIGINT FROM mismatch) AS n_mismatch_records,
           (SELECT count(*) FROM mismatch) AS n_mismatch_pairs
    FROM {sql.CLEAN} LEFT JOIN placed USING (start_lng, start_lat)
"""


def one_state_tallies(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Aggregate accidents labelled with ``state`` by county name, split into in-state and out-of-state counties."""
    accidents = read_accidents(spark, data_dir).filter(col("state") == state)
    return regions.aggregate_by_label_and_county(
        accidents, read_counties(spark, data_dir), read_states(spark, data_dir)
    )


_LABELLED_COUNTIES = f"""(
    SELECT state, c.statefp, c.name AS county, c.statefp = s.statefp AS is_own, count(*) AS n_accidents,
           {sql.N_HIGH_RISK} AS n_high_risk, {sql.HIGH_RISK_RATE} AS high_risk_rate
    FROM {sql.join_counties("accidents")} JOIN {sql.COUNTIES} c USING (geoid) JOIN state_boundaries s ON stusps = state
    GROUP BY 1, 2, 3, 4)"""

ONE_STATE_TALLIES_SQL = (
    f"SELECT * EXCLUDE high_risk_rate FROM {_LABELLED_COUNTIES} WHERE state = 'SC'"
)


def state_report_job(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Build the county report for one state from uncleaned accidents."""
    typed_path = table_path(data_dir, "accidents")
    return reports.state_report(
        spark, typed_path, data_dir, new_output_path(spark, "state-report"), state
    ).table


STATE_REPORT_JOB_SQL = f"""
    SELECT county, n_accidents, high_risk_rate FROM {_LABELLED_COUNTIES} WHERE state = 'SC' AND is_own
"""


def out_of_state_summary(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Count in-state counties, and out-of-state counties and records, for accidents labelled with ``state``."""
    selected_state = read_states(spark, data_dir).filter(col("stusps") == state)
    return regions.out_of_state_summary(
        one_state_tallies(spark, data_dir, state), selected_state
    )


OUT_OF_STATE_SUMMARY_SQL = f"""
    SELECT stusps AS state, count(*) FILTER (is_own) AS n_in_counties, count(*) FILTER (NOT is_own) AS n_out_counties,
           coalesce(sum(n_accidents) FILTER (NOT is_own), 0)::BIGINT AS n_out_records
    FROM state_boundaries LEFT JOIN {_LABELLED_COUNTIES} c ON stusps = c.state WHERE stusps = 'SC' GROUP BY stusps
"""


def top_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten counties in each state by accident count."""
    counties = read_counties(spark, data_dir)
    states = read_states(spark, data_dir)
    return regions.top_counties(
        regions.aggregate_by_label_and_county(
            read_accidents(spark, data_dir), counties, states
        )
    )


TOP_COUNTIES_SQL = f"""
    SELECT state, (row_number() OVER (PARTITION BY state ORDER BY n_accidents DESC, county))::INT AS rank_no,
           county, n_accidents, high_risk_rate
    FROM {_LABELLED_COUNTIES} WHERE is_own QUALIFY rank_no <= 10
"""


def mismatch_border_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each mislabelled accident to the border of its labelled state."""
    counties = read_counties(spark, data_dir)
    states = read_states(spark, data_dir)
    return nearest.mismatch_border_distance(
        read_valid_accidents(spark, data_dir), counties, states
    )


_PROJECTION_FRACTION = "((start_lng - x1) * (x2 - x1) + (start_lat - y1) * (y2 - y1)) / ((x2 - x1) ^ 2 + (y2 - y1) ^ 2)"
_CLAMPED_FRACTION = f"least(1, greatest(0, {_PROJECTION_FRACTION}))"
_EDGE_DISTANCE = f"sqrt((start_lng - x1 - {_CLAMPED_FRACTION} * (x2 - x1)) ^ 2 + (start_lat - y1 - {_CLAMPED_FRACTION} * (y2 - y1)) ^ 2)"

MISMATCH_BORDER_DISTANCE_SQL = f"""
    WITH mislabelled AS MATERIALIZED (
        FROM {sql.join_counties(sql.CLEAN_DEDUPLICATED)} JOIN {sql.COUNTY_LOOKUP} USING (geoid) WHERE state <> poly_state)
    SELECT id, state AS labeled_state, poly_state, min({_EDGE_DISTANCE}) AS distance_deg
    FROM mislabelled LEFT JOIN {sql.edges("state_boundaries", "stusps")} ON stusps = state GROUP BY ALL
"""


def unmatched_nearest_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest county for each accident that no county strictly contains."""
    return nearest.unmatched_nearest_county(
        read_valid_accidents(spark, data_dir), read_counties(spark, data_dir)
    )


UNMATCHED_NEAREST_COUNTY_SQL = f"""
    WITH lost AS MATERIALIZED (
        SELECT id, start_lng, start_lat FROM {sql.join_counties(sql.CLEAN_DEDUPLICATED, "LEFT JOIN")} WHERE geoid IS NULL),
    near AS (
        SELECT id, geoid, min({_EDGE_DISTANCE}) AS exact, if(exact < 1e-9, 0, exact) AS distance
        FROM lost JOIN {sql.edges(sql.COUNTIES, "geoid")}
          ON start_lat BETWEEN least(y1, y2) - 0.2 AND greatest(y1, y2) + 0.2
        GROUP BY id, geoid QUALIFY distance <= min(distance) OVER (PARTITION BY id) + 1e-9),
    nearest AS (
        SELECT id, min(geoid) AS geoid, min(distance) AS distance_deg FROM near GROUP BY id HAVING distance_deg <= 0.1)
    SELECT id, geoid, distance_deg FROM lost LEFT JOIN nearest USING (id)
"""
