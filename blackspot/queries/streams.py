"""Streaming jobs that each run until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from blackspot.plans.training import release_model
from blackspot.queries import sql_parts as sql
from blackspot.queries.inputs import unpack_temp_exports, load_features
from blackspot.sources.tables import table_path
from blackspot.streaming import commands
from blackspot.workspace import new_output_path


def _get_updates_path(data_dir: str) -> str:
    return table_path(data_dir, "accident_updates")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files as they arrive and return the typed layer."""
    return commands.ingest(
        spark,
        unpack_temp_exports(spark, data_dir),
        new_output_path(spark, "stream-ingest"),
    ).table


STREAM_INGEST_SQL = f"SELECT {sql.TYPED_COLUMNS}, file_name FROM {sql.CSV_FIELDS}"


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature row for each cleaned, deduplicated update."""
    return commands.features(
        spark, _get_updates_path(data_dir), new_output_path(spark, "stream-features")
    ).table


STREAM_FEATURES_SQL = (
    f"FROM {sql.features('(SELECT DISTINCT * FROM accident_updates)', 'update_id, id')}"
)


def stream_latest_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each accident in the update feed."""
    return commands.latest_accidents(
        spark, _get_updates_path(data_dir), new_output_path(spark, "stream-latest")
    ).table


STREAM_LATEST_ACCIDENTS_SQL = f"""
    SELECT id, update_id, severity, start_time, end_time, start_lat, start_lng, state, n_versions, first_received_at
    FROM {sql.LATEST_UPDATES}
    JOIN (SELECT id, count(DISTINCT update_id) AS n_versions, min(received_at) AS first_received_at
          FROM accident_updates GROUP BY id) USING (id)
"""


def stream_hourly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate risk metrics by state and hour, using the latest version of each accident."""
    return commands.hourly_risk(
        spark, _get_updates_path(data_dir), new_output_path(spark, "stream-hourly-risk")
    ).table


STREAM_HOURLY_RISK_SQL = f"""
    SELECT state, date_trunc('hour', start_time) AS hour_start, {sql.RISK_METRICS}
    FROM {sql.clean(sql.LATEST_UPDATES)} GROUP BY ALL
"""


def stream_county_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the county risk report from the update feed, using the latest version of each accident."""
    return commands.county_risk(
        spark,
        _get_updates_path(data_dir),
        data_dir,
        new_output_path(spark, "stream-county-risk"),
    ).table


STREAM_COUNTY_RISK_SQL = f"FROM {sql.county_risk(sql.LATEST_UPDATES)}"


def stream_accident_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each county's accidents into bursts, with at most 30 minutes between consecutive accidents."""
    return commands.bursts(
        spark, _get_updates_path(data_dir), new_output_path(spark, "stream-bursts")
    ).table


STREAM_ACCIDENT_BURSTS_SQL = """
    WITH moments AS (
        SELECT state, county, start_time, count(DISTINCT id) AS n,
               start_time > lag(start_time) OVER (PARTITION BY state, county ORDER BY start_time) + INTERVAL 30 MINUTE
                   AS after_gap
        FROM accident_updates WHERE state IS NOT NULL AND county IS NOT NULL AND start_time IS NOT NULL
        GROUP BY state, county, start_time)
    SELECT state, county, min(start_time) AS first_start, max(start_time) AS last_start, sum(n)::BIGINT AS n_events
    FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY state, county ORDER BY start_time) AS burst_no
          FROM moments)
    GROUP BY state, county, burst_no
"""


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a high-risk model on the stored accidents, then score each cleaned, deduplicated update."""
    output_dir = new_output_path(spark, "stream-scoring")
    release_model(load_features(spark, data_dir), f"{output_dir}/model")
    return commands.scoring(
        spark, _get_updates_path(data_dir), f"{output_dir}/model", output_dir
    ).table
