"""Queries that ingest, clean and maintain the accident layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from blackspot.functions.measures import is_high_risk
from blackspot.plans import layers, upsert
from blackspot.plans.reports import DEFAULT_STATE
from blackspot.plans.training import DEFAULT_YEAR
from blackspot.queries import sql_parts as sql
from blackspot.queries.inputs import (
    read_accidents,
    read_clean_accidents,
    unpack_temp_exports,
    write_temp_layer,
)
from blackspot.sources.tables import table_path
from blackspot.workspace import new_output_path


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw CSV files and return the typed layer."""
    return layers.ingest(
        spark, unpack_temp_exports(spark, data_dir), new_output_path(spark, "typed")
    ).table


INGEST_JOB_SQL = f"FROM {sql.INGESTED}"


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the CSV lines with the wrong field count or an unparseable value."""
    return layers.quarantine(
        spark,
        table_path(data_dir, "accident_csv"),
        new_output_path(spark, "quarantine"),
    ).table


_UNPARSEABLE_COLUMNS = ", ".join(
    f"if(fields[{position}] IS NOT NULL AND {sql.cast_field(name)} IS NULL, '{name}', NULL)"
    for position, name in enumerate(sql.CSV_COLUMNS, 1)
)
CSV_QUARANTINE_SQL = f"""
    SELECT file_name, line_no, if(len(fields) = 46, 'bad_value', 'field_count') AS reason, len(fields)::INT AS n_fields,
           if(len(fields) = 46, concat_ws(',', {_UNPARSEABLE_COLUMNS}), NULL) AS bad_columns, line_text
    FROM {sql.CSV_FIELDS} WHERE bad_columns IS DISTINCT FROM ''
"""


def checked_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw CSV files and return each line's status: loaded into the typed layer, or its quarantine reason."""
    return layers.checked_ingest(
        spark, unpack_temp_exports(spark, data_dir), new_output_path(spark, "checked")
    ).table


CHECKED_INGEST_JOB_SQL = f"""
    WITH faulty AS ({CSV_QUARANTINE_SQL})
    SELECT file_name, line_no, 'loaded' AS status, id, severity, start_time, state
    FROM (SELECT file_name, line_no, {sql.TYPED_COLUMNS} FROM {sql.CSV_FIELDS})
    ANTI JOIN faulty USING (file_name, line_no)
    UNION ALL BY NAME
    SELECT file_name, line_no, reason AS status, bad_columns, line_text FROM faulty
"""


def clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return the clean layer."""
    output_dir = new_output_path(spark, "clean")
    return layers.clean(
        spark,
        table_path(data_dir, "accidents"),
        f"{output_dir}/layer",
        f"{output_dir}/summary",
    ).table


CLEAN_JOB_SQL = f"FROM {sql.CLEAN}"


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning rule, and the clean rows per weather group."""
    return layers.audit_cleaning(
        spark,
        table_path(data_dir, "accidents"),
        new_output_path(spark, "cleaning-summary"),
    ).table


CLEANING_SUMMARY_SQL = f"""
    WITH counts AS (
        SELECT count(*) AS input,
               count(*) FILTER ({sql.HAS_REQUIRED}) AS after_required_notnull,
               count(*) FILTER ({sql.HAS_REQUIRED} AND {sql.IN_BBOX}) AS after_coord_bbox,
               count(*) FILTER ({sql.HAS_REQUIRED} AND {sql.IN_BBOX} AND {sql.PLAUSIBLE_DURATION})
                   AS after_duration_filter,
               after_duration_filter AS output, input - output AS dropped_total
        FROM accidents)
    SELECT 'row_counts' AS section, * FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME item VALUE n_rows)
    UNION ALL
    SELECT 'weather_group', weather_group, count(*) FROM {sql.CLEAN} GROUP BY weather_group
"""


def features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature layer from a stored clean layer."""
    clean_path = write_temp_layer(read_clean_accidents(spark, data_dir))
    return layers.build_features(
        spark, clean_path, new_output_path(spark, "features")
    ).table


FEATURES_JOB_SQL = f"FROM {sql.FEATURES}"


def state_year_extract(
    spark: SparkSession,
    data_dir: str,
    state: str = DEFAULT_STATE,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Extract the accidents for one state and year from that state's partition of a stored layer."""
    return layers.extract_state_year(
        spark, write_temp_layer(read_accidents(spark, data_dir)), state, year
    )


STATE_YEAR_EXTRACT_SQL = """
    SELECT id, severity, start_time, start_lat, start_lng, state FROM accidents
    WHERE state = 'SC' AND year(start_time) = 2022 AND start_lat IS NOT NULL AND start_lng IS NOT NULL
"""


def state_label_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each clean accident's state label from its coordinates and report the repair status."""
    typed_path = table_path(data_dir, "accidents")
    output_dir = new_output_path(spark, "repaired")
    return layers.repair_labels(
        spark, typed_path, data_dir, f"{output_dir}/layer", f"{output_dir}/audit"
    ).table


STATE_LABEL_REPAIR_SQL = f"""
    WITH place AS (
        SELECT start_lng, start_lat, min(geoid) AS geoid, arg_min(poly_state, geoid) AS poly_state
        FROM {sql.point_in_polygon(sql.CLEAN)} JOIN {sql.COUNTY_LOOKUP} d USING (geoid)
        WHERE d.poly_state IS NOT NULL GROUP BY start_lng, start_lat)
    SELECT id, a.state AS labeled_state, coalesce(poly_state, a.state) AS state, geoid,
           CASE WHEN geoid IS NULL THEN 'unlocated' WHEN a.state IS NULL THEN 'filled'
                WHEN a.state = poly_state THEN 'confirmed' ELSE 'corrected' END AS status
    FROM {sql.CLEAN} a LEFT JOIN place USING (start_lng, start_lat)
"""


def accident_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's updates into the stored accidents and return the merged layer."""
    layer_path = new_output_path(spark, "current")
    upsert.store_accidents(spark, table_path(data_dir, "accidents"), layer_path)
    return upsert.merge_updates(
        spark, table_path(data_dir, "accident_updates"), layer_path
    ).table


ACCIDENT_UPSERT_SQL = f"""
    SELECT DISTINCT *, NULL::BIGINT AS update_id FROM accidents WHERE id NOT IN (SELECT id FROM accident_updates)
    UNION ALL
    SELECT * EXCLUDE (update_id, received_at), update_id FROM {sql.LATEST_UPDATES}
"""


def sampled_state_year_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate high-risk rates per state and year from a stored 10% sample."""
    sample = layers.draw_sample(
        spark, table_path(data_dir, "accidents"), new_output_path(spark, "sample")
    ).table
    return sample.groupBy("state", "year", "n_accidents").agg(
        count("*").alias("n_sampled"),
        avg(is_high_risk(col("severity")).cast("int")).alias("est_high_risk_rate"),
    )
