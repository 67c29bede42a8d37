"""Queries that run each transformation from raw text to features in isolation, to trace its effect on the data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from blackspot.functions import conditions, times
from blackspot.functions.measures import is_high_risk
from blackspot.functions.parsing import parse_flag
from blackspot.operators.cleaning import DEFAULT_RULES, fill_with_indicator
from blackspot.operators.containment import DEFAULT_CELLS_PER_DEGREE
from blackspot.operators.records import cast_records
from blackspot.operators.tiles import cell_columns
from blackspot.plans.reports import DEFAULT_STATE
from blackspot.queries import sql_parts as sql
from blackspot.queries.inputs import (
    read_accidents,
    unpack_temp_exports,
    load_features,
    read_valid_accidents,
)
from blackspot.schema import MEASURE_COLUMNS, ROAD_FLAGS, TIME_COLUMNS
from blackspot.sources.exports import read_exports
from blackspot.sources.layers import read_layer, write_layer
from blackspot.sources.tables import table_path
from blackspot.workspace import new_output_path


def _select_derived_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return read_accidents(spark, data_dir).select(
        "id", *(column.alias(name) for name, column in columns.items())
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV files with every column as a string."""
    return read_exports(spark, unpack_temp_exports(spark, data_dir))


_RAW_COLUMNS = ", ".join(
    f"fields[{index}] AS {name}" for index, name in enumerate(sql.CSV_COLUMNS, 1)
)
CSV_SCAN_SQL = f"SELECT {_RAW_COLUMNS} FROM {sql.CSV_FIELDS}"


def typed_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw severity and measure columns to numeric types."""
    return cast_records(csv_scan(spark, data_dir)).select(
        "id", "severity", *MEASURE_COLUMNS
    )


TYPED_CAST_SQL = (
    f"SELECT id, severity, COLUMNS('_(lat|lng|mi|f|pct|in|mph)$') FROM {sql.INGESTED}"
)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw time columns as wall-clock timestamps."""
    return cast_records(csv_scan(spark, data_dir)).select("id", *TIME_COLUMNS)


PARSE_TIMESTAMPS_SQL = (
    f"SELECT id, start_time, end_time, weather_timestamp FROM {sql.INGESTED}"
)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored accidents with the same layer reader the jobs use."""
    return read_layer(spark, table_path(data_dir, "accidents"))


PARQUET_SCAN_SQL = "FROM accidents"


def partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accidents as a layer and count the rows in each state partition."""
    layer = write_layer(
        read_accidents(spark, data_dir), new_output_path(spark, "typed")
    )
    return layer.rows.groupBy("state").agg(count("*").alias("n_rows"))


PARTITIONED_SINK_SQL = "SELECT state, count(*) AS n_rows FROM accidents GROUP BY state"


def drop_required_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop accidents that are missing any required field."""
    return (
        read_accidents(spark, data_dir)
        .filter(DEFAULT_RULES.has_required())
        .select("id", *DEFAULT_RULES.required)
    )


DROP_REQUIRED_NULLS_SQL = f"""
    SELECT id, severity, start_time, end_time, start_lat, start_lng FROM accidents WHERE {sql.HAS_REQUIRED}
"""


def bbox_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to accidents inside the country's bounding box."""
    return (
        read_accidents(spark, data_dir)
        .filter(DEFAULT_RULES.in_box())
        .select("id", "start_lat", "start_lng")
    )


BBOX_FILTER_SQL = f"SELECT id, start_lat, start_lng FROM accidents WHERE {sql.IN_BBOX}"


def duration_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to accidents with a duration between 0 and 24 hours."""
    timestamps_df = read_accidents(spark, data_dir).select(
        "id", "start_time", "end_time"
    )
    return timestamps_df.filter(DEFAULT_RULES.has_plausible_duration())


DURATION_FILTER_SQL = (
    f"SELECT id, start_time, end_time FROM accidents WHERE {sql.PLAUSIBLE_DURATION}"
)


def state_filter(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Filter to accidents with the given state label and non-null coordinates."""
    state_df = parquet_scan(spark, data_dir).filter(col("state") == state)
    with_coords_df = state_df.filter("start_lat IS NOT NULL AND start_lng IS NOT NULL")
    return with_coords_df.select("id", "severity", "start_lat", "start_lng")


STATE_FILTER_SQL = """
    SELECT id, severity, start_lat, start_lng FROM accidents
    WHERE state = 'SC' AND start_lat IS NOT NULL AND start_lng IS NOT NULL
"""


def impute_with_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null precipitation with 0 and add a missing-value indicator."""
    precipitation_df = read_accidents(spark, data_dir).select("id", "precipitation_in")
    return fill_with_indicator(precipitation_df, "precipitation_in", "precip_missing")


IMPUTE_WITH_INDICATOR_SQL = """
    SELECT id, coalesce(precipitation_in, 0) AS precipitation_in, (a.precipitation_in IS NULL)::INT AS precip_missing
    FROM accidents a
"""


def duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration of each accident's traffic disruption in minutes."""
    return _select_derived_columns(
        spark,
        data_dir,
        duration_min=times.duration_minutes(col("start_time"), col("end_time")),
    )


DURATION_MINUTES_SQL = (
    f"SELECT id, {sql.DURATION_SECONDS} / 60 AS duration_min FROM accidents"
)


def weather_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each accident's weather condition to a weather group."""
    return _select_derived_columns(
        spark,
        data_dir,
        weather_group=conditions.weather_group(col("weather_condition")),
    )


WEATHER_GROUP_SQL = f"SELECT id, {sql.WEATHER_GROUP} AS weather_group FROM accidents"


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour, day of week, month and year from each accident's start time."""
    return _select_derived_columns(
        spark, data_dir, **times.calendar_parts(col("start_time"))
    )


CALENDAR_PARTS_SQL = f"SELECT id, {sql.CALENDAR_PARTS} FROM accidents"


def is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accidents that started on a Saturday or Sunday."""
    return _select_derived_columns(
        spark, data_dir, is_weekend=times.is_weekend(col("start_time"))
    )


IS_WEEKEND_SQL = f"SELECT id, {sql.IS_WEEKEND} FROM accidents"


def is_rush_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accidents that started during the morning or evening rush hour."""
    return _select_derived_columns(
        spark, data_dir, is_rush_hour=times.is_rush_hour(col("start_time"))
    )


IS_RUSH_HOUR_SQL = f"SELECT id, {sql.IS_RUSH_HOUR} FROM accidents"


def is_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accidents that occurred between sunset and sunrise."""
    return _select_derived_columns(
        spark, data_dir, is_night=conditions.is_night(col("sunrise_sunset"))
    )


IS_NIGHT_SQL = f"SELECT id, {sql.IS_NIGHT} FROM accidents"


def high_risk_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each accident's binary high-risk label, which is null if severity is null."""
    return _select_derived_columns(
        spark, data_dir, high_risk=is_high_risk(col("severity")).cast("int")
    )


HIGH_RISK_LABEL_SQL = "SELECT id, (severity >= 3)::INT AS high_risk FROM accidents"


def boolean_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each accident's road feature flags as 0, 1 or null."""
    return _select_derived_columns(
        spark, data_dir, **{flag: parse_flag(col(flag)) for flag in ROAD_FLAGS}
    )


BOOLEAN_FLAGS_SQL = f"SELECT id, {sql.NUMERIC_FLAGS} FROM accidents"


def point_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean accident's (longitude, latitude) point and the grid cell used as its county join key."""
    point_cols = (col("start_lng").alias("x"), col("start_lat").alias("y"))
    return read_valid_accidents(spark, data_dir).select(
        "id", *point_cols, *cell_columns(DEFAULT_CELLS_PER_DEGREE)
    )


POINT_TABLE_SQL = f"""
    SELECT id, start_lng AS x, start_lat AS y, floor(x * 8)::INT AS cell_x, floor(y * 8)::INT AS cell_y FROM {sql.CLEAN}
"""


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive features directly from the accidents table, without a shuffle or a stored layer."""
    return load_features(spark, data_dir)


FEATURE_TABLE_SQL = f"FROM {sql.FEATURES}"
