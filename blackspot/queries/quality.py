"""Profiling and data quality queries for the stored accidents."""

from pyspark.sql import DataFrame, SparkSession

from blackspot.operators import profiling, sketches
from blackspot.operators.weather_gaps import fill_weather_gaps
from blackspot.plans import layers
from blackspot.queries import sql_parts as sql
from blackspot.queries.inputs import read_accidents, load_features, read_valid_accidents
from blackspot.sources.tables import table_path
from blackspot.workspace import new_output_path


def profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the accidents table: size, date range, severity distribution, top states and null rates."""
    return layers.profile(
        spark, table_path(data_dir, "accidents"), new_output_path(spark, "profile")
    ).table


_KEY_VALUES = ", ".join(
    f"{{'column_name': '{c}', 'value': {c}::TEXT, 'kind': typeof({c})}}"
    for c in sql.KEY_COLUMNS.split(", ")
)
_KEY_CELLS = f"(SELECT state, year(start_time)::INT AS year, unnest([{_KEY_VALUES}], recursive := true) FROM accidents)"
_NULL_RATE = sql.round_ratio_half_up("(count(*) - count(value))", "count(*)", 4)

PROFILE_JOB_SQL = f"""
    SELECT 'overview' AS section, 'n_rows' AS item, count(*) AS n, NULL::DOUBLE AS rate, NULL::TIMESTAMP AS time_value
    FROM accidents
    UNION ALL SELECT 'overview', 'n_cols', count(*), NULL, NULL FROM (DESCRIBE accidents)
    UNION ALL SELECT 'overview', 'date_min', NULL, NULL, min(start_time) FROM accidents
    UNION ALL SELECT 'overview', 'date_max', NULL, NULL, max(start_time) FROM accidents
    UNION ALL SELECT 'severity', severity::TEXT, count(*), NULL, NULL FROM accidents GROUP BY severity
    UNION ALL (SELECT 'top_states', state, count(*), NULL, NULL FROM accidents GROUP BY state
               ORDER BY count(*) DESC, state NULLS LAST LIMIT 10)
    UNION ALL SELECT 'null_rate', column_name, NULL, {_NULL_RATE}, NULL FROM {_KEY_CELLS} GROUP BY column_name
"""


def null_rates_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of each key column by state and year."""
    return profiling.null_rates_by_state_year(read_accidents(spark, data_dir))


NULL_RATES_BY_STATE_YEAR_SQL = f"""
    SELECT state, year, column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
           count(*) FILTER (kind = 'DOUBLE' AND value LIKE '%nan') AS n_nan, {_NULL_RATE} AS null_rate
    FROM {_KEY_CELLS} GROUP BY ALL
"""


def weather_group_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather condition's assigned group and the number of group patterns it matches."""
    return profiling.weather_group_audit(read_accidents(spark, data_dir))


_GROUPS_MATCHED = " + ".join(
    f"regexp_matches(lower(weather_condition), '{p}')::INT"
    for p in sql.WEATHER_PATTERNS.values()
)
WEATHER_GROUP_AUDIT_SQL = f"""
    SELECT weather_condition, {sql.WEATHER_GROUP} AS weather_group,
           coalesce({_GROUPS_MATCHED}, 0) AS n_groups_matched, count(*) AS n_rows
    FROM accidents GROUP BY weather_condition
"""


def weather_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weather readings that are outliers for their state and month."""
    return profiling.weather_outliers(read_valid_accidents(spark, data_dir))


WEATHER_OUTLIERS_SQL = f"""
    WITH readings AS (
        SELECT id, measure, reading, (measure, state, month(start_time))::TEXT AS season
        FROM (UNPIVOT {sql.CLEAN_DEDUPLICATED} ON temperature_f, humidity_pct, pressure_in, wind_speed_mph
              INTO NAME measure VALUE reading)
        WHERE isfinite(reading)),
    quartiles AS (
        SELECT season, list(reading ORDER BY reading)[(count(*) + 3) // 4] AS q1,
               list(reading ORDER BY reading)[(3 * count(*) + 3) // 4] AS q3
        FROM readings GROUP BY season)
    SELECT id, measure, reading, q1, q3 FROM readings JOIN quartiles USING (season)
    WHERE q1 < q3 AND (q1 - reading > 3 * (q3 - q1) + 1e-6 OR reading - q3 > 3 * (q3 - q1) + 1e-6)
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year distribution drift in the label and categorical features."""
    return profiling.compute_feature_drift(load_features(spark, data_dir))


FEATURE_DRIFT_SQL = f"""
    WITH cells AS (
        FROM (SELECT year, severity::TEXT AS severity, hour::TEXT AS hour, day_of_week::TEXT AS day_of_week,
                     is_night::TEXT AS is_night, weather_group, precip_missing::TEXT AS precip_missing, state
              FROM {sql.FEATURES})
        UNPIVOT INCLUDE NULLS (
            value FOR feature IN (severity, hour, day_of_week, is_night, weather_group, precip_missing, state))),
    sizes AS (SELECT year, count(*) AS n FROM {sql.FEATURES} GROUP BY year),
    shares AS (
        SELECT feature, year, value, count(*) / n AS share
        FROM cells JOIN sizes USING (year) GROUP BY feature, year, value, n),
    changes AS (
        SELECT feature, year, value, sum(share) AS change
        FROM (FROM shares UNION ALL SELECT feature, year + 1, value, -share FROM shares) GROUP BY ALL)
    SELECT feature, now.year, now.n AS n_rows, earlier.n AS n_rows_before, sum(abs(change)) / 2 AS drift
    FROM changes JOIN sizes now USING (year) JOIN sizes earlier ON earlier.year = now.year - 1 GROUP BY ALL
"""


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each string column."""
    return sketches.estimate_column_cardinality(read_accidents(spark, data_dir))


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each clean accident's missing weather values from its station's nearest reading within three hours."""
    return fill_weather_gaps(
        read_valid_accidents(spark, data_dir), read_accidents(spark, data_dir)
    )


_WEATHER_MEASURES = (
    "temperature_f",
    "humidity_pct",
    "pressure_in",
    "visibility_mi",
    "wind_speed_mph",
    "precipitation_in",
)
_TIME_DIFF_US = "abs(epoch_us(d.weather_timestamp) - epoch_us(a.start_time))"
_FILLED_WEATHER = ", ".join(
    f"""if(isfinite({name}), {name}, (
        SELECT d.{name} FROM accidents d
        WHERE d.airport_code = a.airport_code AND isfinite(d.{name}) AND {_TIME_DIFF_US} <= 3 * 3600e6
        ORDER BY {_TIME_DIFF_US}, d.weather_timestamp, d.id LIMIT 1)) AS {name}"""
    for name in _WEATHER_MEASURES
)
WEATHER_GAP_FILL_SQL = f"""
    SELECT * EXCLUDE (n_recorded), (list_count([{", ".join(_WEATHER_MEASURES)}]) - n_recorded)::INT AS n_filled,
           (6 - n_recorded - n_filled)::INT AS n_missing
    FROM (SELECT id, len([v FOR v IN [{", ".join(_WEATHER_MEASURES)}] IF isfinite(v)]) AS n_recorded, {_FILLED_WEATHER}
          FROM (SELECT DISTINCT * FROM accidents WHERE id IN (SELECT id FROM {sql.CLEAN})) a)
"""
