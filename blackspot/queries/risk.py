"""Queries for risk metrics by time, weather, road feature and state label."""

from pyspark.sql import DataFrame, SparkSession

from blackspot.operators import factors, risk, sketches
from blackspot.operators.condition_patterns import condition_patterns
from blackspot.plans import reports
from blackspot.queries import sql_parts as sql
from blackspot.queries.inputs import (
    read_accidents,
    read_clean_accidents,
    load_features,
    write_temp_layer,
    read_valid_accidents,
)
from blackspot.workspace import new_output_path


def risk_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report risk overall and by hour, day of week, month, year and weather group from a stored feature layer."""
    features_path = write_temp_layer(load_features(spark, data_dir))
    return reports.risk_reports(
        spark, features_path, new_output_path(spark, "reports")
    ).table


RISK_REPORTS_JOB_SQL = " UNION ALL ".join(
    [
        f"SELECT 'overall' AS dimension, 'all' AS group_value, {sql.RISK_METRICS} FROM {sql.FEATURES}",
        *(
            f"SELECT '{name}', {name}::TEXT, {sql.RISK_METRICS} FROM {sql.FEATURES} GROUP BY {name}"
            for name in ("hour", "day_of_week", "month", "year", "weather_group")
        ),
    ]
)


def avg_severity_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean severity by state label, before cleaning."""
    return risk.avg_severity_by_state(read_accidents(spark, data_dir))


AVG_SEVERITY_BY_STATE_SQL = (
    "SELECT state, avg(severity) AS avg_severity FROM accidents GROUP BY state"
)


def risk_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of risk metrics over state, year and weather group, including all subtotals."""
    return risk.risk_cube(load_features(spark, data_dir))


RISK_CUBE_SQL = f"""
    SELECT grouping(state) = 0 AS by_state, grouping(year) = 0 AS by_year, grouping(weather_group) = 0 AS by_weather,
           state, year, weather_group, {sql.RISK_METRICS}
    FROM {sql.FEATURES} GROUP BY CUBE (state, year, weather_group) HAVING count(*) > 0
"""


def hour_weekday_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the severity distribution for each hour of the week."""
    return risk.hour_weekday_risk(load_features(spark, data_dir))


HOUR_WEEKDAY_RISK_SQL = f"""
    SELECT day_of_week, hour, count(id) AS n_accidents,
           count(*) FILTER (severity = 1) AS n_severity_1, count(*) FILTER (severity = 2) AS n_severity_2,
           count(*) FILTER (severity = 3) AS n_severity_3, count(*) FILTER (severity = 4) AS n_severity_4,
           {sql.HIGH_RISK_RATE} AS high_risk_rate
    FROM (SELECT (range // 24 + 1)::INT AS day_of_week, (range % 24)::INT AS hour FROM range(168))
    LEFT JOIN {sql.FEATURES} USING (day_of_week, hour) GROUP BY ALL
"""


def weather_measure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-risk rate for fixed-width bins of each weather measure."""
    return risk.weather_measure_risk(read_valid_accidents(spark, data_dir))


WEATHER_MEASURE_RISK_SQL = f"""
    SELECT measure, if(isfinite(reading), floor(reading / width) * width, NULL) AS band_start,
           count(*) AS n_accidents, {sql.HIGH_RISK_RATE} AS high_risk_rate
    FROM (SELECT id, severity,
                 unnest(['temperature_f', 'humidity_pct', 'pressure_in', 'visibility_mi', 'wind_speed_mph',
                         'precipitation_in']) AS measure,
                 unnest([temperature_f, humidity_pct, pressure_in, visibility_mi, wind_speed_mph,
                         if(precip_missing = 0, precipitation_in, NULL)]) AS reading,
                 unnest([10, 10, 0.5, 1, 5, 0.25]::DOUBLE[]) AS width
          FROM {sql.CLEAN})
    GROUP BY ALL
"""


def daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes in each state's daily accident count relative to its average over the previous 28 days."""
    return risk.daily_spikes(read_valid_accidents(spark, data_dir))


DAILY_SPIKES_SQL = f"""
    WITH days AS (
        SELECT state, start_time::DATE AS accident_date, count(*) AS n_accidents, {sql.N_HIGH_RISK} AS n_high_risk
        FROM {sql.CLEAN} GROUP BY ALL)
    SELECT d.*, coalesce(sum(e.n_accidents), 0) / 28 AS baseline,
           d.n_accidents >= 5 AND 28 * d.n_accidents >= 3 * coalesce(sum(e.n_accidents), 0) AS is_spike
    FROM days d LEFT JOIN days e
      ON e.state IS NOT DISTINCT FROM d.state AND e.accident_date BETWEEN d.accident_date - 28 AND d.accident_date - 1
    GROUP BY d.state, d.accident_date, d.n_accidents, d.n_high_risk
"""


def flag_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the high-risk rate with and without each road feature."""
    return factors.flag_contrast(load_features(spark, data_dir))


_FLAG_TABLES = f"""(
    SELECT flag, state, year,
           count(*) FILTER (is_set = 1 AND high_risk = 1) AS a, count(*) FILTER (is_set = 1 AND high_risk = 0) AS b,
           count(*) FILTER (is_set = 0 AND high_risk = 1) AS c, count(*) FILTER (is_set = 0 AND high_risk = 0) AS d,
           count(is_set) AS n
    FROM {sql.FEATURES} UNPIVOT INCLUDE NULLS (is_set FOR flag IN ({sql.FLAGS})) GROUP BY ALL)"""

FLAG_CONTRAST_SQL = f"""
    SELECT flag, sum(a + b)::BIGINT AS n_with_flag, {sql.round_ratio_half_up("sum(a)", "sum(a + b)", 4)} AS high_risk_with_flag,
           {sql.round_ratio_half_up("sum(c)", "sum(c + d)", 4)} AS high_risk_without_flag
    FROM {_FLAG_TABLES} GROUP BY flag HAVING n_with_flag > 0
"""


def adjusted_flag_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each road feature's odds ratio for high risk, adjusted for state and year."""
    return factors.adjusted_flag_odds(load_features(spark, data_dir))


ADJUSTED_FLAG_ODDS_SQL = f"""
    SELECT flag, sum(n)::BIGINT AS n_rows, sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude_odds_ratio,
           sum(a * d / nullif(n, 0)) / nullif(sum(b * c / nullif(n, 0)), 0) AS adjusted_odds_ratio
    FROM {_FLAG_TABLES} GROUP BY flag
"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among severity, duration, distance and the weather measures."""
    return factors.correlations(load_features(spark, data_dir))


FEATURE_CORRELATIONS_SQL = f"""
    WITH cells AS MATERIALIZED (
        SELECT row_no, feature, if(isfinite(value), value, NULL) AS value
        FROM (SELECT row_number() OVER () AS row_no, * REPLACE (severity::DOUBLE AS severity) FROM {sql.FEATURES})
        UNPIVOT INCLUDE NULLS (value FOR feature IN (severity, duration_min, distance_mi, temperature_f, humidity_pct,
                                                     pressure_in, visibility_mi, wind_speed_mph, precipitation_in)))
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS n_rows,
           nullif(corr(a.value, b.value), 'NaN') AS correlation
    FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.feature < b.feature GROUP BY ALL
"""


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of duration by state and severity."""
    return sketches.estimate_duration_quantiles(read_clean_accidents(spark, data_dir))


def approx_frequent_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streets that account for over 0.1% of all accidents, with approximate counts."""
    return sketches.find_frequent_streets(read_valid_accidents(spark, data_dir))


def risk_condition_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk lift for frequent itemsets (at least 50 accidents) of time, weather and road conditions."""
    return condition_patterns(load_features(spark, data_dir))


_CONDITIONS = ", ".join(
    f"if({name} = 1, '{name}', NULL)"
    for name in f"is_weekend, is_rush_hour, is_night, {sql.FLAGS}".split(", ")
)
RISK_CONDITION_PATTERNS_SQL = f"""
    WITH described AS (
        SELECT high_risk, list_sort([c FOR c IN [{_CONDITIONS}, 'weather=' || weather_group] IF c IS NOT NULL]) AS own
        FROM {sql.FEATURES}),
    met AS MATERIALIZED (
        SELECT [c FOR c, i IN own IF mask >> (i - 1) & 1 = 1] AS items, count(*) AS n, avg(high_risk) AS rate
        FROM (SELECT *, unnest(range(1::BIGINT << len(own))) AS mask FROM described) GROUP BY items HAVING n >= 50)
    SELECT array_to_string(items, ',') AS pattern, len(items)::INT AS n_conditions, n AS n_accidents,
           rate AS high_risk_rate, rate / nullif((SELECT avg(high_risk) FROM described), 0) AS lift,
           rate / nullif((SELECT max(part.rate) FROM met part
                          WHERE len(part.items) = len(met.items) - 1 AND list_has_all(met.items, part.items)), 0)
               AS added_lift
    FROM met WHERE len(items) > 0
"""
