"""Queries for the individual profile, report and map tables, for use without running a full job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode

from blackspot.functions import measures
from blackspot.operators import choropleth, cleaning, profiling, regions
from blackspot.operators.risk import aggregate_risk
from blackspot.plans.layers import audit_cleaning
from blackspot.queries import sql_parts as sql
from blackspot.queries.counties import (
    JOIN_COVERAGE_SQL,
    STATE_REPORT_JOB_SQL,
    join_coverage,
    one_state_tallies,
)
from blackspot.queries.inputs import read_accidents, load_features, read_valid_accidents
from blackspot.queries.layers import CLEANING_SUMMARY_SQL
from blackspot.queries.maps import (
    COUNTY_FIGURES_SQL,
    MAP_LAYERS_JOB_SQL,
    county_figures,
)
from blackspot.queries.quality import PROFILE_JOB_SQL
from blackspot.sources.reports import read_csv_report, write_csv_report
from blackspot.sources.tables import read_counties, read_states, table_path
from blackspot.workspace import materialize, new_output_path


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts and the earliest and latest start times."""
    return profiling.overview(read_accidents(spark, data_dir))


DATASET_OVERVIEW_SQL = (
    f"SELECT item, n, time_value FROM ({PROFILE_JOB_SQL}) WHERE section = 'overview'"
)


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents by severity."""
    return profiling.value_counts(read_accidents(spark, data_dir), "severity")


SEVERITY_DISTRIBUTION_SQL = (
    "SELECT severity, count(*) AS count FROM accidents GROUP BY severity"
)


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten state labels by accident count."""
    return profiling.top_k_values(read_accidents(spark, data_dir), "state")


TOP_STATES_SQL = """
    SELECT state, count(*) AS count FROM accidents GROUP BY state ORDER BY count DESC, state NULLS LAST LIMIT 10
"""


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of each key column."""
    return profiling.null_rates(read_accidents(spark, data_dir))


NULL_RATES_SQL = f"SELECT item AS column_name, rate AS null_rate FROM ({PROFILE_JOB_SQL}) WHERE section = 'null_rate'"


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning rule."""
    summary_df = cleaning.cleaning_summary(read_accidents(spark, data_dir))
    return summary_df.filter("section = 'row_counts'").selectExpr(
        "item AS stage", "n_rows"
    )


CLEANING_FUNNEL_SQL = f"SELECT item AS stage, n_rows FROM ({CLEANING_SUMMARY_SQL}) WHERE section = 'row_counts'"


def risk_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accident count, high-risk rate and mean duration by hour of day."""
    return aggregate_risk(load_features(spark, data_dir), "hour").orderBy("hour")


RISK_BY_HOUR_SQL = f"SELECT hour, {sql.RISK_METRICS} FROM {sql.FEATURES} GROUP BY hour"


def risk_by_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accident count, high-risk rate and mean duration by day of week."""
    return aggregate_risk(load_features(spark, data_dir), "day_of_week").orderBy(
        "day_of_week"
    )


RISK_BY_DAY_OF_WEEK_SQL = (
    f"SELECT day_of_week, {sql.RISK_METRICS} FROM {sql.FEATURES} GROUP BY day_of_week"
)


def risk_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accident count, high-risk rate and mean duration by month, across all years."""
    return aggregate_risk(load_features(spark, data_dir), "month").orderBy("month")


RISK_BY_MONTH_SQL = (
    f"SELECT month, {sql.RISK_METRICS} FROM {sql.FEATURES} GROUP BY month"
)


def risk_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accident count, high-risk rate and mean duration by year."""
    return aggregate_risk(load_features(spark, data_dir), "year").orderBy("year")


RISK_BY_YEAR_SQL = f"SELECT year, {sql.RISK_METRICS} FROM {sql.FEATURES} GROUP BY year"


def risk_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accident count, high-risk rate and mean duration by weather group, most frequent first."""
    return aggregate_risk(load_features(spark, data_dir), "weather_group").orderBy(
        desc("n_accidents"), "weather_group"
    )


RISK_BY_WEATHER_SQL = f"SELECT weather_group, {sql.RISK_METRICS} FROM {sql.FEATURES} GROUP BY weather_group"


def overall_high_risk_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, high-risk rate and mean duration of all clean accidents."""
    return aggregate_risk(load_features(spark, data_dir))


OVERALL_HIGH_RISK_RATE_SQL = f"SELECT {sql.RISK_METRICS} FROM {sql.FEATURES}"


def states_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk metrics by state label in report order: accident count descending, then label."""
    return aggregate_risk(load_features(spark, data_dir), "state").orderBy(
        desc("n_accidents"), "state"
    )


STATES_BY_COUNT_SQL = (
    f"SELECT state, {sql.RISK_METRICS} FROM {sql.FEATURES} GROUP BY state"
)


def labelled_county_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk metrics by state and county label, suppressing the high-risk rate for small samples."""
    report_df = aggregate_risk(load_features(spark, data_dir), "state", "county")
    return report_df.withColumn(
        "high_risk_rate",
        measures.suppress_small_sample(col("high_risk_rate"), col("n_accidents")),
    )


LABELLED_COUNTY_RISK_SQL = f"""
    SELECT * REPLACE (if(n_accidents >= 50, high_risk_rate, NULL) AS high_risk_rate)
    FROM (SELECT state, county, {sql.RISK_METRICS} FROM {sql.FEATURES} GROUP BY state, county)
"""


def provider_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rounded high-risk rate and mean severity by provider, to compare how providers rate severity."""
    by_provider = read_valid_accidents(spark, data_dir).groupBy("provider")
    totals_df = by_provider.agg(
        *measures.risk_count_aggs(), F.sum("severity").alias("severity_sum")
    )
    return totals_df.select(
        "provider", "n_accidents", measures.high_risk_rate(), measures.avg_severity()
    )


PROVIDER_SEVERITY_SQL = f"""
    SELECT provider, count(*) AS n_accidents, {sql.HIGH_RISK_RATE} AS high_risk_rate, {sql.AVG_SEVERITY} AS avg_severity
    FROM {sql.CLEAN} GROUP BY provider
"""


def published_state_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write risk metrics by state label to a sorted CSV report and read it back."""
    report_df = aggregate_risk(load_features(spark, data_dir), "state")
    path = new_output_path(spark, "risk-by-state")
    write_csv_report(report_df, path, desc("n_accidents"), "state")
    return read_csv_report(spark, path, report_df.schema.toDDL())


PUBLISHED_STATE_RISK_SQL = STATES_BY_COUNT_SQL


def published_weather_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning audit and read the clean accident counts by weather group from its JSON output."""
    path = new_output_path(spark, "cleaning-summary")
    audit_cleaning(spark, table_path(data_dir, "accidents"), path)
    summary_df = spark.read.schema(
        "weather_group_distribution map<string, bigint>"
    ).json(path)
    return summary_df.select(
        explode("weather_group_distribution").alias("weather_group", "n_rows")
    )


PUBLISHED_WEATHER_MIX_SQL = (
    f"SELECT weather_group, count(*) AS n_rows FROM {sql.CLEAN} GROUP BY weather_group"
)


def true_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join clean accidents to counties, returning each match's state label, county and county's state."""
    county_index = regions.build_county_state_index(
        read_counties(spark, data_dir), read_states(spark, data_dir)
    )
    return county_index.join(read_valid_accidents(spark, data_dir)).select(
        "id", "state", "geoid", "poly_state"
    )


TRUE_STATES_SQL = f"""
    SELECT id, state, geoid, poly_state
    FROM {sql.join_counties(sql.CLEAN)} JOIN {sql.COUNTY_LOOKUP} USING (geoid) WHERE poly_state IS NOT NULL
"""


def mismatch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents with a mismatched state label and the distinct state pairs involved."""
    return join_coverage(spark, data_dir).selectExpr(
        "n_mismatch_records AS n_records", "n_mismatch_pairs AS n_pairs"
    )


MISMATCH_TOTALS_SQL = f"SELECT n_mismatch_records AS n_records, n_mismatch_pairs AS n_pairs FROM ({JOIN_COVERAGE_SQL})"


def state_county_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accident count and high-risk rate for the counties within one state."""
    return regions.in_state_county_risk(one_state_tallies(spark, data_dir)).drop(
        "state"
    )


STATE_COUNTY_RISK_SQL = STATE_REPORT_JOB_SQL


def map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's value on each map layer, suppressing zero counts and small-sample rates."""
    return choropleth.layer_values(county_figures(spark, data_dir)).select(
        "layer", "geoid", "map_value"
    )


MAP_VALUES_SQL = f"SELECT layer, geoid, map_value FROM ({MAP_LAYERS_JOB_SQL})"


def choropleth_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's quantile class and fill colour on each map layer."""
    metrics_df = materialize(county_figures(spark, data_dir))
    return choropleth.classify(metrics_df).select(
        "layer", "geoid", "class_no", "fill_color"
    )


CHOROPLETH_CLASSES_SQL = (
    f"SELECT layer, geoid, class_no, fill_color FROM ({MAP_LAYERS_JOB_SQL})"
)


def rated_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the counties that do and do not meet the minimum sample size for a rate."""
    return choropleth.rate_coverage_summary(county_figures(spark, data_dir))


RATED_REGION_SUMMARY_SQL = f"""
    SELECT count(high_risk_rate) AS n_rated, count(*) - n_rated AS n_insufficient FROM ({COUNTY_FIGURES_SQL})
"""
