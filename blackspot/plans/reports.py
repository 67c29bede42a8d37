"""Jobs that write CSV reports. Each scans the accidents once per aggregation and reuses the result across outputs."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from blackspot.operators import regions
from blackspot.operators.boundaries import build_county_lookup
from blackspot.operators.factors import flag_contrast
from blackspot.operators.risk import REPORT_DIMENSIONS, aggregate_risk_per_dimension
from blackspot.plans import indexes
from blackspot.plans.result import JobResult, finish_job
from blackspot.sources.layers import read_layer
from blackspot.sources.reports import read_csv_report, write_csv_report
from blackspot.sources.tables import read_counties, read_states
from blackspot.workspace import materialize, run_concurrently

DEFAULT_STATE = "SC"

_COUNTY_REPORT_SCHEMA = (
    "geoid string, poly_state string, county_name string, "
    "n_accidents bigint, high_risk_rate double, avg_severity double"
)


def _accident_count_desc() -> Column:
    return desc("n_accidents")


def risk_reports(spark: SparkSession, features_path: str, report_dir: str) -> JobResult:
    """Report risk by hour, weekday, month, year, weather group and road feature."""
    features = read_layer(spark, features_path)
    risk_metrics, flag_metrics = run_concurrently(
        spark,
        lambda: materialize(aggregate_risk_per_dimension(features)),
        lambda: materialize(flag_contrast(features)),
    )

    def write_dimension_report(dimension: str) -> None:
        report = risk_metrics.filter(col("dimension") == dimension).withColumnRenamed(
            "group_value", dimension
        )
        sort_cols = (
            [_accident_count_desc(), dimension]
            if dimension == "weather_group"
            else [col(dimension).cast("int")]
        )
        write_csv_report(
            report.drop("dimension"), f"{report_dir}/risk_by_{dimension}", *sort_cols
        )

    run_concurrently(
        spark,
        *(
            partial(write_dimension_report, dimension)
            for dimension in REPORT_DIMENSIONS
        ),
        lambda: write_csv_report(
            flag_metrics, f"{report_dir}/risk_by_road_flag", desc("n_with_flag"), "flag"
        ),
    )
    overall = (
        risk_metrics.filter("dimension = 'overall'")
        .select("n_accidents", "high_risk_rate")
        .first()
    )
    return finish_job("risk-reports", risk_metrics, **overall.asDict())


def write_county_report(report: DataFrame, report_dir: str) -> None:
    write_csv_report(
        report, f"{report_dir}/county_risk", _accident_count_desc(), "geoid"
    )


def read_county_report(spark: SparkSession, report_dir: str) -> DataFrame:
    return read_csv_report(spark, f"{report_dir}/county_risk", _COUNTY_REPORT_SCHEMA)


def county_report(
    spark: SparkSession, features_path: str, boundary_dir: str, report_dir: str
) -> JobResult:
    """Report risk per county and counts of accidents whose state label does not match their coordinates."""
    counties = read_counties(spark, boundary_dir)
    states = read_states(spark, boundary_dir)
    index = indexes.get_county_state_index(spark, boundary_dir)
    aggregates = materialize(
        regions.aggregate_by_region(read_layer(spark, features_path), index, "state")
    )

    report = regions.county_risk(aggregates, build_county_lookup(counties, states))
    mismatch_sort_cols = (desc("count"), "labeled_state", "poly_state")
    coverage, *_ = run_concurrently(
        spark,
        regions.join_coverage(aggregates).first,
        lambda: write_county_report(report, report_dir),
        lambda: write_csv_report(
            regions.state_mismatch(aggregates),
            f"{report_dir}/state_mismatch",
            *mismatch_sort_cols,
        ),
    )
    return finish_job("county-report", report, **coverage.asDict())


def state_report(
    spark: SparkSession,
    typed_path: str,
    boundary_dir: str,
    report_path: str,
    state: str = DEFAULT_STATE,
) -> JobResult:
    """Report county risk for one state directly from the typed layer, reading only that state's rows."""
    accidents = read_layer(spark, typed_path).filter(col("state") == state)
    state_boundary = read_states(spark, boundary_dir).filter(col("stusps") == state)
    counties = read_counties(spark, boundary_dir)
    index = indexes.county_index(spark, boundary_dir)
    aggregates = materialize(
        regions.aggregate_by_label_and_county(
            accidents, counties, state_boundary, index
        )
    )

    report = regions.in_state_county_risk(aggregates).drop("state")
    top_counties, out_of_state, _ = run_concurrently(
        spark,
        regions.top_counties(aggregates)
        .orderBy("rank_no")
        .select("county", "n_accidents")
        .collect,
        regions.out_of_state_summary(aggregates, state_boundary).first,
        lambda: write_csv_report(report, report_path, _accident_count_desc(), "county"),
    )
    return finish_job(
        "state-report",
        report,
        busiest=dict(top_counties),
        **(out_of_state.asDict() if out_of_state else {}),
    )
