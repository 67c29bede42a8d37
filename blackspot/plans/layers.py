"""Jobs that build the typed, clean and feature layers from raw exports, and inspect them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from blackspot.functions.measures import sum_aggs
from blackspot.operators import cleaning, profiling
from blackspot.operators.cleaning import DEFAULT_RULES, CleaningRules
from blackspot.operators.features import derive_features
from blackspot.operators.records import (
    find_malformed_lines,
    is_blank,
    parse_valid_records,
    cast_records,
)
from blackspot.operators.regions import repair_state_labels
from blackspot.operators.sampling import stratified_sample
from blackspot.plans.indexes import get_county_state_index
from blackspot.plans.result import JobResult, finish_job
from blackspot.sources.exports import check_headers, read_export_lines, read_exports
from blackspot.sources.layers import is_clustered, read_layer, write_layer
from blackspot.sources.reports import write_csv_report, write_json_document, write_table
from blackspot.workspace import materialize, run_concurrently


def ingest(spark: SparkSession, csv_path: str, typed_path: str) -> JobResult:
    """Load raw CSV exports into the typed layer."""
    layer = write_layer(cast_records(read_exports(spark, csv_path)), typed_path)
    return finish_job("ingest", layer.rows, n_rows=layer.n_rows)


def checked_ingest(spark: SparkSession, csv_path: str, output_dir: str) -> JobResult:
    """Load valid CSV lines into a typed layer, quarantine malformed ones, and report line counts per file."""
    lines = read_export_lines(spark, csv_path)
    check_headers(lines)
    layer, malformed = run_concurrently(
        spark,
        lambda: write_layer(parse_valid_records(lines), f"{output_dir}/layer"),
        lambda: write_table(find_malformed_lines(lines), f"{output_dir}/quarantine"),
    )
    line_keys = ("file_name", "line_no")
    loaded = layer.rows.selectExpr(
        *line_keys, "'loaded' AS status", "id", "severity", "start_time", "state"
    )
    quarantined = malformed.selectExpr(
        *line_keys, "reason AS status", "bad_columns", "line_text"
    )
    line_statuses = loaded.unionByName(quarantined, allowMissingColumns=True)

    blank_count = count_if(is_blank(col("line_text"))).alias("blank")
    status_counts = [
        expr("count_if(status = 'loaded') AS loaded"),
        expr("count_if(status != 'loaded') AS quarantined"),
    ]
    line_counts = materialize(
        lines.groupBy("file_name")
        .agg(blank_count)
        .join(
            line_statuses.groupBy("file_name").agg(*status_counts), "file_name", "left"
        )
        .fillna(0)
        .select("file_name", "loaded", "quarantined", "blank")
    )
    write_csv_report(line_counts, f"{output_dir}/lines_per_file", "file_name")
    return finish_job(
        "checked-ingest",
        line_statuses,
        **line_counts.agg(*sum_aggs(*line_counts.columns[1:])).first().asDict(),
    )


def quarantine(spark: SparkSession, lines_path: str, quarantine_path: str) -> JobResult:
    """Quarantine archived CSV lines that ingestion would silently corrupt, recording the reason for each."""
    lines = spark.read.parquet(lines_path)
    check_headers(lines)
    malformed = write_table(find_malformed_lines(lines), quarantine_path)
    return finish_job("quarantine", malformed, n_lines=malformed.count())


def profile(spark: SparkSession, typed_path: str, document_path: str) -> JobResult:
    """Write a JSON profile of the typed layer: size, dates, severities, top states and null rates."""
    profile_stats = materialize(profiling.profile(read_layer(spark, typed_path)))
    return finish_job(
        "profile",
        profile_stats,
        **write_json_document(profiling.profile_document(profile_stats), document_path),
    )


def audit_cleaning(
    spark: SparkSession,
    typed_path: str,
    document_path: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> JobResult:
    """Write a JSON audit with dropped row counts per cleaning rule and a weather summary of the remaining rows."""
    summary = materialize(
        cleaning.cleaning_summary(read_layer(spark, typed_path), rules)
    )
    document = write_json_document(cleaning.cleaning_document(summary), document_path)
    return finish_job("audit-cleaning", summary, **document)


def clean(
    spark: SparkSession,
    typed_path: str,
    clean_path: str,
    document_path: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> JobResult:
    """Write the clean layer and an audit of the dropped rows."""
    cleaned = cleaning.clean(read_layer(spark, typed_path), rules)
    layer, audit = run_concurrently(
        spark,
        lambda: write_layer(cleaned, clean_path, is_clustered(spark, typed_path)),
        lambda: audit_cleaning(spark, typed_path, document_path, rules),
    )
    return finish_job("clean", layer.rows, n_rows=layer.n_rows, **audit.figures)


def build_features(
    spark: SparkSession, clean_path: str, features_path: str
) -> JobResult:
    """Write the feature layer that reports and models read."""
    features = derive_features(read_layer(spark, clean_path))
    layer = write_layer(features, features_path, is_clustered(spark, clean_path))
    return finish_job(
        "features", layer.rows, n_rows=layer.n_rows, n_columns=len(layer.rows.columns)
    )


def repair_labels(
    spark: SparkSession,
    typed_path: str,
    boundary_dir: str,
    clean_path: str,
    audit_path: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> JobResult:
    """Write a clean layer with states derived from coordinates, and an audit of all unconfirmed state labels."""
    index = get_county_state_index(spark, boundary_dir)
    cleaned = cleaning.clean(read_layer(spark, typed_path), rules).drop("geoid")
    layer = write_layer(repair_state_labels(cleaned, index), clean_path)
    labels = layer.rows.select("id", "labeled_state", "state", "geoid", "status")
    audit = write_table(labels.filter("status != 'confirmed'"), audit_path)
    return finish_job(
        "repair-labels", labels, n_rows=layer.n_rows, n_unconfirmed=audit.count()
    )


def extract_state_year(
    spark: SparkSession, layer_path: str, state: str, year: int
) -> DataFrame:
    """Return accidents with coordinates for the given state and year, reading only that state's partition."""
    year_start, next_year_start = (
        lit(str(datetime(y, 1, 1))).cast("timestamp_ntz") for y in (year, year + 1)
    )
    return (
        read_layer(spark, layer_path)
        .filter(
            (col("state") == state)
            & (col("start_time") >= year_start)
            & (col("start_time") < next_year_start)
        )
        .filter("start_lat IS NOT NULL AND start_lng IS NOT NULL")
        .select("id", "severity", "start_time", "start_lat", "start_lng", "state")
    )


def draw_sample(
    spark: SparkSession, typed_path: str, sample_path: str, one_in: int = 10
) -> JobResult:
    """Write a deterministic sample of clean accidents, stratified by state and year, with sampling weights."""
    accidents = cleaning.clean(read_layer(spark, typed_path)).withColumn(
        "year", F.year("start_time")
    )
    sample = stratified_sample(accidents, ["state", "year"], one_in)
    layer = write_layer(
        sample.withColumn("weight", expr("n_accidents / n_sampled")), sample_path
    )
    return finish_job("sample", layer.rows, n_rows=layer.n_rows)
