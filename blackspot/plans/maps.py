"""Jobs that load boundaries and publish county maps as newline-delimited GeoJSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from blackspot.functions.simplify import DISPLAY_TOLERANCE
from blackspot.operators import choropleth
from blackspot.operators.boundaries import build_county_lookup, county_shapes
from blackspot.operators.releases import (
    flag_duplicate_codes,
    parse_features,
    get_usable_boundaries,
)
from blackspot.plans.indexes import save_indexes
from blackspot.plans.reports import read_county_report
from blackspot.plans.result import JobResult, finish_job
from blackspot.sources.geojson import read_geojson
from blackspot.sources.reports import write_csv_report, write_lines, write_table
from blackspot.sources.shapefiles import read_shapefiles, shapefile_features
from blackspot.sources.tables import read_counties, read_states, table_path
from blackspot.workspace import materialize, run_concurrently

_CODE_COLUMNS = {"state": "stusps", "county": "countyfp"}


def load_boundaries(
    spark: SparkSession, release_path: str, boundary_dir: str, kind: str = "geojson"
) -> JobResult:
    """Load a boundary release of the kind geojson, geojson-lines, shapefile or table, and index its counties.

    One feature is kept per code.
    """
    readers = {
        "shapefile": lambda: shapefile_features(read_shapefiles(spark, release_path)),
        "geojson": lambda: read_geojson(spark, release_path, one_per_line=False),
        "geojson-lines": lambda: read_geojson(spark, release_path),
        "table": lambda: spark.read.parquet(release_path),
    }
    if kind not in readers:
        raise ValueError(f"kind must be one of {', '.join(readers)}")
    result = ingest_boundaries(readers[kind](), boundary_dir, one_per_code=True)
    save_indexes(spark, boundary_dir)
    return result


def ingest_boundaries(
    features: DataFrame, boundary_dir: str, one_per_code: bool = False
) -> JobResult:
    """Parse a raw boundary release and write the state and county tables.

    Spatial jobs require one geometry per code. ``one_per_code`` enforces this by keeping only the
    first usable feature for each code; otherwise duplicates in the release are preserved.
    """
    parsed = (
        flag_duplicate_codes(parse_features(features))
        if one_per_code
        else parse_features(features)
    )
    boundaries = materialize(get_usable_boundaries(parsed))
    for layer, code_col in _CODE_COLUMNS.items():
        table = boundaries.filter(col("layer") == layer).select(
            "statefp", code_col, "name", "wkt"
        )
        write_table(table, table_path(boundary_dir, f"{layer}_boundaries"))

    layer = when(col("layer").isin(*_CODE_COLUMNS), col("layer")).otherwise("other")
    counts = parsed.groupBy(layer).agg(
        expr("map('written', count_if(defect IS NULL), 'left_out', count(defect))")
    )
    return finish_job("ingest-boundaries", boundaries, **dict(counts.collect()))


def map_layers(
    spark: SparkSession,
    report_dir: str,
    boundary_dir: str,
    map_dir: str,
    tolerance: float = DISPLAY_TOLERANCE,
) -> JobResult:
    """Publish the count and rate layers with simplified geometries, along with their class table and legend."""
    counties = read_counties(spark, boundary_dir)
    county_lookup = build_county_lookup(counties, read_states(spark, boundary_dir))
    metrics = materialize(
        choropleth.county_metrics(county_lookup, read_county_report(spark, report_dir))
    )

    def publish_layers() -> None:
        classes = write_table(choropleth.classify(metrics), f"{map_dir}/classes")
        features = choropleth.with_geojson(classes, county_shapes(counties), tolerance)
        write_lines(features, "feature_json", f"{map_dir}/features", "layer")

    rate_coverage, *_ = run_concurrently(
        spark,
        choropleth.rate_coverage_summary(metrics).first,
        publish_layers,
        lambda: write_csv_report(
            choropleth.quantile_breaks(metrics),
            f"{map_dir}/legend",
            "layer",
            "break_no",
        ),
    )
    return finish_job(
        "map-layers", read_map_classes(spark, map_dir), **rate_coverage.asDict()
    )


def read_map_classes(spark: SparkSession, map_dir: str) -> DataFrame:
    """Read each county's value, class and fill colour for each published layer."""
    county_cols = ("geoid", "county_name", "poly_state", "n_accidents", "avg_severity")
    return spark.read.parquet(f"{map_dir}/classes").select(
        "layer", *county_cols, "map_value", "class_no", "fill_color"
    )


def export_geojson(
    spark: SparkSession, report_dir: str, boundary_dir: str, export_path: str
) -> JobResult:
    """Export every county with its full-resolution geometry and metrics."""
    counties = read_counties(spark, boundary_dir)
    county_lookup = build_county_lookup(counties, read_states(spark, boundary_dir))
    metrics = choropleth.county_metrics(
        county_lookup, read_county_report(spark, report_dir)
    )
    features = materialize(choropleth.with_geojson(metrics, county_shapes(counties)))
    write_lines(features, "feature_json", export_path)
    return finish_job("export-geojson", features)
