"""Resumable end-to-end pipeline from raw exports to maps.

Stages are idempotent: each overwrites its own output and only then writes its completion marker. Markers
are tied to a fingerprint of the input files, so any change to the inputs reruns the whole pipeline.
"""

import uuid

from pyspark.sql import SparkSession

from blackspot.plans import layers, maps, reports
from blackspot.plans.result import JobResult, finish_job
from blackspot.sources import files
from blackspot.sources.tables import table_path


def csv_to_map(
    spark: SparkSession, csv_path: str, boundary_dir: str, output_dir: str
) -> JobResult:
    """Build data layers, reports and map layers from CSV exports, resuming at the first incomplete stage."""
    typed_path, clean_path, features_path = (
        f"{output_dir}/layers/{name}" for name in ("typed", "clean", "features")
    )
    report_dir = f"{output_dir}/reports"
    map_dir = f"{output_dir}/maps"
    progress_dir = f"{output_dir}/_progress"
    stages = {
        "ingest": lambda: layers.ingest(spark, csv_path, typed_path),
        "profile": lambda: layers.profile(spark, typed_path, f"{report_dir}/profile"),
        "clean": lambda: layers.clean(
            spark, typed_path, clean_path, f"{report_dir}/cleaning_summary"
        ),
        "features": lambda: layers.build_features(spark, clean_path, features_path),
        "risk_reports": lambda: reports.risk_reports(spark, features_path, report_dir),
        "county_report": lambda: reports.county_report(
            spark, features_path, boundary_dir, report_dir
        ),
        "map_layers": lambda: maps.map_layers(spark, report_dir, boundary_dir, map_dir),
    }
    input_paths = [
        csv_path,
        table_path(boundary_dir, "county_boundaries"),
        table_path(boundary_dir, "state_boundaries"),
    ]
    run_id = _get_or_create_run(
        spark, f"{progress_dir}/run", _fingerprint_files(spark, input_paths)
    )

    stage_metrics = {}
    for name, stage in stages.items():
        if (
            stage_metrics
            or files.read_text_or_empty(spark, f"{progress_dir}/{name}") != run_id
        ):
            files.write_text(spark, f"{progress_dir}/{name}", "")
            stage_metrics[name] = stage().figures
            files.write_text(spark, f"{progress_dir}/{name}", run_id)
    return finish_job(
        "csv-to-map", maps.read_map_classes(spark, map_dir), **stage_metrics
    )


def _fingerprint_files(spark: SparkSession, paths: list[str]) -> str:
    """Hash the path, size and modification time of all files under ``paths``, without reading their contents."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
    )
    return listing.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def _get_or_create_run(spark: SparkSession, path: str, fingerprint: str) -> str:
    """Return the stored run ID if it matches the input fingerprint; otherwise create and store a new one."""
    run_id = files.read_text_or_empty(spark, path)
    if not run_id.startswith(f"{fingerprint}-"):
        run_id = f"{fingerprint}-{uuid.uuid4().hex}"
        files.write_text(spark, path, run_id)
    return run_id
