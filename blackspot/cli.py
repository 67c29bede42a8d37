"""Command-line interface: ``python -m blackspot COMMAND ...``. Arguments are derived from each job's signature."""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from blackspot.plans import (
    chain,
    layers,
    maps,
    reports,
    running_reports,
    training,
    upsert,
)
from blackspot.plans.result import JobResult, finish_job
from blackspot.sources.layers import read_layer
from blackspot.sources.reports import write_table
from blackspot.streaming import commands as streams


def run_query(
    spark: SparkSession, name: str, data_dir: str, result_path: str
) -> JobResult:
    """Write the result of a predefined query, such as patterns.county_hot_spots, as Parquet."""
    query = pkgutil.resolve_name(f"blackspot.queries.{name}")
    result_df = write_table(query(spark, data_dir), result_path)
    return finish_job(name, result_df, n_rows=result_df.count())


COMMANDS: dict[str, Callable[..., JobResult]] = {
    "csv-to-map": chain.csv_to_map,
    "ingest": layers.ingest,
    "checked-ingest": layers.checked_ingest,
    "quarantine": layers.quarantine,
    "profile": layers.profile,
    "clean": layers.clean,
    "repair-labels": layers.repair_labels,
    "features": layers.build_features,
    "sample": layers.draw_sample,
    "store": upsert.store_accidents,
    "merge": upsert.merge_updates,
    "retired-files": upsert.retired_files,
    "load-boundaries": maps.load_boundaries,
    "risk-reports": reports.risk_reports,
    "county-report": reports.county_report,
    "state-report": reports.state_report,
    "start-county-report": running_reports.start_county_report,
    "refresh-county-report": running_reports.refresh_county_report,
    "map-layers": maps.map_layers,
    "export-geojson": maps.export_geojson,
    "train": training.train,
    "train-balanced": training.train_balanced,
    "release-model": training.release_model,
    "score": training.score,
    "tune": training.tune,
    "compare-models": training.compare_models,
    "compare-factors": training.compare_factors,
    "prediction-map": training.prediction_map,
    "stream-ingest": streams.ingest,
    "stream-features": streams.features,
    "stream-latest": streams.latest_accidents,
    "stream-hourly-risk": streams.hourly_risk,
    "stream-county-risk": streams.county_risk,
    "stream-bursts": streams.bursts,
    "stream-scoring": streams.scoring,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="blackspot", description="Road-accident analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for parameter in inspect.signature(job).parameters.values():
            param_type = parameter.annotation
            default = parameter.default
            if param_type is DataFrame:
                subparser.add_argument(parameter.name, metavar=f"{parameter.name}_path")
            elif param_type in (str, int, float) and default is parameter.empty:
                subparser.add_argument(parameter.name, type=param_type)
            elif param_type in (str, int, float):
                option = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    option,
                    type=param_type,
                    default=default,
                    help=f"default: {default!r}",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in the active or a new Spark session and print its metrics as JSON."""
    job_args = vars(build_parser().parse_args(argv))
    name = job_args.pop("command")
    spark = (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(f"blackspot {name}").getOrCreate()
    )
    first_param = next(iter(inspect.signature(COMMANDS[name]).parameters))
    job_args[first_param] = (
        read_layer(spark, job_args[first_param]) if first_param in job_args else spark
    )
    print(json.dumps(COMMANDS[name](**job_args).figures, indent=2, ensure_ascii=False))
