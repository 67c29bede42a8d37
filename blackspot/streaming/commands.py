"""Entry points that run the streaming jobs on the given input and output paths.

By default each job processes all available data and stops, which suits scheduled runs. Pass a trigger interval in
``every``, such as ``"1 minute"``, to keep it running instead.
"""

from pyspark.sql import DataFrame, SparkSession

from blackspot.plans.result import JobResult, finish_job
from blackspot.plans.running_reports import CountyRisk, HourlyRisk
from blackspot.sources.exports import stream_exports
from blackspot.streaming import jobs
from blackspot.streaming.feed import stream_updates


def _run_stream_job(job: jobs.StreamJob, stream_df: DataFrame, every: str) -> JobResult:
    query = (
        job.start(stream_df, processingTime=every)
        if every
        else job.start(stream_df, availableNow=True)
    )
    query.awaitTermination()
    last_batch_id = query.lastProgress["batchId"] if query.lastProgress else None
    return finish_job(
        type(job).__name__, job.result(), last_batch=last_batch_id, **job.figures()
    )


def ingest(
    spark: SparkSession, csv_dir: str, output_dir: str, every: str = ""
) -> JobResult:
    """Load CSV exports into a typed layer as they arrive."""
    return _run_stream_job(
        jobs.IngestStream(spark, output_dir), stream_exports(spark, csv_dir), every
    )


def features(
    spark: SparkSession, feed_path: str, output_dir: str, every: str = ""
) -> JobResult:
    """Append a feature row for each distinct valid update."""
    return _run_stream_job(
        jobs.FeatureStream(spark, output_dir), stream_updates(spark, feed_path), every
    )


def latest_accidents(
    spark: SparkSession, feed_path: str, output_dir: str, every: str = ""
) -> JobResult:
    """Maintain a table with the latest version of each accident."""
    return _run_stream_job(
        jobs.LatestAccidentStream(spark, output_dir),
        stream_updates(spark, feed_path),
        every,
    )


def hourly_risk(
    spark: SparkSession, feed_path: str, output_dir: str, every: str = ""
) -> JobResult:
    """Incrementally update the hourly risk report for each state."""
    return _run_stream_job(
        jobs.ReportStream(HourlyRisk(spark, output_dir)),
        stream_updates(spark, feed_path),
        every,
    )


def county_risk(
    spark: SparkSession,
    feed_path: str,
    boundary_dir: str,
    output_dir: str,
    every: str = "",
) -> JobResult:
    """Incrementally update the county risk report."""
    return _run_stream_job(
        jobs.ReportStream(CountyRisk(spark, output_dir, boundary_dir)),
        stream_updates(spark, feed_path),
        every,
    )


def bursts(
    spark: SparkSession, feed_path: str, output_dir: str, every: str = ""
) -> JobResult:
    """Maintain a table of accident bursts per county."""
    return _run_stream_job(
        jobs.BurstStream(spark, output_dir), stream_updates(spark, feed_path), every
    )


def scoring(
    spark: SparkSession,
    feed_path: str,
    model_path: str,
    output_dir: str,
    every: str = "",
) -> JobResult:
    """Score each distinct valid update with a saved high-risk model."""
    return _run_stream_job(
        jobs.ScoringStream(spark, output_dir, model_path),
        stream_updates(spark, feed_path),
        every,
    )
