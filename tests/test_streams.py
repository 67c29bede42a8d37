"""Test that streaming results match batch results regardless of arrival order, batch size and restarts."""

import os
import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, when

from blackspot.models.classifiers import RiskModel
from blackspot.operators.cleaning import clean
from blackspot.operators.features import derive_features
from blackspot.plans.running_reports import CountyRisk, HourlyRisk
from blackspot.plans.training import release_model
from blackspot.queries import streams
from blackspot.queries.inputs import load_features
from blackspot.sources.tables import read_table
from blackspot.streaming import commands, jobs
from blackspot.streaming.feed import stream_updates, deduplicate_within_batches
from tests.building import (
    CSV_HEADER,
    NOON,
    UNEXPECTED_LABELS,
    make_accident,
    make_edge_case_tables,
    csv_line,
    update,
    write_rows,
)
from tests.comparing import assert_matches_sql, assert_same_rows


def delete_last_commit(job_dir) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def replay_feed_with_restart(spark, tmp_path, make_job):
    """Stream randomly ordered edge-case updates in three batches, replaying the second after a simulated crash."""
    updates = make_edge_case_tables()["accident_updates"]
    random.Random(9).shuffle(updates)
    for batch_ids in ([0, 1], [2]):
        if 2 in batch_ids:
            delete_last_commit(tmp_path / "job")
        for batch_id in batch_ids:
            write_rows(
                tmp_path / "feed" / f"{batch_id}.parquet",
                updates[batch_id::3],
                "accident_updates",
            )
        job = make_job(str(tmp_path / "job"))
        job.start(
            stream_updates(spark, str(tmp_path / "feed"), files_per_batch=1),
            availableNow=True,
        ).awaitTermination()
    assert (tmp_path / "job" / "checkpoint" / "commits" / "2").exists()
    return job


def test_features(spark, awkward_dir, tmp_path):
    job = replay_feed_with_restart(
        spark, tmp_path, lambda job_dir: jobs.FeatureStream(spark, job_dir)
    )
    assert_matches_sql(job.result(), streams.STREAM_FEATURES_SQL, awkward_dir)
    dropped_counts = job.figures()["dropped"]
    assert list(dropped_counts) == [
        "required_notnull",
        "coord_bbox",
        "duration_filter",
    ] and all(dropped_counts.values())
    assert (
        sum(dropped_counts.values()) + job.result().count()
        == read_table(spark, awkward_dir, "accident_updates").distinct().count()
    )


def test_latest_accidents(spark, awkward_dir, tmp_path):
    job = replay_feed_with_restart(
        spark, tmp_path, lambda job_dir: jobs.LatestAccidentStream(spark, job_dir)
    )
    assert_matches_sql(job.result(), streams.STREAM_LATEST_ACCIDENTS_SQL, awkward_dir)
    assert (
        jobs.ROCKSDB_STORE
        in (tmp_path / "job" / "checkpoint" / "offsets" / "2").read_text()
    )
    assert spark.conf.get(jobs.STATE_STORE_SETTING, None) is None


def test_deduplicates_locally_before_shuffle(spark):
    skewed_key = when(col("id") % 3 == 0, -1).when(col("id") % 3 == 1, col("id"))
    updates_df = spark.range(0, 6_000, numPartitions=2).select(
        skewed_key.alias("update_id"), lit("A-1").alias("id")
    )
    deduplicated_df = deduplicate_within_batches(updates_df, "update_id")
    assert_same_rows(deduplicated_df.distinct(), updates_df.distinct())
    assert_same_rows(
        deduplicated_df.groupBy("update_id").count().filter("count > 1"),
        [(-1, 2), (None, 2)],
    )


def test_hourly_risk(spark, awkward_dir, tmp_path):
    job = replay_feed_with_restart(
        spark, tmp_path, lambda job_dir: jobs.ReportStream(HourlyRisk(spark, job_dir))
    )
    assert_matches_sql(job.result(), streams.STREAM_HOURLY_RISK_SQL, awkward_dir)


def test_county_risk(spark, awkward_dir, tmp_path):
    job = replay_feed_with_restart(
        spark,
        tmp_path,
        lambda job_dir: jobs.ReportStream(CountyRisk(spark, job_dir, awkward_dir)),
    )
    assert_matches_sql(job.result(), streams.STREAM_COUNTY_RISK_SQL, awkward_dir)


def test_bursts(spark, awkward_dir, tmp_path):
    job = replay_feed_with_restart(
        spark, tmp_path, lambda job_dir: jobs.BurstStream(spark, job_dir)
    )
    assert_matches_sql(job.result(), streams.STREAM_ACCIDENT_BURSTS_SQL, awkward_dir)


def test_late_event_merges_two_bursts(spark, tmp_path):
    def process_events(*minutes: float) -> list:
        events = [
            update(
                int(minute), int(minute), start_time=NOON + timedelta(minutes=minute)
            )
            for minute in minutes
        ]
        write_rows(
            tmp_path / "feed" / f"{minutes[0]}.parquet", events, "accident_updates"
        )
        bursts_df = commands.bursts(
            spark, str(tmp_path / "feed"), str(tmp_path / "job")
        ).table
        return [row.n_events for row in bursts_df.orderBy("first_start").collect()]

    assert process_events(0, 60, 90.001) == [1, 1, 1]
    assert process_events(30) == [3, 1]


def test_stream_scores_match_saved_model(spark, awkward_dir, tmp_path):
    release_model(
        load_features(spark, awkward_dir).filter("state = 'EB'"),
        str(tmp_path / "model"),
    )
    job = replay_feed_with_restart(
        spark,
        tmp_path,
        lambda job_dir: jobs.ScoringStream(spark, job_dir, str(tmp_path / "model")),
    )
    features = derive_features(
        clean(read_table(spark, awkward_dir, "accident_updates").distinct()),
        keep=("update_id",),
    )
    assert_same_rows(
        job.result(),
        RiskModel.load(spark, str(tmp_path / "model")).predict(
            features, "update_id", "id", "high_risk"
        ),
    )
    assert job.result().filter(col("score").between(0, 1)).count() == features.count()


def test_ingest_loads_each_file_once_regardless_of_age(spark, awkward_dir, tmp_path):
    csv_records = make_edge_case_tables()["accident_csv"]
    (tmp_path / "csv").mkdir()

    def ingest_file(name: str, mtime: float | None = None):
        path = tmp_path / "csv" / name
        path.write_text(
            "\n".join(line for file_name, _, line in csv_records if file_name == name)
        )
        if mtime:
            os.utime(path, (mtime, mtime))
        return commands.ingest(
            spark, str(tmp_path / "csv"), str(tmp_path / "job")
        ).table

    assert ingest_file("bare.csv").isEmpty()
    ingest_file("late + 50% fixed.csv")
    delete_last_commit(tmp_path / "job")
    assert_matches_sql(
        ingest_file("first.csv", mtime=NOON.timestamp()),
        streams.STREAM_INGEST_SQL,
        awkward_dir,
    )


def test_ingest_and_feature_streams_preserve_state_labels_and_limit_file_count(
    spark, tmp_path
):
    rows = [
        make_accident(n, state=label)
        for n, label in enumerate(["SC", None] * 20 + UNEXPECTED_LABELS)
    ]
    (tmp_path / "csv").mkdir()
    for n in range(7):
        (tmp_path / "csv" / f"{n}.csv").write_text(
            "\n".join([CSV_HEADER, *map(csv_line, rows[n::7])])
        )
    write_rows(
        tmp_path / "feed" / "0.parquet",
        [update(n, n) | row for n, row in enumerate(rows)],
        "accident_updates",
    )
    for command, source in ((commands.ingest, "csv"), (commands.features, "feed")):
        output_df = command(
            spark, str(tmp_path / source), str(tmp_path / f"from_{source}")
        ).table
        assert_same_rows(
            output_df.select("id", "state"), [(row["id"], row["state"]) for row in rows]
        )
        assert len(output_df.inputFiles()) == 3


def test_ingest_rejects_file_with_mismatched_schema(spark, tmp_path):
    record = {
        name: value for name, value in make_accident().items() if name != "wind_chill_f"
    }
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text(
        f"{CSV_HEADER.replace('Wind_Chill(F),', '')}\n{csv_line(record)}"
    )
    with pytest.raises(Exception, match="while reading file .*a.csv"):
        commands.ingest(spark, str(tmp_path / "csv"), str(tmp_path / "job"))
    assert jobs.IngestStream(spark, str(tmp_path / "job")).result().isEmpty()


@pytest.mark.parametrize(
    "command",
    [
        commands.features,
        commands.latest_accidents,
        commands.hourly_risk,
        commands.bursts,
    ],
)
def test_empty_feed_returns_no_rows(spark, tmp_path, command):
    (tmp_path / "feed").mkdir()
    assert (
        command(spark, str(tmp_path / "feed"), str(tmp_path / "job")).table.collect()
        == []
    )
