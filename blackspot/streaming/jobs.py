"""Streaming jobs. Each stores its checkpoint and output in one directory and resumes with exactly-once semantics.

No job uses a watermark: the feed revises accidents that are years old and redelivers records days later,
and all of that late data must be processed. State therefore grows with the feed and is stored on disk. Every
micro-batch is written either by the file sink or by an idempotent ``foreachBatch`` function.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from blackspot.functions.measures import sum_aggs
from blackspot.models.classifiers import RiskModel
from blackspot.operators.cleaning import DEFAULT_RULES, CleaningRules, clean
from blackspot.operators.features import FEATURE_SOURCE_COLUMNS, derive_features
from blackspot.operators.records import cast_records
from blackspot.operators.revisions import (
    BURST_KEYS,
    aggregate_events_to_bursts,
    merge_bursts,
    latest_struct,
)
from blackspot.plans.running_reports import IncrementalReport
from blackspot.sources.keyed import KeyedTable
from blackspot.sources.layers import (
    to_storage_layout,
    cluster_by_state,
    write_schema,
    read_layer,
    overwrite_partitions,
)
from blackspot.sources.reports import write_table
from blackspot.streaming.feed import deduplicate_stream
from blackspot.workspace import intermediate_path, scratch_space

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_stream_start_lock = threading.Lock()


class StreamJob(ABC):
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output that the job has written so far."""

    def figures(self) -> dict[str, Any]:
        """Return metrics to report alongside the job's result."""
        return {}

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the job with a trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.writer(stream_df)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with _use_rocksdb_state_store(stream_df.sparkSession):
            return writer.start()

    def _staged(
        self, batch_fn: Callable[[DataFrame, int], None]
    ) -> Callable[[DataFrame, int], None]:
        """Wrap ``batch_fn`` to materialize its input first, so stateful operators run exactly once per micro-batch."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_space(self.spark):
                batch_fn(
                    write_table(batch_df, intermediate_path(self.spark), self.spark),
                    batch_id,
                )

        return process_batch


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless the session already sets a provider."""
    with _stream_start_lock:
        if spark.conf.get(STATE_STORE_SETTING, None):
            yield
            return
        spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STORE)
        try:
            yield
        finally:
            spark.conf.unset(STATE_STORE_SETTING)


class IngestStream(StreamJob):
    """Casts raw exports to typed columns and appends them to a layer."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        typed_df = cast_records(stream_df)
        write_schema(self.spark, f"{self.folder}/layer", typed_df.schema)
        output_df = cluster_by_state(to_storage_layout(typed_df))
        return (
            output_df.writeStream.format("parquet")
            .partitionBy("state")
            .option("path", f"{self.folder}/layer")
        )

    def result(self) -> DataFrame:
        return read_layer(self.spark, f"{self.folder}/layer")


class FeatureStream(StreamJob):
    """Appends a feature row for each valid update to a layer, and counts rejected updates by first failed rule."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: CleaningRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder)
        self.rules = rules
        self.audit = KeyedTable(
            spark, f"{folder}/dropped", "rule string, n_updates bigint", ["rule"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        write_schema(
            self.spark, f"{self.folder}/layer", self._features(stream_df).schema
        )
        updates_df = stream_df.select(
            *dict.fromkeys(["update_id", *FEATURE_SOURCE_COLUMNS, *self.rules.required])
        )
        return deduplicate_stream(updates_df, "update_id").writeStream.foreachBatch(
            self._staged(self._append)
        )

    def result(self) -> DataFrame:
        return read_layer(self.spark, f"{self.folder}/layer")

    def figures(self) -> dict[str, Any]:
        return {
            "dropped": dict.fromkeys(self.rules.checks(), 0)
            | dict(self.audit.read().collect())
        }

    def _features(self, updates_df: DataFrame) -> DataFrame:
        return derive_features(clean(updates_df, self.rules), keep=("update_id",))

    def _append(self, updates_df: DataFrame, batch_id: int) -> None:
        features_df = self._features(updates_df).withColumn("batch_no", lit(batch_id))
        overwrite_partitions(features_df, f"{self.folder}/layer", "batch_no")
        violations_df = updates_df.select(
            self.rules.first_broken().alias("rule"), lit(1).alias("n_updates")
        ).dropna()
        self.audit.upsert(
            batch_id,
            violations_df.union(self.audit.read())
            .groupBy("rule")
            .agg(*sum_aggs("n_updates")),
        )


class LatestAccidentStream(StreamJob):
    """Maintains a table of each accident's latest version, version count and earliest received time."""

    VERSION_COLUMNS = {
        "update_id": "bigint",
        "severity": "int",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
        "start_lat": "double",
        "start_lng": "double",
        "state": "string",
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        version_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in self.VERSION_COLUMNS.items()
        )
        schema = f"id string, {version_ddl}, n_versions bigint, first_received_at timestamp_ntz"
        self.table = KeyedTable(spark, f"{folder}/accidents", schema, ["id"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        accidents_df = (
            deduplicate_stream(
                stream_df.select("id", "received_at", *self.VERSION_COLUMNS),
                "update_id",
            )
            .groupBy("id")
            .agg(
                latest_struct(*self.VERSION_COLUMNS).alias("version"),
                count("*").alias("n_versions"),
                F.min("received_at").alias("first_received_at"),
            )
            .select("id", "version.*", "n_versions", "first_received_at")
        )
        upsert_batch = self._staged(
            lambda changes_df, batch_id: self.table.upsert(batch_id, changes_df)
        )
        return accidents_df.writeStream.outputMode("update").foreachBatch(upsert_batch)

    def result(self) -> DataFrame:
        return self.table.read()


class ReportStream(StreamJob):
    """Applies each micro-batch to an incremental report."""

    def __init__(self, report: IncrementalReport):
        super().__init__(report.spark, report.folder)
        self.report = report

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        updates_df = stream_df.select(self.report.columns_read)
        return updates_df.writeStream.foreachBatch(
            lambda batch_df, _: self.report.apply(batch_df)
        )

    def result(self) -> DataFrame:
        return self.report.read()


class BurstStream(StreamJob):
    """Maintains a table of bursts per county: session windows of accidents separated by only short gaps."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "state string, county string, first_start timestamp_ntz, last_start timestamp_ntz, n_events bigint"
        self.table = KeyedTable(
            spark, f"{folder}/bursts", schema, [*BURST_KEYS, "first_start"], BURST_KEYS
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        event_keys = ("id", *BURST_KEYS, "start_time")
        events_df = deduplicate_stream(
            stream_df.select(*event_keys).dropna(), *event_keys
        )
        merge_batch = self._staged(self._merge)
        return events_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: merge_batch(
                aggregate_events_to_bursts(batch_df), batch_id
            )
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _merge(self, incoming_df: DataFrame, batch_id: int) -> None:
        existing_df = self.table.lookup(incoming_df.select(*BURST_KEYS).distinct())
        merged_df = merge_bursts(existing_df.unionByName(incoming_df))
        # A late event can shift a burst's start or merge it into an earlier burst; either way, delete its old key.
        changes_df = (
            merged_df.join(
                existing_df.selectExpr(*self.table.keys, "n_events AS n_before"),
                list(self.table.keys),
                "full",
            )
            .filter("n_events IS DISTINCT FROM n_before")
            .withColumn("_removed", isnull("n_events"))
        )
        self.table.upsert(batch_id, changes_df.drop("n_before"))


class ScoringStream(StreamJob):
    """Scores each valid update with a saved high-risk model and appends the scores to a table."""

    SCHEMA = "update_id bigint, id string, high_risk int, score double, prediction int"

    def __init__(self, spark: SparkSession, folder: str, model_path: str):
        super().__init__(spark, folder)
        self.model = RiskModel.load(spark, model_path)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        features_df = derive_features(clean(stream_df), keep=("update_id",))
        scores_df = deduplicate_stream(
            self.model.predict(features_df, "update_id", "id", "high_risk"), "update_id"
        )
        return scores_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/scores"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.folder}/scores")
