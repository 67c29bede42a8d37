"""Reports updated incrementally from batches of new and revised accidents.

A ledger table stores each accident's latest version and the entries that version contributed to the
report. Each batch retracts the entries of superseded versions and adds its own. Stale and duplicate
updates are ignored, so the result matches a full rebuild regardless of update order or batching.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from blackspot.functions.measures import (
    avg_duration_min,
    high_risk_rate,
    is_high_risk,
    sum_aggs,
)
from blackspot.functions.times import minutes_to_seconds, duration_minutes, hour_start
from blackspot.operators import regions
from blackspot.operators.boundaries import build_county_lookup
from blackspot.operators.cleaning import DEFAULT_RULES, CleaningRules
from blackspot.operators.containment import RegionIndex
from blackspot.operators.revisions import (
    get_latest_versions,
    supersedes,
    with_null_update_id,
)
from blackspot.plans.reports import write_county_report
from blackspot.plans.result import JobResult, finish_job
from blackspot.sources.keyed import KeyedTable
from blackspot.sources.layers import read_layer
from blackspot.sources.reports import write_table
from blackspot.sources.tables import read_counties, read_states
from blackspot.workspace import intermediate_path, scratch_space


class IncrementalReport(ABC):
    """A report backed by ledger and totals tables in one directory. Concurrent writers are not supported."""

    keys: dict[str, str]
    tallies: tuple[str, ...]

    def __init__(
        self, spark: SparkSession, folder: str, rules: CleaningRules = DEFAULT_RULES
    ):
        self.spark = spark
        self.folder = folder
        self.rules = rules
        column_types = self.keys | dict.fromkeys(self.tallies, "bigint")
        entry_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in column_types.items()
        )
        entries_type = f"array<struct<{entry_schema}>>"
        ledger_schema = f"id string, update_id bigint, entries {entries_type}, withdrawn {entries_type}"
        self.ledger = KeyedTable(spark, f"{folder}/ledger", ledger_schema, ["id"])
        self.totals = KeyedTable(
            spark, f"{folder}/totals", entry_schema, list(self.keys)
        )

    @abstractmethod
    def with_entries(self, accidents: DataFrame) -> DataFrame:
        """Add ``entries``, an array of structs with the keys and measures each accident contributes if it is valid."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the report as of the last completed batch."""

    @property
    def columns_read(self) -> list[str]:
        return list(
            dict.fromkeys(
                [
                    "id",
                    "update_id",
                    "state",
                    *DEFAULT_RULES.required,
                    *self.rules.required,
                ]
            )
        )

    def apply(self, updates: DataFrame) -> None:
        """Apply a batch of updates, first completing any interrupted batch."""
        with scratch_space(self.spark):
            self._settle()
            last_batch_no = self.ledger.last_batch()
            self.ledger.upsert(
                0 if last_batch_no is None else last_batch_no + 1,
                self._ledger_changes(updates),
            )
            self._settle()

    def _ledger_changes(self, updates: DataFrame) -> DataFrame:
        latest = get_latest_versions(updates.select(self.columns_read))
        latest = write_table(latest, intermediate_path(self.spark), self.spark)
        ledger_rows = self.ledger.lookup(latest.select("id"))
        existing = ledger_rows.selectExpr(
            "id", "update_id AS known_id", "entries AS withdrawn"
        )
        new_versions = latest.join(existing, "id", "left").filter(
            supersedes(col("known_id"), isnotnull("withdrawn"))
        )
        entries = when(self.rules.first_broken().isNull(), col("entries")).otherwise(
            array()
        )
        return self.with_entries(new_versions).select(
            "id", "update_id", entries.alias("entries"), "withdrawn"
        )

    def _settle(self) -> None:
        """Apply any pending ledger batch to the totals. The ledger is at most one batch ahead."""
        batch_no = self.ledger.last_batch()
        if batch_no is None or self.totals.has(batch_no):
            return
        deltas = (
            self.ledger.last_written()
            .selectExpr("stack(2, 1, entries, -1, withdrawn) AS (sign, entries)")
            .select("sign", inline("entries"))
            .groupBy(*self.keys)
            .agg(*(F.sum(col("sign") * col(name)).alias(name) for name in self.tallies))
        )
        totals = deltas.unionByName(self.totals.lookup(deltas.select(*self.keys)))
        totals = totals.groupBy(*self.keys).agg(*sum_aggs(*self.tallies))
        self.totals.upsert(
            batch_no, totals.withColumn("_removed", col("n_accidents") == 0)
        )


def _risk_entry_columns() -> list[Column]:
    return [
        lit(1).cast("bigint").alias("n_accidents"),
        is_high_risk(col("severity")).cast("bigint").alias("n_high_risk"),
    ]


class HourlyRisk(IncrementalReport):
    """Incremental report of accident count, high-risk rate and mean duration per state label and hour."""

    keys = {"state": "string", "hour_start": "timestamp_ntz"}
    tallies = ("n_accidents", "n_high_risk", "seconds_sum")

    def with_entries(self, accidents: DataFrame) -> DataFrame:
        start_time = col("start_time")
        duration_seconds = minutes_to_seconds(
            duration_minutes(start_time, col("end_time"))
        )
        entry = struct(
            "state",
            hour_start(start_time).alias("hour_start"),
            *_risk_entry_columns(),
            duration_seconds.alias("seconds_sum"),
        )
        return accidents.withColumn("entries", array(entry))

    def read(self) -> DataFrame:
        return self.totals.read().select(
            *self.keys, "n_accidents", high_risk_rate(), avg_duration_min()
        )


class CountyRisk(IncrementalReport):
    """Incremental county risk report, also published as CSV after each batch."""

    keys = {"geoid": "string"}
    tallies = regions.COUNTY_AGG_COLUMNS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        boundary_dir: str,
        rules: CleaningRules = DEFAULT_RULES,
    ):
        super().__init__(spark, folder, rules)
        self.counties = read_counties(spark, boundary_dir)
        self.states = read_states(spark, boundary_dir)
        self.index = self._load_index()

    def _load_index(self) -> RegionIndex:
        """Load or build the county index. It is stored with the report so that every run uses the same boundaries."""
        path = f"{self.folder}/county_index"
        if RegionIndex.is_saved(self.spark, path):
            return RegionIndex.load(self.spark, path)
        index = regions.county_index(self.counties)
        index.save(path)
        return index

    def with_entries(self, accidents: DataFrame) -> DataFrame:
        measure_cols = [
            *_risk_entry_columns(),
            col("severity").cast("bigint").alias("severity_sum"),
        ]
        entries = transform(
            "regions",
            lambda county: struct(county["geoid"].alias("geoid"), *measure_cols),
        )
        return self.index.locate(accidents).withColumn("entries", entries)

    def read(self) -> DataFrame:
        return regions.county_risk(
            self.totals.read(), build_county_lookup(self.counties, self.states)
        )

    def apply(self, updates: DataFrame) -> None:
        super().apply(updates)
        write_county_report(self.read(), self.folder)


def start_county_report(
    spark: SparkSession, typed_path: str, boundary_dir: str, report_dir: str
) -> JobResult:
    """Initialize an incremental county report from the typed layer. Later updates always supersede these rows."""
    report = CountyRisk(spark, report_dir, boundary_dir)
    report.apply(with_null_update_id(read_layer(spark, typed_path)))
    return finish_job(
        "start-county-report", report.read(), batch_no=report.ledger.last_batch()
    )


def refresh_county_report(
    spark: SparkSession, updates_path: str, boundary_dir: str, report_dir: str
) -> JobResult:
    """Apply a table of updates to an incremental county report and return each county's metrics before and after."""
    report = CountyRisk(spark, report_dir, boundary_dir)
    join_keys = ["geoid", "poly_state", "county_name"]
    before = report.read().selectExpr(
        *join_keys, "n_accidents AS n_before", "high_risk_rate AS rate_before"
    )
    report.apply(spark.read.parquet(updates_path))
    changes = (
        before.join(report.read(), join_keys, "full")
        .fillna(0, ["n_before", "n_accidents"])
        .select(
            *join_keys,
            "n_before",
            "n_accidents",
            "rate_before",
            "high_risk_rate",
            "avg_severity",
        )
    )
    return finish_job(
        "refresh-county-report", changes, batch_no=report.ledger.last_batch()
    )
