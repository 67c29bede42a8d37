"""Resolve accident versions and sessionize events into bursts.

Both merges are order-independent, so feeds can arrive out of order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    struct,
)

from blackspot.functions.times import MICROS_PER_MINUTE, to_epoch_micros

BURST_KEYS = ("state", "county")
BURST_GAP_MINUTES = 30


def with_null_update_id(accidents: DataFrame) -> DataFrame:
    """Add a null ``update_id`` to stored accidents so that any update supersedes them."""
    return accidents.withColumn("update_id", lit(None).cast("bigint"))


def latest_struct(*columns: str) -> Column:
    """Return an aggregate that selects ``columns`` as a struct from the row with the highest ``update_id``."""
    # Inside a struct, a null update_id sorts first instead of being ignored.
    return max_by(struct(*columns), struct("update_id"))


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest version per id. Partial aggregation keeps the shuffle small for frequently updated ids."""
    value_columns = [name for name in updates.columns if name != "id"]
    return (
        updates.groupBy("id")
        .agg(latest_struct(*value_columns).alias("version"))
        .select("id", "version.*")
    )


def supersedes(stored_update_id: Column, is_stored: Column) -> Column:
    """Check whether a row has no stored version or is newer than the stored one."""
    is_newer = coalesce(col("update_id") > stored_update_id, isnotnull("update_id"))
    return ~is_stored | is_newer


def aggregate_events_to_bursts(
    events: DataFrame, gap_minutes: int = BURST_GAP_MINUTES
) -> DataFrame:
    """Pre-aggregate each county's events into ``gap_minutes`` buckets. Events in one bucket always share a burst."""
    time_bucket = call_function(
        "div", to_epoch_micros(col("start_time")), lit(gap_minutes * MICROS_PER_MINUTE)
    )
    return (
        events.groupBy(*BURST_KEYS, time_bucket.alias("slot"))
        .agg(
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
            count("*").alias("n_events"),
        )
        .drop("slot")
    )


def merge_bursts(bursts: DataFrame, gap_minutes: int = BURST_GAP_MINUTES) -> DataFrame:
    """Merge bursts within a county that overlap or are at most ``gap_minutes`` apart.

    The time range bounds the number of buckets and bursts per county, so window partitions stay small
    regardless of event volume.
    """
    county_window = Window.partitionBy(*BURST_KEYS).orderBy("first_start", "last_start")
    prev_max_start = F.max("last_start").over(
        county_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = (
        to_epoch_micros(col("first_start")) - to_epoch_micros(prev_max_start)
        > gap_minutes * MICROS_PER_MINUTE
    )
    return (
        bursts.withColumn("after_gap", is_new_burst)
        .withColumn("burst_no", count_if("after_gap").over(county_window))
        .groupBy(*BURST_KEYS, "burst_no")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("n_events").alias("n_events"),
        )
        .drop("burst_no")
    )
