"""Impute missing weather values from the same station's nearest reading in time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    isnotnull,
    isnull,
    map_from_entries,
    posexplode,
    struct,
)

from blackspot.functions.measures import finite_or_null
from blackspot.functions.times import MICROS_PER_MINUTE, to_epoch_micros
from blackspot.operators.cleaning import deduplicate_accidents
from blackspot.operators.running import with_running_sums
from blackspot.schema import WEATHER_MEASURES
from blackspot.workspace import materialize

_SERIES_KEYS = ("airport_code", "measure")


def fill_weather_gaps(
    accidents: DataFrame,
    donors: DataFrame,
    measures: Sequence[str] = WEATHER_MEASURES,
    tolerance_minutes: int = 180,
) -> DataFrame:
    """Deduplicate accidents, impute null, NaN or infinite measures, and add ``n_filled`` and ``n_missing``.

    Each missing value is filled from the donor with a finite value at the same ``airport_code`` whose
    ``weather_timestamp`` is nearest to the accident's start time, within ``tolerance_minutes``. Ties are broken by
    earliest timestamp, then smallest id. Values with no matching donor are set to null.
    """
    measure_cols = [finite_or_null(col(name)).alias(name) for name in measures]
    targets = materialize(
        deduplicate_accidents(
            accidents,
            "airport_code",
            to_epoch_micros(col("start_time")).alias("time"),
            *measure_cols
        )
    )
    donor_readings = donors.select(
        "id",
        "airport_code",
        to_epoch_micros(col("weather_timestamp")).alias("time"),
        *measure_cols
    )

    def unpivot_measures(df: DataFrame) -> DataFrame:
        valid_rows = df.filter("airport_code IS NOT NULL AND time IS NOT NULL")
        return valid_rows.select(
            "id",
            "airport_code",
            "time",
            posexplode(array(*measures)).alias("measure", "value"),
        )

    nearest = _join_nearest_readings(
        unpivot_measures(targets).filter("value IS NULL"),
        unpivot_measures(donor_readings).filter("value IS NOT NULL"),
        tolerance_minutes * MICROS_PER_MINUTE,
    )
    values_by_measure = map_from_entries(collect_list(struct("measure", "value")))
    fill_values = nearest.groupBy("airport_code", "time").agg(
        values_by_measure.alias("found")
    )
    imputed_cols = {
        name: coalesce(name, col("found")[index]) for index, name in enumerate(measures)
    }
    null_count = sum(isnull(name).cast("int") for name in measures)
    return (
        targets.join(fill_values, ["airport_code", "time"], "left")
        .withColumns({"n_gaps": null_count, **imputed_cols})
        .select(
            "id",
            *measures,
            (col("n_gaps") - null_count).alias("n_filled"),
            null_count.alias("n_missing")
        )
    )


def _join_nearest_readings(
    gaps: DataFrame, readings: DataFrame, tolerance_micros: int
) -> DataFrame:
    """Match each gap to its nearest reading with a bidirectional as-of join.

    A running count indexes the readings in each series, giving every gap the join keys of its previous and next
    readings. High-volume stations are spread across many tasks to avoid skew.
    """
    timeline = (
        gaps.union(readings)
        .groupBy(*_SERIES_KEYS, "time")
        .agg(
            expr("min_by(value, id) FILTER (WHERE value IS NOT NULL) AS value"),
            expr("bool_or(value IS NULL) AS is_gap"),
        )
        .withColumn("readings", isnotnull("value").cast("int"))
    )
    indexed = materialize(
        with_running_sums(timeline, _SERIES_KEYS, col("time"), ["readings"])
    )
    indexed_readings = indexed.filter("readings = 1").selectExpr(
        *_SERIES_KEYS, "readings_so_far AS number", "time AS read_at", "value"
    )
    return (
        indexed.filter("is_gap")
        .selectExpr(
            *_SERIES_KEYS,
            "time",
            "explode(array(readings_so_far, readings_so_far + 1)) AS number"
        )
        .join(indexed_readings, [*_SERIES_KEYS, "number"])
        .filter(expr("abs(read_at - time)") <= tolerance_micros)
        .groupBy(*_SERIES_KEYS, "time")
        .agg(expr("min_by(value, (abs(read_at - time), read_at)) AS value"))
    )
