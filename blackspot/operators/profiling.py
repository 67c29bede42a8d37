"""Data profiling: row counts, null rates, value distributions, outliers and drift."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    isnan,
    isnull,
    lit,
    month,
    struct,
    year,
)

from blackspot.functions.conditions import weather_group, count_matching_weather_groups
from blackspot.functions.documents import item_value, section_map
from blackspot.functions.measures import finite_or_null, rounded_ratio, sum_aggs
from blackspot.functions.reshape import unpivot_fields
from blackspot.operators.joins import null_safe_join
from blackspot.operators.running import with_running_sums
from blackspot.schema import MEASURE_COLUMNS
from blackspot.workspace import materialize

# Columns where missing values have the most impact on reports and models.
KEY_COLUMNS = (
    "severity",
    "start_time",
    "start_lat",
    "start_lng",
    "city",
    "county",
    "state",
    "temperature_f",
    "humidity_pct",
    "visibility_mi",
    "wind_speed_mph",
    "precipitation_in",
    "weather_condition",
    "junction",
    "traffic_signal",
    "crossing",
)
OUTLIER_MEASURES = ("temperature_f", "humidity_pct", "pressure_in", "wind_speed_mph")
DRIFT_FEATURES = (
    "severity",
    "hour",
    "day_of_week",
    "is_night",
    "weather_group",
    "precip_missing",
    "state",
)

# Prevents rounding errors from flagging a reading that lies exactly on an IQR fence.
_FENCE_MARGIN = 1e-6


def overview(accidents: DataFrame) -> DataFrame:
    """Return one row per ``item``.

    ``n_rows`` and ``n_cols`` are reported in ``n``; ``date_min`` and ``date_max`` in ``time_value``.
    """
    rows = _overview_rows(
        count("*"), len(accidents.columns), F.min("start_time"), F.max("start_time")
    )
    return (
        accidents.agg(array(*rows).alias("rows"))
        .select(inline("rows"))
        .select("item", "n", "time_value")
    )


def value_counts(accidents: DataFrame, column: str) -> DataFrame:
    """Return the ``count`` of each distinct value in a column, ordered by value."""
    return accidents.groupBy(column).count().orderBy(column)


def top_k_values(accidents: DataFrame, column: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent values with their ``count``, breaking ties by ascending value, nulls last."""
    return (
        accidents.groupBy(column)
        .count()
        .orderBy(desc("count"), asc_nulls_last(column))
        .limit(k)
    )


def null_rates(
    accidents: DataFrame, key_columns: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Return the null rate of each key column present in the input, rounded to 4 decimal places."""
    present_columns = [name for name in key_columns if name in accidents.columns]
    counts = accidents.agg(
        count("*").alias("_n_rows"),
        *(count_if(isnull(name)).alias(name) for name in present_columns),
    )
    rates = unpivot_fields(
        "column_name",
        present_columns,
        null_rate=lambda name: rounded_ratio(col(name), col("_n_rows"), 4),
    )
    return counts.select(rates)


def profile(
    accidents: DataFrame,
    key_columns: Sequence[str] = KEY_COLUMNS,
    n_top_states: int = 10,
) -> DataFrame:
    """Compute the ``overview``, ``severity``, ``top_states`` and ``null_rate`` sections in a single scan.

    Key columns missing from the input are skipped.
    """
    present_columns = [name for name in key_columns if name in accidents.columns]
    group_stats = materialize(
        accidents.groupBy("state", "severity").agg(
            count("*").alias("n"),
            F.min("start_time").alias("earliest"),
            F.max("start_time").alias("latest"),
            *(count(name).alias(f"filled_{name}") for name in present_columns),
        )
    )
    n_rows = coalesce(F.sum("n"), lit(0))
    totals = group_stats.agg(
        array(
            *_overview_rows(
                n_rows, len(accidents.columns), F.min("earliest"), F.max("latest")
            ),
            *(
                _profile_row(
                    "null_rate",
                    lit(name),
                    rate=rounded_ratio(n_rows - F.sum(f"filled_{name}"), n_rows, 4),
                )
                for name in present_columns
            ),
        ).alias("rows")
    )
    severity_counts = group_stats.groupBy("severity").agg(*sum_aggs("n"))
    state_counts = (
        group_stats.groupBy("state")
        .agg(*sum_aggs("n"))
        .orderBy(desc("n"), asc_nulls_last("state"))
    )
    sections = [
        totals,
        severity_counts.select(
            array(_profile_row("severity", col("severity"), n=col("n")))
        ),
        state_counts.limit(n_top_states).select(
            array(_profile_row("top_states", col("state"), n=col("n")))
        ),
    ]
    return reduce(DataFrame.union, sections).select(inline("rows"))


def _overview_rows(
    n_rows: Column, n_columns: int, min_time: Column, max_time: Column
) -> list[Column]:
    return [
        _profile_row("overview", lit("n_rows"), n=n_rows),
        _profile_row("overview", lit("n_cols"), n=lit(n_columns)),
        _profile_row("overview", lit("date_min"), time_value=min_time),
        _profile_row("overview", lit("date_max"), time_value=max_time),
    ]


def _profile_row(section: str, item: Column, **values: Column) -> Column:
    field_types = {"n": "bigint", "rate": "double", "time_value": "timestamp_ntz"}
    return struct(
        lit(section).alias("section"),
        item.cast("string").alias("item"),
        *(
            values.get(name, lit(None)).cast(data_type).alias(name)
            for name, data_type in field_types.items()
        ),
    )


def profile_document(profile_df: DataFrame) -> DataFrame:
    """Aggregate a profile into a single nested row."""
    n = col("n")
    time_string = col("time_value").cast("string")
    return profile_df.agg(
        item_value("overview", "n_rows", n),
        item_value("overview", "n_cols", n),
        item_value("overview", "date_min", time_string),
        item_value("overview", "date_max", time_string),
        section_map("severity", n, col("item").try_cast("int")).alias(
            "severity_distribution"
        ),
        section_map("top_states", n, -n).alias("top10_states"),
        section_map("null_rate", col("rate"), col("item")).alias("null_rates_key_cols"),
    )


def null_rates_by_state_year(
    accidents: DataFrame, key_columns: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Return the null count, NaN count and null rate of each key column per state and year."""
    double_columns = [name for name in key_columns if name in MEASURE_COLUMNS]
    group_stats = accidents.groupBy("state", year("start_time").alias("year")).agg(
        count("*").alias("n_rows"),
        *(count_if(isnull(name)).alias(f"null_{name}") for name in key_columns),
        *(count_if(isnan(name)).alias(f"nan_{name}") for name in double_columns),
    )
    missing_counts = unpivot_fields(
        "column_name",
        key_columns,
        n_null=lambda name: col(f"null_{name}"),
        n_nan=lambda name: (
            col(f"nan_{name}") if name in double_columns else lit(0).cast("bigint")
        ),
    )
    null_rate = rounded_ratio(col("n_null"), col("n_rows"), 4).alias("null_rate")
    return group_stats.select("*", missing_counts).select(
        "state", "year", "column_name", "n_rows", "n_null", "n_nan", null_rate
    )


def weather_group_audit(accidents: DataFrame) -> DataFrame:
    """Map each distinct weather condition to its group. Rules are evaluated once per condition, after aggregation."""
    condition = col("weather_condition")
    return accidents.groupBy(condition).agg(
        weather_group(condition).alias("weather_group"),
        count_matching_weather_groups(condition).alias("n_groups_matched"),
        count("*").alias("n_rows"),
    )


def weather_outliers(
    cleaned: DataFrame,
    measures: Sequence[str] = OUTLIER_MEASURES,
    iqr_multiplier: float = 3.0,
) -> DataFrame:
    """Return readings more than ``iqr_multiplier`` IQRs outside the exact quartiles for their state and month."""
    accidents = cleaned.select(
        "id", "state", month("start_time").alias("month"), *measures
    )
    group_keys = ("measure", "state", "month")

    def unpivot_readings(df: DataFrame) -> DataFrame:
        per_measure = unpivot_fields(
            "measure", measures, reading=lambda name: finite_or_null(col(name))
        )
        return df.select("id", "state", "month", per_measure).filter(
            "reading IS NOT NULL"
        )

    histogram = (
        unpivot_readings(accidents.distinct())
        .groupBy(*group_keys, "reading")
        .agg(count("*").alias("n"))
    )
    quartiles = materialize(
        with_running_sums(histogram, group_keys, col("reading"), ["n"])
        .groupBy(*group_keys)
        .agg(
            expr("min(reading) FILTER (WHERE 4 * n_so_far >= n_total) AS q1"),
            expr("min(reading) FILTER (WHERE 4 * n_so_far >= 3 * n_total) AS q3"),
        )
        .filter("q1 < q3")
    )
    reading = col("reading")
    q1 = col("q1")
    q3 = col("q3")
    return (
        null_safe_join(unpivot_readings(accidents), quartiles, group_keys)
        .filter(
            greatest(q1 - reading, reading - q3)
            > iqr_multiplier * (q3 - q1) + _FENCE_MARGIN
        )
        .select("id", "measure", "reading", "q1", "q3")
        .distinct()
    )


def compute_feature_drift(
    features: DataFrame, columns: Sequence[str] = DRIFT_FEATURES
) -> DataFrame:
    """Compute the total variation distance between each column's distributions in consecutive calendar years."""
    values = features.select(
        "year",
        unpivot_fields("feature", columns, value=lambda name: col(name).cast("string")),
    )
    counts = values.groupBy("feature", "year", "value").agg(count("*").alias("n"))
    # Emit each count twice: for its own year, and as the baseline for the next year.
    paired_counts = (
        counts.selectExpr(
            "feature",
            "value",
            "stack(2, year, n, 0L, year + 1, 0L, n) AS (year, n, n_before)",
        )
        .groupBy("feature", "year", "value")
        .agg(*sum_aggs("n", "n_before"))
    )
    year_window = Window.partitionBy("feature", "year")
    return (
        paired_counts.withColumns(
            {
                "n_rows": F.sum("n").over(year_window),
                "n_rows_before": F.sum("n_before").over(year_window),
            }
        )
        .filter("n_rows > 0 AND n_rows_before > 0")
        .groupBy("feature", "year", "n_rows", "n_rows_before")
        .agg(
            expr(
                "least(sum(abs(n / n_rows - n_before / n_rows_before)) / 2, 1D) AS drift"
            )
        )
    )
