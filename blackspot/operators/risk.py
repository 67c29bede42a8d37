"""Risk metrics by time, weather and state label. Each report scans once and pre-aggregates before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    floor,
    grouping,
    lit,
    unix_date,
    when,
)

from blackspot.functions.measures import (
    avg_duration_min,
    finite_or_null,
    high_risk_rate,
    risk_count_aggs,
    sum_aggs,
)
from blackspot.functions.reshape import unpivot_fields
from blackspot.functions.times import minutes_to_seconds

REPORT_DIMENSIONS = ("hour", "day_of_week", "month", "year", "weather_group")

# Band widths, in each measure's own unit.
WEATHER_BANDS = {
    "temperature_f": 10.0,
    "humidity_pct": 10.0,
    "pressure_in": 0.5,
    "visibility_mi": 1.0,
    "wind_speed_mph": 5.0,
    "precipitation_in": 0.25,
}

_TOTAL_COLUMNS = ("n_accidents", "n_high_risk", "seconds_sum")


def _total_aggregations() -> list[Column]:
    return [
        *risk_count_aggs(),
        F.sum(minutes_to_seconds(col("duration_min"))).alias("seconds_sum"),
    ]


def _metric_columns() -> list[Column]:
    return [col("n_accidents"), high_risk_rate(), avg_duration_min()]


def aggregate_risk(features: DataFrame, *dimensions: str) -> DataFrame:
    """Compute count, high-risk rate and mean duration grouped by ``dimensions``, or overall if none are given."""
    return (
        features.groupBy(*dimensions)
        .agg(*_total_aggregations())
        .select(*dimensions, *_metric_columns())
    )


def aggregate_risk_per_dimension(
    features: DataFrame, dimensions: Sequence[str] = REPORT_DIMENSIONS
) -> DataFrame:
    """Compute :func:`aggregate_risk` metrics per dimension and overall, keyed by ``dimension`` and ``group_value``."""
    dimension = coalesce(
        *(when(grouping(name) == 0, name) for name in dimensions), lit("overall")
    )
    group_value = coalesce(
        *(col(name).cast("string") for name in dimensions),
        when(dimension == "overall", "all"),
    )
    totals = (
        features.groupingSets([*([name] for name in dimensions), []], *dimensions)
        .agg(
            dimension.alias("dimension"),
            group_value.alias("group_value"),
            *_total_aggregations(),
        )
        .drop(*dimensions)
    )
    # Grouping sets produce no grand total row for empty input.
    overall_group = features.sparkSession.sql(
        "SELECT 'overall' AS dimension, 'all' AS group_value"
    )
    return _fill_missing_groups(totals, overall_group).select(
        "dimension", "group_value", *_metric_columns()
    )


def _fill_missing_groups(totals: DataFrame, groups: DataFrame) -> DataFrame:
    """Add a zero-filled row for each of the ``groups`` missing from ``totals``."""
    agg_columns = [name for name in totals.columns if name not in groups.columns]
    return (
        totals.unionByName(groups, allowMissingColumns=True)
        .groupBy(*groups.columns)
        .agg(*sum_aggs(*agg_columns))
    )


def risk_cube(features: DataFrame) -> DataFrame:
    """Compute risk by state, year and weather group with all subtotals.

    Aggregates first, so the cube's eightfold expansion applies only to the aggregated rows.
    """
    dimensions = {"by_state": "state", "by_year": "year", "by_weather": "weather_group"}
    return (
        features.groupBy(*dimensions.values())
        .agg(*_total_aggregations())
        .cube(*dimensions.values())
        .agg(
            *((grouping(name) == 0).alias(flag) for flag, name in dimensions.items()),
            *sum_aggs(*_TOTAL_COLUMNS),
        )
        .select(*dimensions, *dimensions.values(), *_metric_columns())
    )


def avg_severity_by_state(accidents: DataFrame) -> DataFrame:
    return accidents.groupBy("state").agg(avg("severity").alias("avg_severity"))


def hour_weekday_risk(features: DataFrame) -> DataFrame:
    """Return risk and counts by severity for all 168 hours of the week."""
    severity_aggs = {
        f"n_severity_{level}": count_if(col("severity") == level)
        for level in (1, 2, 3, 4)
    }
    counts = features.groupBy("day_of_week", "hour").agg(
        *risk_count_aggs(), *(agg.alias(name) for name, agg in severity_aggs.items())
    )
    week_hours = features.sparkSession.range(0, 7 * 24, numPartitions=1).selectExpr(
        "int(id div 24) + 1 AS day_of_week", "int(id % 24) AS hour"
    )
    return _fill_missing_groups(counts, week_hours).select(
        "day_of_week", "hour", "n_accidents", *severity_aggs, high_risk_rate()
    )


def weather_measure_risk(
    accidents: DataFrame, band_widths: Mapping[str, float] = WEATHER_BANDS
) -> DataFrame:
    """Compute risk per band of each weather measure. Null and non-finite readings are grouped in a null band."""

    def band_start(name: str) -> Column:
        reading = finite_or_null(col(name))
        # Skip floor beyond 2 ** 53: it can overflow, and doubles that large have no fractional part.
        return when(
            F.abs(reading) < 2.0**53,
            floor(reading / band_widths[name]) * band_widths[name],
        ).otherwise(reading)

    return (
        accidents.select(
            "severity", unpivot_fields("measure", band_widths, band_start=band_start)
        )
        .groupBy("measure", "band_start")
        .agg(*risk_count_aggs())
        .select("measure", "band_start", "n_accidents", high_risk_rate())
    )


def daily_spikes(
    cleaned: DataFrame,
    baseline_days: int = 28,
    spike_factor: int = 3,
    min_accidents: int = 5,
) -> DataFrame:
    """Flag spikes in each state's daily accident count relative to its trailing mean.

    The window runs over daily aggregates rather than individual accidents.
    """
    daily_counts = cleaned.groupBy(
        "state", col("start_time").cast("date").alias("accident_date")
    ).agg(*risk_count_aggs())
    baseline_window = (
        Window.partitionBy("state")
        .orderBy(unix_date("accident_date"))
        .rangeBetween(-baseline_days, -1)
    )
    n_accidents = col("n_accidents")
    baseline_total = coalesce(F.sum("n_accidents").over(baseline_window), lit(0))
    return daily_counts.withColumns(
        {
            "baseline": baseline_total / baseline_days,
            "is_spike": (n_accidents >= min_accidents)
            & (n_accidents * baseline_days >= spike_factor * baseline_total),
        }
    )
