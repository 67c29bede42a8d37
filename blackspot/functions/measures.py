"""Risk metrics. Rates and means are ratios of integer counts and sums, so they never depend on partition order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    lit,
    signum,
    try_divide,
    when,
)

# Minimum severity of a high-risk accident.
HIGH_RISK_SEVERITY = 3
# A rate over fewer accidents than this is too noisy to publish.
MIN_ACCIDENTS_FOR_RATE = 50


def is_high_risk(severity: Column, threshold: int = HIGH_RISK_SEVERITY) -> Column:
    return severity >= threshold


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def rounded_ratio(total: Column, count: Column, decimals: int) -> Column:
    """Return ``total / count`` for integers, rounded half up from the exact value, or null if the count is 0."""
    scale = 10**decimals
    doubled_total = F.abs(total.cast("decimal(20,0)")) * (2 * scale)
    scaled_ratio = call_function("div", doubled_total + count, count * 2)
    return when(count > 0, scaled_ratio * signum(total).cast("bigint") / float(scale))


def suppress_small_sample(
    value: Column, count: Column, min_count: int = MIN_ACCIDENTS_FOR_RATE
) -> Column:
    """Return the value, or null if the sample size is below ``min_count``."""
    return when(count >= min_count, value)


def risk_count_aggs() -> list[Column]:
    """Return the ``n_accidents`` and ``n_high_risk`` aggregates. A null severity doesn't count as high risk."""
    return [
        F.count("*").alias("n_accidents"),
        count_if(is_high_risk(col("severity"))).alias("n_high_risk"),
    ]


def sum_aggs(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, keeping its name and defaulting to 0 for empty input."""
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in columns]


def high_risk_rate() -> Column:
    """Return ``n_high_risk / n_accidents``, rounded to 4 decimal places."""
    return rounded_ratio(col("n_high_risk"), col("n_accidents"), 4).alias(
        "high_risk_rate"
    )


def avg_severity() -> Column:
    """Return ``severity_sum / n_accidents``, rounded to 3 decimal places."""
    return rounded_ratio(col("severity_sum"), col("n_accidents"), 3).alias(
        "avg_severity"
    )


def avg_duration_min() -> Column:
    """Return ``seconds_sum / n_accidents`` in minutes, rounded to 1 decimal place."""
    return rounded_ratio(col("seconds_sum"), col("n_accidents") * 60, 1).alias(
        "avg_duration_min"
    )
