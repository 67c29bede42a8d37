"""Measure how road features and numeric measurements are associated with accident severity."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide, zeroifnull

from blackspot.functions.measures import finite_or_null, rounded_ratio
from blackspot.functions.reshape import unpivot_fields
from blackspot.schema import ROAD_FLAGS

CORRELATION_COLUMNS = (
    "severity",
    "duration_min",
    "distance_mi",
    "temperature_f",
    "humidity_pct",
    "pressure_in",
    "visibility_mi",
    "wind_speed_mph",
    "precipitation_in",
)


def _contingency_tables(
    features: DataFrame, flags: Sequence[str], *strata: str
) -> DataFrame:
    """Build a 2x2 contingency table (flag set or unset, high or low risk) for each stratum and flag.

    Counts are aggregated in wide format first, so only the aggregated rows are unpivoted.
    """
    wide_counts = features.groupBy(*strata, "high_risk").agg(
        *(F.sum(flag).alias(f"set_{flag}") for flag in flags),
        *(count(flag).alias(f"known_{flag}") for flag in flags),
    )
    flag_counts = unpivot_fields(
        "flag",
        flags,
        n_set=lambda flag: zeroifnull(f"set_{flag}"),
        n_known=lambda flag: col(f"known_{flag}"),
    )
    return (
        wide_counts.select(*strata, "high_risk", flag_counts)
        .groupBy(*strata, "flag")
        .agg(
            expr("sum(high_risk * n_set) AS with_high"),
            expr("sum((1 - high_risk) * n_set) AS with_low"),
            expr("sum(high_risk * (n_known - n_set)) AS without_high"),
            expr("sum((1 - high_risk) * (n_known - n_set)) AS without_low"),
        )
    )


def flag_contrast(features: DataFrame, flags: Sequence[str] = ROAD_FLAGS) -> DataFrame:
    """Compute the high-risk rate with and without each flag, excluding null values and flags that are never set."""
    n_with = expr("with_high + with_low")
    n_without = expr("without_high + without_low")
    return (
        _contingency_tables(features, flags)
        .filter(n_with > 0)
        .select(
            "flag",
            n_with.alias("n_with_flag"),
            rounded_ratio(col("with_high"), n_with, 4).alias("high_risk_with_flag"),
            rounded_ratio(col("without_high"), n_without, 4).alias(
                "high_risk_without_flag"
            ),
        )
    )


def adjusted_flag_odds(
    features: DataFrame,
    flags: Sequence[str] = ROAD_FLAGS,
    strata: Sequence[str] = ("state", "year"),
) -> DataFrame:
    """Compute each flag's odds ratio for high risk, both crude and adjusted for ``strata`` (Mantel-Haenszel)."""
    tables = _contingency_tables(features, flags, *strata).withColumn(
        "n", expr("with_high + with_low + without_high + without_low")
    )
    all_flags = features.sparkSession.sql(
        "SELECT explode(:flags) AS flag", {"flags": list(flags)}
    )
    return (
        tables.filter("n > 0")
        .unionByName(all_flags, allowMissingColumns=True)
        .groupBy("flag")
        .agg(
            expr("coalesce(sum(n), 0) AS n_rows"),
            try_divide(
                expr("double(sum(with_high)) * sum(without_low)"),
                expr("double(sum(with_low)) * sum(without_high)"),
            ).alias("crude_odds_ratio"),
            try_divide(
                expr("sum(with_high / n * without_low)"),
                expr("sum(with_low / n * without_high)"),
            ).alias("adjusted_odds_ratio"),
        )
    )


def correlations(
    features: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS
) -> DataFrame:
    """Compute the Pearson correlation for each pair of columns, using the rows where both values are finite."""
    pairs = list(combinations(sorted(columns), 2))
    values = features.select(
        *(finite_or_null(col(name).cast("double")).alias(name) for name in columns)
    )
    # Group by pair index, since an integer is a much cheaper grouping key than two column names.
    stack_args = ", ".join(
        f"{pair_no}, `{a}`, `{b}`" for pair_no, (a, b) in enumerate(pairs)
    )
    pair_stats = (
        values.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair_no, a, b)")
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("pair_no")
        .agg(
            count("*").alias("n_rows"),
            expr("min(a) < max(a) AND min(b) < max(b) AS both_vary"),
            expr(
                "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)) AS coefficient"
            ),
        )
    )
    pair_names = features.sparkSession.sql(
        "SELECT posexplode(:pairs) AS (pair_no, pair)",
        {"pairs": [list(pair) for pair in pairs]},
    )
    return pair_names.join(pair_stats, "pair_no", "left").selectExpr(
        "pair[0] AS feature_a",
        "pair[1] AS feature_b",
        "coalesce(n_rows, 0) AS n_rows",
        "if(both_vary, coefficient, NULL) AS correlation",
    )
