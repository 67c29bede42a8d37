"""Approximate aggregations using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    lower,
    percentile_approx,
    spark_partition_id,
    struct,
    to_json,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from blackspot.functions.reshape import unpivot_fields

TEXT_COLUMNS = (
    "id",
    "description",
    "street",
    "city",
    "county",
    "state",
    "zipcode",
    "airport_code",
    "weather_condition",
)

# Sketches are first merged into this many groups, so no single task has to merge every partition's sketch.
MERGE_GROUPS = 256


def _merge_group() -> Column:
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def estimate_duration_quantiles(
    cleaned: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p90 and p99 durations per state and severity, with relative rank error within ``1 / accuracy``."""
    return (
        cleaned.groupBy("state", "severity")
        .agg(
            count("*").alias("n_accidents"),
            percentile_approx("duration_min", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
        .selectExpr(
            "state",
            "severity",
            "n_accidents",
            "q[0] AS p50_min",
            "q[1] AS p90_min",
            "q[2] AS p99_min",
        )
    )


def estimate_column_cardinality(
    accidents: DataFrame, columns: Sequence[str] = TEXT_COLUMNS, lg_config_k: int = 14
) -> DataFrame:
    """Estimate distinct counts per column with HyperLogLog. The default sketch size has a standard error of 0.8%."""
    partial_sketches = (
        accidents.select(_merge_group(), *columns)
        .groupBy("merge_group")
        .agg(
            *(count(name).alias(f"n_{name}") for name in columns),
            *(
                hll_sketch_agg(
                    when(isnotnull(name), xxhash64(name)), lg_config_k
                ).alias(f"sketch_{name}")
                for name in columns
            ),
        )
    )
    merged_sketches = partial_sketches.agg(
        *(F.sum(f"n_{name}").alias(f"n_{name}") for name in columns),
        *(
            hll_union_agg(f"sketch_{name}", True).alias(f"sketch_{name}")
            for name in columns
        ),
    )
    return merged_sketches.select(
        unpivot_fields(
            "column_name",
            columns,
            n_filled=lambda name: zeroifnull(f"n_{name}"),
            approx_distinct=lambda name: hll_sketch_estimate(f"sketch_{name}"),
        )
    )


def find_frequent_streets(cleaned: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find streets with more than ``min_share`` of all accidents, using a frequent-items sketch.

    The count error is less than a quarter of that share, so every street above the threshold is returned,
    and none below half of it.
    """
    street_key = struct("state", lower(trim("street")).alias("street"))
    streets = cleaned.filter(isnotnull("state") & (trim("street") != "")).select(
        _merge_group(), to_json(street_key).alias("road")
    )
    # A sketch that tracks m items has a maximum error of 2.7 / m times the row count.
    max_items_tracked = int(12 / min_share)
    top_k = int(2 / min_share)
    sketch = (
        streets.groupBy("merge_group")
        .agg(
            count("*").alias("n_rows"),
            expr(f"approx_top_k_accumulate(road, {max_items_tracked}) AS sketch"),
        )
        # A global combine fails on empty input; grouping by a constant key returns no rows instead.
        .groupBy(lit(True).alias("everything"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
    )
    return (
        sketch.selectExpr(
            "n_rows",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (road, approx_accidents)",
        )
        .filter(col("approx_accidents") >= 0.75 * min_share * col("n_rows"))
        .select(
            from_json("road", "state string, street string").alias("road"),
            "approx_accidents",
        )
        .select("road.*", "approx_accidents")
    )
