"""Frequent itemset mining for time, weather and road conditions associated with high-risk accidents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_remove,
    array_sort,
    col,
    concat,
    explode,
    expr,
    lit,
    size,
    transform,
    try_divide,
    when,
)

from blackspot.functions.measures import (
    MIN_ACCIDENTS_FOR_RATE,
    risk_count_aggs,
    sum_aggs,
)
from blackspot.schema import ROAD_FLAGS
from blackspot.workspace import materialize

BOOLEAN_CONDITIONS = ("is_weekend", "is_rush_hour", "is_night", *ROAD_FLAGS)


def condition_patterns(
    features: DataFrame, min_accidents: int = MIN_ACCIDENTS_FOR_RATE
) -> DataFrame:
    """Return every condition set matched by at least ``min_accidents`` accidents, with its high-risk rate.

    ``lift`` divides that rate by the overall rate, and ``added_lift`` by the highest rate among subsets with one
    condition fewer. Accidents are pre-aggregated by their exact conditions in one scan. Those counts are then rolled
    up to subsets, half of the conditions at a time, which limits the fan-out to a few hundred rows per input row.
    """
    condition_labels = [when(col(name) == 1, name) for name in BOOLEAN_CONDITIONS] + [
        expr("'weather=' || weather_group")
    ]
    counts = features.groupBy(*BOOLEAN_CONDITIONS, "weather_group").agg(
        *risk_count_aggs()
    )
    counts = counts.withColumn(
        "conditions", array_sort(array_compact(array(*condition_labels)))
    )
    first_pass_items = lit(list(BOOLEAN_CONDITIONS[::2]))
    for optional_items in (
        first_pass_items,
        array_except("conditions", first_pass_items),
    ):
        subsets = counts.withColumn(
            "conditions", explode(_subsets(col("conditions"), optional_items))
        )
        counts = subsets.groupBy("conditions").agg(
            *sum_aggs("n_accidents", "n_high_risk")
        )
    frequent_itemsets = materialize(
        counts.filter(col("n_accidents") >= min_accidents).withColumn(
            "rate", expr("n_high_risk / n_accidents")
        )
    )

    immediate_subsets = explode(
        transform("conditions", lambda condition: array_remove("conditions", condition))
    )
    overall_rate = (
        frequent_itemsets.filter(size("conditions") == 0).select("rate").scalar()
    )
    return (
        frequent_itemsets.withColumn("part", immediate_subsets)
        .join(
            frequent_itemsets.selectExpr("conditions AS part", "rate AS part_rate"),
            "part",
        )
        .groupBy("conditions", "n_accidents", "rate")
        .agg(F.max("part_rate").alias("best_part_rate"))
        .select(
            array_join("conditions", ",").alias("pattern"),
            size("conditions").alias("n_conditions"),
            "n_accidents",
            col("rate").alias("high_risk_rate"),
            try_divide("rate", overall_rate).alias("lift"),
            try_divide("rate", "best_part_rate").alias("added_lift"),
        )
    )


def _subsets(items: Column, optional_items: Column) -> Column:
    """Generate all subsets of ``items`` that omit only ``optional_items``, preserving item order."""

    def extend_subsets(subsets: Column, item: Column) -> Column:
        with_item = transform(subsets, lambda subset: array_append(subset, item))
        return when(
            array_contains(optional_items, item), concat(subsets, with_item)
        ).otherwise(with_item)

    return aggregate(items, array(array()).cast("array<array<string>>"), extend_subsets)
