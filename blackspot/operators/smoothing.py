"""Spatial smoothing of county high-risk rates toward the national rate and neighbouring counties' rates.

A county's smoothed rate is the weighted mean of its observed rate, the overall rate and its neighbours'
smoothed rates. This defines a sparse linear system over all counties, which is solved iteratively.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, isnull, size, when

from blackspot.workspace import materialize, materialize_with_metric

_CONVERGENCE_CHECK_INTERVAL = 9


def smooth_rates(
    counts: DataFrame,
    adjacency: DataFrame,
    prior_weight: float = 25.0,
    neighbour_weight: float = 25.0,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Return ``geoid`` and ``smoothed_rate`` for every county. Rates are null only if there are no accidents at all.

    The weights are pseudo-counts, in accidents, for the overall rate and the neighbours' mean rate.
    """
    terms = materialize(
        _build_linear_system(counts, adjacency, prior_weight, neighbour_weight)
    )
    # Over-relaxation (second-order Richardson iteration) roughly halves the number of iterations.
    contraction = neighbour_weight / (prior_weight + neighbour_weight)
    relaxation = 2 / (1 + math.sqrt(1 - contraction**2))
    update_aggs = [
        expr(
            f"sum({relaxation}D * (constant + weight * rate) + if(source = geoid, {1 - relaxation}D * previous, 0)) AS rate"
        ),
        expr("max(if(source = geoid, rate, NULL)) AS previous"),
    ]

    rates = terms.filter("source = geoid").selectExpr(
        "geoid", "overall_rate AS rate", "overall_rate AS previous"
    )
    max_delta = math.inf
    while max_delta is not None and max_delta > tolerance:
        for _ in range(_CONVERGENCE_CHECK_INTERVAL):
            rates = (
                rates.withColumnRenamed("geoid", "source")
                .join(terms, "source")
                .groupBy("geoid")
                .agg(*update_aggs)
            )
        rates, max_delta = materialize_with_metric(
            rates, expr("max(abs(rate - previous))")
        )
    return rates.selectExpr(
        "geoid",
        "CASE WHEN rate < 0 THEN 0D WHEN rate > 1 THEN 1D ELSE rate END AS smoothed_rate",
    )


def _build_linear_system(
    counts: DataFrame,
    adjacency: DataFrame,
    prior_weight: float,
    neighbour_weight: float,
) -> DataFrame:
    """Build the terms of each county's equation: a ``constant``, plus a ``weight`` for each neighbouring ``source``."""
    overall_rate = counts.agg(
        expr("try_divide(sum(n_high_risk), sum(n_accidents))")
    ).scalar()
    neighbour_lists = adjacency.groupBy("geoid").agg(
        collect_list("neighbour").alias("sources")
    )
    total_weight = col("n_accidents") + prior_weight + neighbour_weight
    # For a county without neighbours, apply the neighbour weight to the overall rate instead.
    prior_term = (
        prior_weight + when(isnull("sources"), neighbour_weight).otherwise(0)
    ) * col("overall_rate")
    is_diagonal = col("source") == col("geoid")
    return (
        counts.join(neighbour_lists, "geoid", "left")
        .withColumn("overall_rate", overall_rate)
        .withColumn(
            "source", expr("explode(array_append(coalesce(sources, array()), geoid))")
        )
        .select(
            "geoid",
            "source",
            "overall_rate",
            when(is_diagonal, (col("n_high_risk") + prior_term) / total_weight)
            .otherwise(0)
            .alias("constant"),
            when(is_diagonal, 0)
            .otherwise(neighbour_weight / total_weight / size("sources"))
            .alias("weight"),
        )
    )
