"""Check results with no exact SQL equivalent against exact values, within their error bounds."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from blackspot.operators import sketches
from blackspot.operators.sampling import draw, stratified_sample, with_balanced_sample
from blackspot.operators.zones import cluster_accidents_into_zones
from blackspot.queries import layers, models, quality, risk
from blackspot.queries import sql_parts as sql
from tests.building import make_accident, make_dataframe
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(statement: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist()]


def test_duration_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = query_exact_rows(
        f"SELECT state, severity, list(duration_min ORDER BY duration_min) FROM {sql.CLEAN} GROUP BY ALL",
        data_dir,
    )
    actual = {
        (state, severity): stats
        for state, severity, *stats in risk.approx_duration_quantiles(
            spark, data_dir
        ).collect()
    }
    assert len(actual) == len(groups)
    for state, severity, durations in groups:
        n, *estimates = actual[state, severity]
        assert n == len(durations) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, duration in enumerate(durations, 1)
                if duration == estimate
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.001 * n + 1


def test_cardinalities_are_within_five_percent(spark, data_dir):
    actual = quality.approx_column_cardinality(spark, data_dir).collect()
    assert [row.column_name for row in actual] == list(sketches.TEXT_COLUMNS)
    for name, n_non_null, estimate in actual:
        [(exact_non_null, exact_distinct)] = query_exact_rows(
            f"SELECT count({name}), count(DISTINCT {name}) FROM accidents", data_dir
        )
        assert n_non_null == exact_non_null
        assert abs(estimate - exact_distinct) <= 0.05 * exact_distinct


def assert_frequent_roads(actual: list, exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    estimates = {(state, street): n for state, street, n in actual}
    assert len(estimates) == len(actual)
    assert {road for road, n in exact_counts.items() if n > 0.001 * total} <= set(
        estimates
    )
    for road, estimate in estimates.items():
        assert (
            exact_counts[road] >= 0.0005 * total
            and abs(estimate - exact_counts[road]) <= 0.0005 * total
        )


def test_frequent_streets(spark, data_dir):
    roads = query_exact_rows(
        f"SELECT state, lower(trim(street)) AS road, count(*) FROM {sql.CLEAN} "
        "WHERE state IS NOT NULL AND road <> '' GROUP BY ALL",
        data_dir,
    )
    assert_frequent_roads(
        risk.approx_frequent_streets(spark, data_dir).collect(),
        {(s, r): n for s, r, n in roads},
    )


def test_frequent_streets_when_cardinality_exceeds_sketch_capacity(spark):
    street_expr = "CASE id % 3 WHEN 0 THEN 'main' WHEN 1 THEN string(id) ELSE concat('trunk ', int(sqrt(id))) END AS street"
    df = spark.range(0, 600_000, numPartitions=6).selectExpr(
        "'SC' AS state", street_expr
    )
    exact_counts = {
        (state, street): n
        for state, street, n in df.groupBy("state", "street").count().collect()
    }
    assert_frequent_roads(sketches.find_frequent_streets(df).collect(), exact_counts)


def test_stratified_sample_selects_smallest_draws_per_stratum(spark):
    accidents = spark.range(60_000).selectExpr(
        "concat('A-', id) AS id",
        "CASE WHEN id = 0 THEN 'lone' WHEN id <= 11 THEN NULL ELSE 'hot' END AS state",
    )
    draws_pdf = accidents.withColumn("draw", draw("stratified sample")).toPandas()
    expected = {
        accident_id
        for _, stratum in draws_pdf.groupby("state", dropna=False)
        for accident_id in stratum.nsmallest(math.ceil(len(stratum) / 10), "draw")["id"]
    }
    sampled_ids = [
        row.id
        for row in stratified_sample(accidents.repartition(5), ["state"]).collect()
    ]
    assert sorted(sampled_ids) == sorted(expected)


def test_sampled_rates_are_within_sampling_error(spark, data_dir):
    strata = query_exact_rows(
        f"SELECT state, year(start_time), count(*), avg((severity >= 3)::INT) FROM {sql.CLEAN_DEDUPLICATED} GROUP BY ALL",
        data_dir,
    )
    actual = {
        (state, year): stats
        for state, year, *stats in layers.sampled_state_year_risk(
            spark, data_dir
        ).collect()
    }
    assert len(actual) == len(strata)
    for state, year, n, rate in strata:
        n_accidents, n_sampled, estimate = actual[state, year]
        assert (n_accidents, n_sampled) == (n, math.ceil(n / 10))
        assert abs(estimate - rate) <= 2.5 / math.sqrt(n_sampled)


def test_balanced_sample_keeps_minority_class(spark, data_dir):
    sampled = models.class_sampling(spark, data_dir).toPandas()
    minority, majority = (
        sampled[sampled.high_risk == label].sampled for label in (1, 0)
    )
    assert sampled["id"].is_unique and minority.all()
    assert abs(majority.sum() - len(minority)) <= 5 * math.sqrt(len(minority))


@pytest.mark.parametrize("label", ["0", "id % 2"])
def test_single_class_or_balanced_input_is_not_downsampled(spark, label):
    accidents = spark.range(100).selectExpr("string(id) AS id", f"{label} AS label")
    assert with_balanced_sample(accidents, col("label")).where("sampled").count() == 100


def test_balanced_sample_ignores_row_order(spark):
    accidents = spark.range(2000).selectExpr("string(id) AS id", "id % 7 = 0 AS label")
    assert_same_rows(
        *(
            with_balanced_sample(df, col("label"))
            for df in (accidents, accidents.repartition(3))
        )
    )


def check_zones_and_get_cost(assignments: pd.DataFrame) -> float:
    """Assert that clustering converged and return its sum of squared errors relative to a single centroid's."""
    points = assignments[["start_lat", "start_lng"]]
    assigned_centroids = assignments[["centre_lat", "centre_lng"]].to_numpy()
    centroids = (
        assignments[["zone_no", "centre_lat", "centre_lng"]]
        .drop_duplicates()
        .set_index("zone_no")
    )
    assert (
        assignments["id"].is_unique
        and centroids.index.is_unique
        and set(centroids.index) <= set(range(1, 51))
    )
    costs = ((points.to_numpy() - assigned_centroids) ** 2).sum(axis=1)
    assert costs == pytest.approx(
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert (
        (points - points.groupby(assignments.zone_no).transform("mean")) ** 2
    ).to_numpy().sum() >= 0.95 * costs.sum()
    return costs.sum() / ((points - points.mean()) ** 2).to_numpy().sum()


def test_zones_are_refined_when_grid_cells_are_too_coarse(spark):
    rng = random.Random(8)
    rows = [
        make_accident(
            n, start_lng=-99 + rng.choice([-0.06, -0.001, 0.001]) + rng.gauss(0, 1e-4)
        )
        for n in range(300)
    ]
    assert (
        check_zones_and_get_cost(
            cluster_accidents_into_zones(make_dataframe(spark, rows)).toPandas()
        )
        <= 0.04
    )
