"""Tests for the safeguards that bound compute and memory usage when training on large tables."""

import re
import time
from functools import partial

import pytest
from pyspark.ml import classification as mllib
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence, sha2, spark_partition_id
from blackspot.models.classifiers import RiskModel, split_examples
from blackspot.models.encoding import FeatureEncoder
from blackspot.operators.cleaning import clean
from blackspot.operators.features import derive_features
from blackspot.plans import training
from blackspot.workspace import run_concurrently
from tests.building import make_accident, make_dataframe


def make_synthetic_features(spark, n_rows: int):
    template_df = derive_features(clean(make_dataframe(spark, [make_accident()])))
    column_exprs = {
        "id": "string(n)",
        "severity": "2 + n % 2",
        "high_risk": "n % 2",
        "distance_mi": "n % 2 + n % 7 / 5",
    }
    df = template_df.withColumn("n", explode(sequence(lit(1), lit(n_rows))))
    return df.withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})


@pytest.fixture
def encoded_sizes(monkeypatch):
    """Record the input row count of each FeatureEncoder.fit call made during a test."""
    row_counts, original_fit = [], FeatureEncoder.fit
    monkeypatch.setattr(
        FeatureEncoder,
        "fit",
        lambda df, *args: row_counts.append(df.count()) or original_fit(df, *args),
    )
    return row_counts


def test_fits_that_saturate_cluster_run_sequentially(spark, settings, monkeypatch):
    settings({"spark.blackspot.trainingRowsPerTask": 10})
    examples = split_examples(
        make_synthetic_features(spark, 20 * spark.sparkContext.defaultParallelism)
    )
    fit_intervals = []

    def fit_with_timing(estimator, df, original_fit=mllib.RandomForestClassifier.fit):
        start = time.monotonic()
        model = original_fit(estimator, df)
        fit_intervals.append((start, time.monotonic()))
        return model

    monkeypatch.setattr(mllib.RandomForestClassifier, "fit", fit_with_timing)
    run_concurrently(
        spark, *[partial(RiskModel.fit, examples, "high_risk", "forest")] * 2
    )
    (_, first_end), (second_start, _) = sorted(fit_intervals)
    assert first_end <= second_start


def test_compare_models_fits_one_encoder_per_prediction_task(
    spark, encoded_sizes, tmp_path
):
    results = training.compare_models(
        make_synthetic_features(spark, 200), str(tmp_path)
    ).table.collect()
    assert len(results) == 5 and encoded_sizes == [200 - results[0].n_test] * 2


def test_encoder_aggregations_use_whole_stage_codegen(spark, monkeypatch):
    examples = split_examples(make_synthetic_features(spark, 70))
    captured_dfs = []
    original_first = type(examples).first
    monkeypatch.setattr(
        type(examples),
        "first",
        lambda df: captured_dfs.append(df) or original_first(df),
    )
    assert FeatureEncoder.fit(examples).means["distance_mi"] == pytest.approx(1.1)
    plans = "".join(
        df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()
        for df in captured_dfs
    )
    assert (
        0
        < plans.count("HashAggregate")
        == len(re.findall(r"\*\(\d+\) HashAggregate", plans))
    )


def test_partition_size_stays_bounded_for_large_training_sets(
    spark, settings, monkeypatch
):
    settings(
        {
            "spark.blackspot.trainingRowsPerTask": 400,
            "spark.sql.files.openCostInBytes": 1024,
        }
    )
    n_rows = 2000 * spark.sparkContext.defaultParallelism
    partition_sizes = []

    def record_sizes_and_fit(estimator, df, original_fit=mllib.GBTClassifier.fit):
        partition_sizes.extend(
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(mllib.GBTClassifier, "fit", record_sizes_and_fit)
    features = make_synthetic_features(spark, n_rows).withColumn("id", sha2("id", 512))
    RiskModel.fit(split_examples(features), "high_risk", "boosted", maxIter=1)
    assert sum(partition_sizes) == n_rows and max(partition_sizes) <= 2 * 400
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
