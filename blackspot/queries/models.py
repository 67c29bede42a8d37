"""Queries for training data preparation, model training and experiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from blackspot.models import experiments
from blackspot.models.classifiers import split_examples
from blackspot.operators.cleaning import deduplicate_accidents
from blackspot.operators.sampling import with_balanced_sample, with_class_weight
from blackspot.plans import layers, training
from blackspot.queries import sql_parts as sql
from blackspot.queries.inputs import unpack_temp_exports, load_features
from blackspot.workspace import intermediate_path, materialize, new_output_path


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each accident as a numeric feature vector and return it with its labels."""
    return training.encode(
        load_features(spark, data_dir),
        f"{new_output_path(spark, 'encoding')}/encoding.json",
    ).table


_NUMERIC_FEATURES = (
    "hour, day_of_week, month, year, is_weekend, is_rush_hour, is_night, duration_min, distance_mi, temperature_f, "
    f"humidity_pct, pressure_in, visibility_mi, wind_speed_mph, precipitation_in, precip_missing, {sql.FLAGS}, "
    "start_lat, start_lng"
)
_IMPUTED_FEATURES = ", ".join(
    f"coalesce({value}, avg({value}) OVER (), 0)"
    for value in (
        f"if(isfinite({name}::DOUBLE), {name}, NULL)"
        for name in _NUMERIC_FEATURES.split(", ")
    )
)
ENCODE_FEATURES_SQL = f"""
    WITH examples AS MATERIALIZED (SELECT DISTINCT * FROM {sql.FEATURES}),
    slotted AS (
        SELECT *, [{_IMPUTED_FEATURES}] AS numbers,
               (SELECT list(v ORDER BY n DESC, v)
                FROM (SELECT weather_group AS v, count(*) AS n FROM examples GROUP BY v)) AS groups,
               (SELECT list(v ORDER BY n DESC, v) FROM (SELECT state AS v, count(*) AS n FROM examples GROUP BY v)
                WHERE v IS NOT NULL) AS states
        FROM examples)
    SELECT id, severity, high_risk,
           list_concat(numbers, [(v = weather_group)::DOUBLE FOR v IN groups],
                       [(v IS NOT DISTINCT FROM state)::DOUBLE FOR v IN states]) AS features
    FROM slotted
"""


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        deduplicate_accidents(load_features(spark, data_dir), "severity", "high_risk")
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each accident's inverse-frequency class weights for the severity and high-risk labels."""
    severity = when(col("severity").between(1, 4), col("severity"))
    weighted_df = with_class_weight(
        _load_labels(spark, data_dir), severity, "severity_weight"
    )
    return with_class_weight(weighted_df, col("high_risk"), "high_risk_weight")


CLASS_WEIGHTS_SQL = f"""
    SELECT id, severity, high_risk,
           count(level) OVER () / nullif(count(DISTINCT level) OVER () * count(level) OVER (PARTITION BY level), 0)
               AS severity_weight,
           count(*) OVER () / (count(DISTINCT high_risk) OVER () * count(*) OVER (PARTITION BY high_risk))
               AS high_risk_weight
    FROM (SELECT DISTINCT *, if(severity BETWEEN 1 AND 4, severity, NULL) AS level FROM {sql.FEATURES})
"""


def class_sampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the accidents in a deterministic sample balanced on the high-risk label."""
    return with_balanced_sample(
        _load_labels(spark, data_dir).drop("severity"), col("high_risk")
    )


def _train_and_predict(
    spark: SparkSession, data_dir: str, task: str, algorithm: str
) -> DataFrame:
    return training.train(
        load_features(spark, data_dir), new_output_path(spark, "model"), task, algorithm
    ).table


def severity_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict severity class probabilities with multinomial logistic regression."""
    return _train_and_predict(spark, data_dir, "severity", "logistic")


def severity_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict severity class probabilities with a random forest."""
    return _train_and_predict(spark, data_dir, "severity", "forest")


def high_risk_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the high-risk probability with logistic regression."""
    return _train_and_predict(spark, data_dir, "high_risk", "logistic")


def high_risk_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the high-risk probability with a random forest."""
    return _train_and_predict(spark, data_dir, "high_risk", "forest")


def high_risk_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the high-risk probability with gradient-boosted trees."""
    return _train_and_predict(spark, data_dir, "high_risk", "boosted")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test metrics of all five models."""
    return training.compare_models(
        load_features(spark, data_dir), new_output_path(spark, "comparison")
    ).table


def model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate random forest depths and report the best model's test ROC-AUC."""
    return training.tune(
        load_features(spark, data_dir), new_output_path(spark, "model")
    ).table


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by random forest importance."""
    return experiments.feature_importance(
        split_examples(load_features(spark, data_dir))
    )


def imbalance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three class imbalance strategies for the high-risk label with an unadjusted baseline."""
    return experiments.imbalance_comparison(
        split_examples(load_features(spark, data_dir))
    )


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest, training on past years and evaluating on the next."""
    return experiments.yearly_backtest(split_examples(load_features(spark, data_dir)))


def state_year_prediction_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed risk per county for one state and year of the raw CSV files."""
    output_dir = new_output_path(spark, "prediction-map")
    training.release_model(load_features(spark, data_dir), f"{output_dir}/model")
    return training.prediction_map(
        spark,
        f"{output_dir}/model",
        unpack_temp_exports(spark, data_dir),
        data_dir,
        output_dir,
    ).table


def balanced_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict severity probabilities with a saved model, class-weighted so it also predicts rare classes."""
    return training.train_balanced(
        load_features(spark, data_dir), new_output_path(spark, "balanced")
    ).table


def batch_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the raw CSV files with a saved, threshold-tuned model trained on the stored accidents."""
    output_dir = new_output_path(spark, "scoring")
    training.train(
        load_features(spark, data_dir), f"{output_dir}/model", remedy="threshold"
    )
    ingested_df = layers.ingest(
        spark, unpack_temp_exports(spark, data_dir), intermediate_path(spark)
    ).table
    return training.score(
        ingested_df, f"{output_dir}/model", f"{output_dir}/scores"
    ).table


def factor_group_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well time, weather, road and location features predict high risk, alone and incrementally."""
    return training.compare_factors(
        load_features(spark, data_dir), new_output_path(spark, "factors")
    ).table
