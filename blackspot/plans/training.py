"""Jobs that fit, save, compare and apply models. Training jobs take feature rows, such as the stored feature layer."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from blackspot.functions.measures import MIN_ACCIDENTS_FOR_RATE
from blackspot.functions.reshape import create_literal_df
from blackspot.functions.simplify import DISPLAY_TOLERANCE
from blackspot.models import evaluation
from blackspot.models.classifiers import (
    TASKS,
    RiskModel,
    filter_task_examples,
    split_examples,
)
from blackspot.models.encoding import FeatureEncoder
from blackspot.models.experiments import factor_comparison, tune_forest_depth
from blackspot.models.remedies import fit_with_imbalance_strategy
from blackspot.operators.boundaries import county_shapes, geoid
from blackspot.operators.choropleth import with_geojson
from blackspot.operators.cleaning import DEFAULT_RULES, CleaningRules, clean
from blackspot.operators.features import derive_features
from blackspot.operators.records import cast_records
from blackspot.operators.regions import POINT_COLUMNS, county_index
from blackspot.operators.sampling import with_class_weight
from blackspot.plans.reports import DEFAULT_STATE
from blackspot.plans.result import JobResult, finish_job
from blackspot.sources.exports import read_exports
from blackspot.sources.reports import write_csv_report, write_lines, write_table
from blackspot.sources.tables import read_counties, read_states
from blackspot.workspace import materialize, run_concurrently

DEFAULT_YEAR = 2022
# Accidents can be scored before they have a severity label.
UNLABELLED_RULES = replace(
    DEFAULT_RULES,
    required=tuple(name for name in DEFAULT_RULES.required if name != "severity"),
)

COMPARED_MODELS = (
    ("severity", "logistic"),
    ("severity", "forest"),
    ("high_risk", "logistic"),
    ("high_risk", "forest"),
    ("high_risk", "boosted"),
)


def encode(features: DataFrame, encoding_path: str) -> JobResult:
    """Encode each accident as a feature vector and save the fitted encoder for reuse on other data."""
    examples = split_examples(features)
    encoder = FeatureEncoder.fit(examples)
    encoder.save(features.sparkSession, encoding_path)
    vectors = encoder.one_hot(examples, "id", "severity", "high_risk")
    vectors = vectors.withColumn("features", vector_to_array(col("features")))
    return finish_job("encode", vectors, n_slots=len(encoder.slot_names))


def train(
    features: DataFrame,
    model_path: str,
    task: str = "high_risk",
    algorithm: str = "logistic",
    remedy: str = "none",
) -> JobResult:
    """Fit a model on the training split, save it, and return its predictions for the training and test splits.

    ``remedy`` is the class imbalance strategy: none, weighted, undersampled or threshold.
    """
    examples = filter_task_examples(split_examples(features), task)
    model = fit_with_imbalance_strategy(
        examples.filter("split = 'train'"), task, algorithm, remedy
    )
    model.save(features.sparkSession, model_path)
    return finish_job(
        "train",
        model.predict(examples, "id", "split", TASKS[task].label),
        n_train=model.n_train,
    )


def train_balanced(
    features: DataFrame,
    output_dir: str,
    task: str = "severity",
    algorithm: str = "logistic",
    remedy: str = "weighted",
) -> JobResult:
    """Train and save a model using a class imbalance strategy, and report per-class recall.

    Returns the saved model's predictions, with each training row's class ``weight`` when ``remedy`` is weighted.
    """
    spark = features.sparkSession
    examples = filter_task_examples(split_examples(features), task)
    label = TASKS[task].label
    fit_with_imbalance_strategy(
        examples.filter("split = 'train'"), task, algorithm, remedy
    ).save(spark, f"{output_dir}/model")
    model = RiskModel.load(spark, f"{output_dir}/model")
    weighted = with_class_weight(
        examples, when((col("split") == "train") & (remedy == "weighted"), col(label))
    )
    predictions = write_table(
        model.predict(weighted, "id", "split", label, "weight"),
        f"{output_dir}/predictions",
    )

    test_predictions = predictions.filter("split = 'test'").selectExpr(
        f"{label} AS actual", "prediction AS predicted"
    )
    matrix = materialize(
        evaluation.confusion_matrix(test_predictions, TASKS[task].classes)
    )
    recalls = matrix.filter("actual = predicted").selectExpr(
        f"actual AS {label}", "share_of_true AS recall"
    )
    write_csv_report(matrix, f"{output_dir}/confusion_matrix", "actual", "predicted")
    write_csv_report(recalls, f"{output_dir}/recall", label)
    return finish_job(
        "train-balanced",
        predictions,
        n_train=model.n_train,
        recall=dict(sorted(recalls.collect())),
    )


def release_model(
    features: DataFrame,
    model_path: str,
    algorithm: str = "logistic",
    remedy: str = "none",
) -> JobResult:
    """Fit a high-risk model on all accidents and save it for scoring new ones."""
    examples = split_examples(features)
    model = fit_with_imbalance_strategy(examples, "high_risk", algorithm, remedy)
    model.save(features.sparkSession, model_path)
    return finish_job(
        "release-model",
        model.predict(examples, "id", "high_risk"),
        n_train=model.n_train,
    )


def score(
    accidents: DataFrame,
    model_path: str,
    scores_path: str,
    rules: CleaningRules = UNLABELLED_RULES,
) -> JobResult:
    """Score typed accidents, labelled or not, with a saved high-risk model and its threshold, without refitting."""
    model = _load_high_risk_model(accidents.sparkSession, model_path)
    input_observation = Observation()
    features = derive_features(
        clean(accidents.observe(input_observation, count("*").alias("n_rows")), rules)
    )
    predictions = model.predict(features, "id", "state", "high_risk").withColumn(
        "cutoff", lit(model.cutoff)
    )
    scores = write_table(
        predictions.select("id", "state", "high_risk", "score", "cutoff", "prediction"),
        scores_path,
    )
    n_scored, n_flagged = scores.agg(
        count("*"), count_if(col("prediction") == 1)
    ).first()
    n_dropped = input_observation.get["n_rows"] - n_scored
    return finish_job(
        "score", scores, n_scored=n_scored, n_flagged=n_flagged, n_left_out=n_dropped
    )


def _load_high_risk_model(spark: SparkSession, path: str) -> RiskModel:
    model = RiskModel.load(spark, path)
    if model.task != "high_risk":
        raise ValueError(f"{path} holds a {model.task} model, not one of high risk")
    return model


def compare_factors(
    features: DataFrame, output_dir: str, algorithm: str = "logistic"
) -> JobResult:
    """Measure how well time, weather, road and location features predict high risk, alone and added to the others."""
    comparison, scored = factor_comparison(split_examples(features), algorithm)
    write_table(
        scored.select("factor_set", "id", "high_risk", "score"), f"{output_dir}/scores"
    )
    comparison = materialize(comparison)
    write_csv_report(comparison, f"{output_dir}/comparison", "factor_set")
    return finish_job("compare-factors", comparison)


def tune(features: DataFrame, model_path: str) -> JobResult:
    """Tune the high-risk random forest's depth by cross-validation and save the best model."""
    tuning_results, best_model = tune_forest_depth(split_examples(features))
    best_model.save(features.sparkSession, model_path)
    return finish_job("tune", tuning_results, n_train=best_model.n_train)


def compare_models(features: DataFrame, output_dir: str) -> JobResult:
    """Train all models on the same split and write their test predictions, confusion matrices and metrics."""
    examples = split_examples(features)
    model_keys = ["task", "model"]
    train_sets = {
        task: filter_task_examples(examples, task).filter("split = 'train'")
        for task in TASKS
    }
    encoder_fit_fns = (
        partial(FeatureEncoder.fit, train_set) for train_set in train_sets.values()
    )
    encoders = dict(
        zip(TASKS, run_concurrently(features.sparkSession, *encoder_fit_fns))
    )

    def fit_and_evaluate(task: str, algorithm: str) -> DataFrame:
        task_examples = filter_task_examples(examples, task)
        label = TASKS[task].label
        results_dir = f"{output_dir}/{task}_{algorithm}"
        model = RiskModel.fit(train_sets[task], task, algorithm, encoder=encoders[task])
        predictions = write_table(
            model.predict(task_examples.filter("split = 'test'"), "id", label),
            f"{results_dir}/predictions",
        )
        labelled_predictions = predictions.selectExpr(
            "*", f"{label} AS actual", "prediction AS predicted"
        )
        matrix = evaluation.confusion_matrix(labelled_predictions, TASKS[task].classes)
        write_csv_report(
            matrix, f"{results_dir}/confusion_matrix", "actual", "predicted"
        )
        return labelled_predictions.withColumns(
            {"task": lit(task), "model": lit(algorithm)}
        )

    model_predictions = run_concurrently(
        features.sparkSession,
        *(partial(fit_and_evaluate, *spec) for spec in COMPARED_MODELS),
    )
    test_predictions = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), model_predictions
    )
    binary_metrics = evaluation.binary_metrics(
        test_predictions.filter("task = 'high_risk'"), *model_keys
    ).drop("n_rows")
    n_rows = {task: filter_task_examples(examples, task).count() for task in TASKS}
    model_metadata = [
        {"task": task, "model": algorithm, "n_input": n_rows[task]}
        for task, algorithm in COMPARED_MODELS
    ]
    comparison = materialize(
        create_literal_df(features.sparkSession, model_metadata)
        .join(
            evaluation.multiclass_metrics(test_predictions, *model_keys),
            model_keys,
            "left",
        )
        .fillna(0)
        .join(binary_metrics, model_keys, "left")
        .selectExpr(
            *model_keys,
            "bigint(n_input) AS n_rows",
            "n_rows AS n_test",
            *(
                "accuracy",
                "weighted_f1",
                "macro_precision",
                "macro_recall",
                "roc_auc",
                "pr_auc",
            ),
            *(
                f"if(task = 'high_risk', zeroifnull({name}), NULL) AS {name}"
                for name in ("f1", "high_risk_recall")
            ),
        )
    )
    write_csv_report(comparison, f"{output_dir}/comparison", *model_keys)
    return finish_job("compare-models", comparison)


def prediction_map(
    spark: SparkSession,
    model_path: str,
    csv_path: str,
    boundary_dir: str,
    output_dir: str,
    state: str = DEFAULT_STATE,
    year: int = DEFAULT_YEAR,
) -> JobResult:
    """Score one state and year of raw exports with a saved high-risk model, and map the results by county.

    In the scored output, accidents outside all of the state's counties have a null ``geoid``.
    """
    model = _load_high_risk_model(spark, model_path)
    exports = cast_records(read_exports(spark, csv_path).filter(col("state") == state))
    features = derive_features(
        clean(materialize(exports.filter(F.year("start_time") == year)))
    )
    state_boundary = read_states(spark, boundary_dir).filter(col("stusps") == state)
    counties = read_counties(spark, boundary_dir).join(
        state_boundary, "statefp", "semi"
    )
    predictions = model.predict(features, "id", "high_risk", *POINT_COLUMNS)
    scored = write_table(
        county_index(counties).join(predictions, "left"), f"{output_dir}/scored"
    )

    rate_sources = {"observed_rate": "high_risk", "predicted_rate": "score"}
    county_aggregates = scored.groupBy("geoid").agg(
        count("*").alias("n_accidents"),
        *(avg(source_col).alias(name) for name, source_col in rate_sources.items()),
    )
    county_metrics = materialize(
        counties.select(geoid(), col("name").alias("county_name"))
        .join(county_aggregates, "geoid", "left")
        .fillna(0, "n_accidents")
        .withColumn("enough_data", col("n_accidents") >= MIN_ACCIDENTS_FOR_RATE)
    )
    masked_metrics = county_metrics.withColumns(
        {name: when(col("enough_data"), col(name)) for name in rate_sources}
    )
    write_lines(
        with_geojson(masked_metrics, county_shapes(counties), DISPLAY_TOLERANCE),
        "feature_json",
        f"{output_dir}/map",
    )
    return finish_job(
        "prediction-map",
        county_metrics,
        state=state,
        year=year,
        n_scored=scored.count(),
    )
