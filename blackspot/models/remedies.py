"""Class imbalance strategies. Each is derived from the training data and saved with the model."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from blackspot.models.classifiers import TASKS, RiskModel, filter_task_examples
from blackspot.models.encoding import FeatureEncoder
from blackspot.models.evaluation import threshold_sweep
from blackspot.operators.sampling import with_balanced_sample, with_class_weight

IMBALANCE_STRATEGIES = ("none", "weighted", "undersampled", "threshold")


def fit_with_imbalance_strategy(
    df: DataFrame,
    task: str,
    algorithm: str,
    strategy: str,
    encoder: FeatureEncoder | None = None,
) -> RiskModel:
    """Fit a model with no adjustment, class weights, undersampling or (high risk only) threshold tuning.

    Pass an ``encoder`` already fitted on ``df`` to avoid refitting it. Undersampling always fits a new encoder.
    """
    if strategy not in IMBALANCE_STRATEGIES or (
        strategy == "threshold" and task != "high_risk"
    ):
        raise ValueError(
            f"the remedy must be one of {', '.join(IMBALANCE_STRATEGIES)}, and the last needs the task high_risk"
        )
    df = filter_task_examples(df, task)
    label = col(TASKS[task].label)
    if strategy == "weighted":
        model = RiskModel.fit(
            with_class_weight(df, label),
            task,
            algorithm,
            encoder=encoder,
            weightCol="weight",
        )
    elif strategy == "undersampled":
        model = RiskModel.fit(
            with_balanced_sample(df, label).filter("sampled"), task, algorithm
        )
    else:
        model = RiskModel.fit(df, task, algorithm, encoder=encoder)
    return (
        tune_cutoff(model, df)
        if strategy == "threshold"
        else replace(model, remedy=strategy)
    )


def tune_cutoff(model: RiskModel, df: DataFrame) -> RiskModel:
    """Return the high-risk model with the cut-off (1% to 99%) that maximizes F1 on ``df``. Ties go to the lowest."""
    sweep = threshold_sweep(
        model.predict(df.withColumn("task", lit(model.task)), "task", "high_risk"),
        "task",
    )
    (best_pct,) = (
        sweep.filter("cutoff_pct BETWEEN 1 AND 99")
        .selectExpr("max_by(cutoff_pct, (f1, -cutoff_pct))")
        .first()
    )
    return replace(model, remedy="threshold", cutoff=(best_pct or 1) / 100)
