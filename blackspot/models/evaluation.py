"""Exact classification metrics grouped by arbitrary keys, such as model, or model and state.

Scored rows have ``high_risk`` (0 or 1) and ``score``. Classified rows have ``actual`` and ``predicted``.
Rows are pre-aggregated by distinct score or class pair, and all metrics are derived from those counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    row_number,
    try_divide,
    when,
)

from blackspot.functions.measures import (
    is_high_risk,
    ratio_or_zero,
    sum_aggs,
    suppress_small_sample,
)
from blackspot.models.classifiers import ALERT_CUTOFF
from blackspot.operators.running import with_running_sums

_LOG_ENTRY_KEY = ("accident_id", "model_name")


def extract_logged_scores(scoring_log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated scored rows for log entries that have a score and a known outcome."""
    high_risk = is_high_risk(col("severity")).cast("int").alias("high_risk")
    valid = scoring_log.filter(
        "severity IS NOT NULL AND risk_score IS NOT NULL AND NOT isnan(risk_score)"
    )
    return valid.select(
        *_LOG_ENTRY_KEY, *columns, high_risk, col("risk_score").alias("score")
    ).distinct()


def extract_logged_severities(scoring_log: DataFrame) -> DataFrame:
    """Return deduplicated classified rows for log entries with valid actual and predicted severities."""
    valid = scoring_log.filter(
        "severity BETWEEN 1 AND 4 AND predicted_severity BETWEEN 1 AND 4"
    )
    return valid.selectExpr(
        *_LOG_ENTRY_KEY, "severity AS actual", "predicted_severity AS predicted"
    ).distinct()


def precision_recall_f1() -> dict[str, Column]:
    """Build precision, recall and F1 expressions from ``tp``, ``fp`` and ``fn``. A zero denominator gives 0."""
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def threshold_sweep(scored: DataFrame, *keys: str) -> DataFrame:
    """Evaluate ``score > cutoff`` at each cut-off from 0% to 100%. ``is_best`` marks the highest F1."""
    # Compare directly with the nearest cut-off so floating-point error doesn't put a score such as 0.07 above 7%.
    n_cutoffs_below = expr(
        "int(rint(score * 100)) + int(score > rint(score * 100) / 100) AS n_cutoffs_below"
    )
    f1_window = Window.partitionBy(*keys).orderBy(desc("f1"), "cutoff_pct")
    return (
        scored.groupBy(*keys, n_cutoffs_below)
        .agg(
            expr("sum(high_risk) AS positives"), expr("sum(1 - high_risk) AS negatives")
        )
        .withColumn("cutoff_pct", expr("explode(sequence(0, 100))"))
        .groupBy(*keys, "cutoff_pct")
        .agg(
            expr("sum(if(cutoff_pct < n_cutoffs_below, positives, 0)) AS tp"),
            expr("sum(if(cutoff_pct < n_cutoffs_below, negatives, 0)) AS fp"),
            expr("sum(if(cutoff_pct < n_cutoffs_below, 0, positives)) AS fn"),
            expr("sum(if(cutoff_pct < n_cutoffs_below, 0, negatives)) AS tn"),
        )
        .withColumns(precision_recall_f1())
        .withColumn("is_best", row_number().over(f1_window) == 1)
    )


def binary_metrics(scored: DataFrame, *keys: str) -> DataFrame:
    """Compute unbinned ROC-AUC and PR-AUC, plus recall and F1 at the alert cut-off."""
    score_counts = scored.groupBy(*keys, "score").agg(
        F.sum("high_risk").alias("hits"), count("*").alias("n")
    )
    curve = with_running_sums(score_counts, keys, desc("score"), ["hits", "n"])
    precision = "hits_so_far / n_so_far"
    previous_precision = (
        f"coalesce(try_divide(hits_so_far - hits, n_so_far - n), {precision})"
    )
    cutoff_metrics = precision_recall_f1()
    return (
        curve.groupBy(*keys)
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum("hits").alias("n_positive"),
            expr("sum((n - hits) * (hits_so_far - hits / 2)) AS pairs_in_order"),
            expr(
                f"sum(hits * ({precision} + {previous_precision}) / 2) AS precision_sum"
            ),
            expr(f"sum(if(score > {ALERT_CUTOFF}, hits, 0)) AS tp"),
            expr(f"sum(if(score > {ALERT_CUTOFF}, n - hits, 0)) AS fp"),
            expr(f"sum(if(score > {ALERT_CUTOFF}, 0, hits)) AS fn"),
        )
        .select(
            *keys,
            "n_rows",
            "n_positive",
            expr(
                "try_divide(pairs_in_order, double(n_positive) * (n_rows - n_positive)) AS roc_auc"
            ),
            expr("try_divide(precision_sum, n_positive) AS pr_auc"),
            cutoff_metrics["recall"].alias("high_risk_recall"),
            cutoff_metrics["f1"].alias("f1"),
        )
    )


def segment_metrics(scored: DataFrame, *keys: str) -> DataFrame:
    """Compute ROC-AUC and recall per segment. Both are null if the segment is too small or has no positives."""
    recall = when(col("n_positive") > 0, col("high_risk_recall"))
    return binary_metrics(scored, *keys).select(
        *keys,
        "n_rows",
        "n_positive",
        suppress_small_sample(col("roc_auc"), col("n_rows")).alias("roc_auc"),
        suppress_small_sample(recall, col("n_rows")).alias("high_risk_recall"),
    )


def calibration(scored: DataFrame, *keys: str) -> DataFrame:
    """Compute the mean score, observed rate and Brier score for each of ten equal-width score bins."""
    score_bin = expr(
        "least(int(rint(score * 10)) - int(score < rint(score * 10) / 10), 9) AS score_bin"
    )
    return scored.groupBy(*keys, score_bin).agg(
        count("*").alias("n_rows"),
        avg("score").alias("mean_score"),
        avg("high_risk").alias("observed_rate"),
        expr("avg((score - high_risk) * (score - high_risk)) AS brier"),
    )


def _confusion_counts(classified: DataFrame, keys: Sequence[str]) -> DataFrame:
    return classified.groupBy(*keys, "actual", "predicted").agg(count("*").alias("n"))


def confusion_matrix(
    classified: DataFrame, classes: Sequence[int], *keys: str
) -> DataFrame:
    """Build a dense confusion matrix per group, including each cell's share of its actual class."""
    exploded_classes = explode(lit(list(classes)))
    return (
        _confusion_counts(classified, keys)
        .withColumn("row", exploded_classes)
        .withColumn("column", exploded_classes)
        .groupBy(*keys, col("row").alias("actual"), col("column").alias("predicted"))
        .agg(expr("sum(if(actual = row AND predicted = column, n, 0)) AS n_rows"))
        .withColumn(
            "share_of_true",
            try_divide(
                "n_rows", F.sum("n_rows").over(Window.partitionBy(*keys, "actual"))
            ),
        )
    )


def multiclass_metrics(classified: DataFrame, *keys: str) -> DataFrame:
    """Compute accuracy, plus macro and weighted precision, recall and F1 over all actual or predicted classes."""
    # Each pair is a TP or FN for its actual class. A misclassification is also an FP for the predicted class.
    per_class = (
        _confusion_counts(classified, keys)
        .withColumn("wrong", expr("if(actual = predicted, 0, n)"))
        .selectExpr(
            *keys,
            "stack(2, actual, n - wrong, 0L, wrong, predicted, 0L, wrong, 0L) AS (class, tp, fp, fn)",
        )
        .groupBy(*keys, "class")
        .agg(*sum_aggs("tp", "fp", "fn"))
    )
    support = col("tp") + col("fn")
    metrics = precision_recall_f1()
    return per_class.groupBy(*keys).agg(
        F.sum(support).alias("n_rows"),
        (F.sum("tp") / F.sum(support)).alias("accuracy"),
        *(avg(metric).alias(f"macro_{name}") for name, metric in metrics.items()),
        *(
            (F.sum(metric * support) / F.sum(support)).alias(f"weighted_{name}")
            for name, metric in metrics.items()
        ),
    )
