"""Evaluation metrics for the models in the scoring log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from blackspot.models import evaluation
from blackspot.models.classifiers import TASKS
from blackspot.models.evaluation import extract_logged_scores, extract_logged_severities
from blackspot.sources.tables import read_table

_SCORED = """(
    SELECT DISTINCT *, severity >= 3 AS positive
    FROM scoring_log WHERE severity IS NOT NULL AND NOT isnan(risk_score))"""
_CLASSIFIED = """(
    SELECT DISTINCT * FROM scoring_log WHERE severity BETWEEN 1 AND 4 AND predicted_severity BETWEEN 1 AND 4)"""


def _read_scoring_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_log")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each model at every threshold."""
    return evaluation.threshold_sweep(
        extract_logged_scores(_read_scoring_log(spark, data_dir)), "model_name"
    )


THRESHOLD_SWEEP_SQL = f"""
    WITH outcomes AS (
        SELECT model_name, cutoff_pct,
               count(*) FILTER (flagged AND positive) AS tp, count(*) FILTER (flagged AND NOT positive) AS fp,
               count(*) FILTER (NOT flagged AND positive) AS fn, count(*) FILTER (NOT flagged AND NOT positive) AS tn
        FROM (SELECT *, risk_score > cutoff_pct / 100 AS flagged
              FROM (SELECT *, unnest(range(101))::INT AS cutoff_pct FROM {_SCORED}))
        GROUP BY ALL)
    SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
           row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, cutoff_pct) = 1 AS is_best
    FROM outcomes
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's confusion matrix of actual versus predicted severity."""
    predictions = extract_logged_severities(_read_scoring_log(spark, data_dir))
    matrix = evaluation.confusion_matrix(
        predictions, TASKS["severity"].classes, "model_name"
    )
    return matrix.withColumnsRenamed(
        {"actual": "severity", "predicted": "predicted_severity"}
    )


CONFUSION_MATRIX_SQL = f"""
    SELECT model_name, severity, predicted_severity, count(accident_id) AS n_rows,
           n_rows / nullif(sum(n_rows) OVER (PARTITION BY model_name, severity), 0) AS share_of_true
    FROM (SELECT model_name, (cell // 4 + 1)::INT AS severity, (cell % 4 + 1)::INT AS predicted_severity
          FROM (SELECT DISTINCT model_name, unnest(range(16)) AS cell FROM {_CLASSIFIED}))
    LEFT JOIN {_CLASSIFIED} USING (model_name, severity, predicted_severity) GROUP BY 1, 2, 3
"""


def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, plus macro and weighted precision, recall and F1, for each severity model."""
    return evaluation.multiclass_metrics(
        extract_logged_severities(_read_scoring_log(spark, data_dir)), "model_name"
    )


MULTICLASS_METRICS_SQL = f"""
    WITH classes AS (
        SELECT model_name, count(*) FILTER (severity = class) AS n_true,
               count(*) FILTER (predicted_severity = class) AS n_predicted,
               count(*) FILTER (severity = class AND predicted_severity = class) AS n_correct,
               coalesce(n_correct / nullif(n_predicted, 0), 0) AS p, coalesce(n_correct / nullif(n_true, 0), 0) AS r,
               coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
        FROM (SELECT *, unnest(list_distinct([severity, predicted_severity])) AS class FROM {_CLASSIFIED})
        GROUP BY model_name, class)
    SELECT model_name, sum(n_true)::BIGINT AS n_rows, sum(n_correct) / n_rows AS accuracy,
           avg(p) AS macro_precision, avg(r) AS macro_recall, avg(f) AS macro_f1,
           sum(p * n_true) / n_rows AS weighted_precision, sum(r * n_true) / n_rows AS weighted_recall,
           sum(f * n_true) / n_rows AS weighted_f1
    FROM classes GROUP BY model_name
"""


def _ranking_metrics_sql(group_keys: str) -> str:
    """Build SQL for row counts, recall and ROC-AUC per group. ROC-AUC uses the rank sum of the positives."""
    return f"""(
        SELECT {group_keys}, count(*) AS n_rows, count(*) FILTER (positive) AS n_positive,
               (sum(mid_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2)
                   / nullif(n_positive * (n_rows - n_positive), 0) AS roc_auc,
               count(*) FILTER (positive AND risk_score > 0.5) AS tp, count(*) FILTER (risk_score > 0.5) AS n_flagged,
               tp / nullif(n_positive, 0) AS recall
        FROM (SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank FROM {_SCORED}
              WINDOW upward AS (PARTITION BY {group_keys} ORDER BY risk_score))
        GROUP BY {group_keys})"""


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC-AUC, PR-AUC, recall and F1 for each model."""
    return evaluation.binary_metrics(
        extract_logged_scores(_read_scoring_log(spark, data_dir)), "model_name"
    )


BINARY_METRICS_SQL = f"""
    WITH points AS (
        SELECT DISTINCT model_name, risk_score, avg(positive::INT) OVER downward AS p,
               sum(positive::INT) OVER downward / nullif(sum(positive::INT) OVER (PARTITION BY model_name), 0) AS r
        FROM {_SCORED} WINDOW downward AS (PARTITION BY model_name ORDER BY risk_score DESC)),
    areas AS (
        SELECT model_name, sum(area) AS pr_auc
        FROM (SELECT model_name, (r - lag(r, 1, 0) OVER downward) * (p + lag(p, 1, p) OVER downward) / 2 AS area
              FROM points WINDOW downward AS (PARTITION BY model_name ORDER BY risk_score DESC))
        GROUP BY model_name)
    SELECT model_name, n_rows, n_positive, roc_auc, pr_auc, coalesce(recall, 0) AS high_risk_recall,
           coalesce(2 * tp / nullif(n_positive + n_flagged, 0), 0) AS f1
    FROM {_ranking_metrics_sql("model_name")} JOIN areas USING (model_name)
"""


def metrics_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC-AUC and recall per state."""
    return evaluation.segment_metrics(
        extract_logged_scores(_read_scoring_log(spark, data_dir), "state"),
        "model_name",
        "state",
    )


METRICS_BY_STATE_SQL = f"""
    SELECT model_name, state, n_rows, n_positive,
           if(n_rows >= 50, roc_auc, NULL) AS roc_auc, if(n_rows >= 50, recall, NULL) AS high_risk_recall
    FROM {_ranking_metrics_sql("model_name, state")}
"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure calibration by comparing each model's scores with the observed rates, per year."""
    scores = extract_logged_scores(
        _read_scoring_log(spark, data_dir), year("start_time").alias("year")
    )
    return evaluation.calibration(scores, "model_name", "year")


SCORE_CALIBRATION_SQL = f"""
    SELECT model_name, year(start_time)::INT AS year,
           len([i FOR i IN range(1, 10) IF i / 10 <= risk_score])::INT AS score_bin,
           count(*) AS n_rows, avg(risk_score) AS mean_score, avg(positive::INT) AS observed_rate,
           avg((risk_score - positive::INT) ^ 2) AS brier
    FROM {_SCORED} GROUP BY 1, 2, 3
"""
