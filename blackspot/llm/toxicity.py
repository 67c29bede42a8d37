"""Toxicity scoring with character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

The ratios favour discriminative n-grams in the linear model: with uniform regularization, an n-gram that is far more
common in toxic texts can get a large weight for a small penalty. Features are binary (presence only), so a toxic
phrase isn't diluted in a long text.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, log, xxhash64

from blackspot.llm.ngrams import (
    NgramModel,
    NgramSpace,
    to_text_fields,
    count_features,
    count_labels,
    fit_logistic,
)
from blackspot.workspace import materialize

FEATURE_SPACE = NgramSpace(sizes=(3, 4, 5, 6, 7), bits=23)
THRESHOLD = 0.3


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_features: int = 8192,
    penalty: float = 1.0,
) -> NgramModel:
    """Train a model to predict ``labels.toxic`` (0 or 1) from the documents' ``text``, joined on ``doc_id``.

    At most ``max_examples`` labelled ids are sampled by hash, which also bounds the size of the only broadcast. The
    model keeps the top ``max_features`` n-grams by G statistic, among those whose association with the label is
    statistically significant for the sample size.

    Null labels and labels with a null or unmatched id are ignored. An id with conflicting labels is treated as toxic.
    With only one class the model always predicts that class, and with no labels it predicts nothing as toxic.
    """
    sample = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max((col("toxic").cast("int") != 0).cast("int")).alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = documents.select("doc_id", to_text_fields(col("text")))
    examples = materialize(
        texts.join(broadcast(sample), "doc_id").select("label", "fields")
    )
    n_positive, n_negative = count_labels(examples)
    g_statistic = _g_statistic(n_positive, n_negative)
    vocabulary = (
        count_features(examples, FEATURE_SPACE)
        .filter(g_statistic > 2 * math.log(n_positive + n_negative + 1))
        .orderBy(g_statistic.desc(), "feature")
        .limit(max_features)
        .withColumn("scale", _log_count_ratio(n_positive, n_negative))
    )
    return fit_logistic(examples, FEATURE_SPACE, vocabulary, penalty)


def score_toxicity(
    documents: DataFrame, model: NgramModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the toxicity probability of the full ``text``, and ``predicted``: 1 if >= ``threshold``, else 0.

    The score depends only on the text. Null or empty text is scored as having no known n-grams. Every row is scored,
    including duplicates. Other columns pass through; existing ``score`` and ``predicted`` columns are overwritten.
    """
    scored = documents.withColumn("score", model.chance(to_text_fields(col("text"))))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: NgramModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` predicts to be toxic, leaving all columns unchanged."""
    return documents.filter(model.chance(to_text_fields(col("text"))) < threshold)


def _log_count_ratio(n_positive: int, n_negative: int) -> Column:
    """Return the log ratio of a feature's rates in toxic and non-toxic texts, smoothed by a total pseudocount of 2."""
    smoothing = 2 / max(n_positive + n_negative, 1)
    positive_rate = col("positives") / max(n_positive, 1) + smoothing
    negative_rate = col("negatives") / max(n_negative, 1) + smoothing
    return log(positive_rate / negative_rate)


def _g_statistic(n_positive: int, n_negative: int) -> Column:
    """Return the likelihood-ratio test statistic for independence of a feature and the label (Dunning, 1993)."""

    def sum_xlogx(*counts: Column) -> Column:
        return sum(count * log(greatest(count, lit(1))) for count in counts)

    positives = col("positives")
    negatives = col("negatives")
    total = lit(n_positive + n_negative)
    cells = sum_xlogx(
        positives, negatives, n_positive - positives, n_negative - negatives, total
    )
    margins = sum_xlogx(
        positives + negatives,
        total - positives - negatives,
        lit(n_positive),
        lit(n_negative),
    )
    return 2 * (cells - margins)
