"""Resample a corpus to match target domain weights using probabilistic domain labels.

A naive Bayes classifier assigns each document a posterior over the domains, and the document's tokens are attributed to
the domains proportionally. Projected gradient descent then finds per-document sampling rates, within the allowed range,
that bring each domain's expected token count as close to its target as possible in the least-squares sense.

Everything runs as native DataFrame operations, with no Python workers. Tokens are words delimited by ASCII whitespace.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode_outer,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from blackspot.llm.joins import (
    ROW_KEY,
    select_with_row_key,
    unwrap_document,
    join_document_results,
)
from blackspot.workspace import prepare_join_lookup, materialize

# The rate expression grows with every step, so materialize the rates at this interval to truncate the query plan.
_CHECKPOINT_INTERVAL = 8


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over hashed words. ``likelihoods`` holds the log-likelihoods per observed ``bucket``."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    likelihoods: DataFrame
    n_buckets: int

    @classmethod
    def fit(
        cls,
        labeled_df: DataFrame,
        domains: Sequence[str],
        examples_per_domain: int = 5_000,
        n_buckets: int = 2**16,
    ) -> "DomainClassifier":
        """Train to predict ``domain`` from ``text`` on about ``examples_per_domain`` hash-sampled rows per domain.

        Rows with a null or unlisted domain are ignored. A listed domain with no rows is never predicted, unless all
        domains are empty, in which case the prior is uniform.
        """
        domains = tuple(domains)
        domain_filters = [col("domain") == domain for domain in domains]
        row_counts = labeled_df.agg(*map(count_if, domain_filters)).first()
        fractions = [
            when(cond, examples_per_domain / max(n, 1))
            for cond, n in zip(domain_filters, row_counts)
        ]
        sample = labeled_df.filter(
            _deterministic_uniform(col("text")) < coalesce(*fractions)
        )
        words = sample.select("domain", explode(_words("text")).alias("word")).filter(
            "word != ''"
        )
        domain_columns = [f"in_{i}" for i in range(len(domains))]
        count_exprs = (
            count_if(cond).alias(name)
            for cond, name in zip(domain_filters, domain_columns)
        )
        counts = materialize(words.groupBy(_bucket(n_buckets)).agg(*count_exprs))
        vocab_size, *totals = counts.agg(
            count("*"), *(zeroifnull(F.sum(name)) for name in domain_columns)
        ).first()
        log_probs = {
            name: log((col(name) + 1) / max(total + vocab_size, 1))
            for name, total in zip(domain_columns, totals)
        }
        log_priors = tuple(
            math.log(n) if n else -math.inf if any(row_counts) else 0.0
            for n in row_counts
        )
        return cls(
            domains,
            log_priors,
            prepare_join_lookup(
                counts.withColumns(log_probs), lit(64 + 8 * len(domains))
            ),
            n_buckets,
        )

    def posteriors(
        self, documents: DataFrame, max_effective_words: int = 16
    ) -> DataFrame:
        """Return each distinct row's key, ``doc_id``, ``n_rows`` (occurrence count), ``n_tokens`` and ``posterior``.

        Words are far from independent, so naive Bayes is overconfident even on text split evenly between two domains.
        To compensate, all words are scored but their total weight is capped at ``max_effective_words``. A text with
        only unseen words gets the prior.
        """
        domain_columns = [name for name in self.likelihoods.columns if name != "bucket"]
        words = select_with_row_key(documents, "doc_id", "text").select(
            *ROW_KEY, "doc_id", posexplode_outer(_words("text")).alias("place", "word")
        )
        document_totals = (
            words.withColumn("bucket", when(col("word") != "", _bucket(self.n_buckets)))
            .join(self.likelihoods, "bucket", "left")
            .groupBy(*ROW_KEY, "doc_id")
            .agg(
                count_if(zeroifnull("place") == 0).alias("n_rows"),
                count("bucket").alias("n_words"),
                *(zeroifnull(F.sum(name)).alias(name) for name in domain_columns),
            )
        )
        weight = max_effective_words / greatest(
            col("n_words"), col("n_rows") * max_effective_words
        )
        scores = array(
            *(
                prior + weight * col(name)
                for prior, name in zip(self.log_priors, domain_columns)
            )
        )
        return (
            document_totals.withColumn("scores", scores)
            .withColumn(
                "odds",
                transform("scores", lambda score: exp(score - array_max("scores"))),
            )
            .withColumn(
                "all_odds",
                aggregate("odds", lit(0.0), lambda total, odds: total + odds),
            )
            .withColumn(
                "posterior", transform("odds", lambda odds: odds / col("all_odds"))
            )
            .select(
                *ROW_KEY,
                "doc_id",
                "n_rows",
                expr("n_words div n_rows").alias("n_tokens"),
                "posterior",
            )
        )


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the available, target and expected token counts for each domain."""

    rates: DataFrame
    available: dict[str, float]
    targets: dict[str, float]
    expected: dict[str, float]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        classifier: DomainClassifier,
        weights: Mapping[str, float],
        size: float = 1.0,
        max_rate: float = 4.0,
        tolerance: float = 1e-4,
        max_steps: int = 64,
    ) -> "Mixture":
        """Fit rates in ``[0, max_rate]`` that allocate ``size`` times the corpus token count according to ``weights``.

        The loss sums each domain's squared residual divided by its available tokens. With rates weighted by token
        count, a document's descent direction is the posterior mean of the relative residuals, and a step size of 1
        cannot overshoot. Each step runs one aggregation over all documents. The fit converges when no domain's total
        changes by more than ``tolerance`` times the corpus token count. Compare :attr:`expected` with :attr:`targets`
        to check whether the targets were met.

        A domain missing from ``weights`` has a target of 0. Null or blank text has no tokens and gets a rate of 0.
        """
        domains = classifier.domains
        if (
            set(weights) - set(domains)
            or min(weights.values(), default=0) < 0
            or not sum(weights.values()) > 0
        ):
            raise ValueError(
                f"weights must be nonnegative, not all 0, and name only the domains {domains}"
            )
        initial_rate = when(col("n_tokens") > 0, float(min(size, max_rate))).otherwise(
            0.0
        )
        rates = materialize(
            classifier.posteriors(documents).withColumn("rate", initial_rate)
        )
        available = _expected_domain_tokens(rates, lit(1.0), len(domains))
        targets = [
            size * sum(available) * weights.get(domain, 0) / sum(weights.values())
            for domain in domains
        ]
        expected = [min(size, max_rate) * tokens for tokens in available]
        for step in range(1, max_steps + 1):
            residuals = [
                (target - curr) / max(tokens, 1)
                for target, curr, tokens in zip(targets, expected, available)
            ]
            rate_delta = sum(
                col("posterior")[i] * residual for i, residual in enumerate(residuals)
            )
            projected = least(
                greatest(col("rate") + rate_delta, lit(0.0)), lit(float(max_rate))
            )
            rates = rates.withColumn(
                "rate", when(col("n_tokens") > 0, projected).otherwise(0.0)
            )
            if step % _CHECKPOINT_INTERVAL == 0:
                rates = materialize(rates)
            prev_expected, expected = expected, _expected_domain_tokens(
                rates, col("rate"), len(domains)
            )
            if max(
                abs(curr - prev) for curr, prev in zip(expected, prev_expected)
            ) <= tolerance * sum(available):
                break
        return cls(
            rates,
            *(dict(zip(domains, tokens)) for tokens in (available, targets, expected)),
        )

    def decisions(self, seed: int = 0) -> DataFrame:
        """Return the sampling decision for each row of the corpus.

        The columns are ``doc_id``, ``n_tokens``, the most likely ``domain`` (ties go to the first listed),
        ``posterior`` in domain order, ``rate``, and the number of ``copies`` that :meth:`sample` emits.
        """
        argmax_position = array_position("posterior", array_max("posterior")).cast(
            "int"
        )
        domain = element_at(lit(list(self.targets)), argmax_position)
        rows = self.rates.withColumn("row", explode(sequence(lit(1), "n_rows")))
        return rows.select(
            "doc_id",
            "n_tokens",
            domain.alias("domain"),
            "posterior",
            "rate",
            _sample_copy_count(seed),
        )

    def sample(self, documents: DataFrame, seed: int = 0) -> DataFrame:
        """Resample the documents used for fitting according to their rates, leaving all columns unchanged.

        The fractional part of a rate is the probability of one extra copy. The draw is derived from the row's hash,
        so duplicate rows get the same draw.
        """
        copy_overrides = materialize(
            self.rates.select(*ROW_KEY, _sample_copy_count(seed)).filter("copies != 1")
        )
        repeats = array_repeat(lit(True), coalesce("copies", lit(1)))
        return unwrap_document(
            join_document_results(documents, copy_overrides).withColumn(
                "copy", explode(repeats)
            )
        )


def _expected_domain_tokens(
    rates: DataFrame, rate: Column, n_domains: int
) -> list[float]:
    tokens = rate * col("n_tokens") * col("n_rows")
    return list(
        rates.agg(
            *(zeroifnull(F.sum(tokens * col("posterior")[i])) for i in range(n_domains))
        ).first()
    )


def _sample_copy_count(seed: int) -> Column:
    return (
        floor(col("rate") + _deterministic_uniform(lit(seed), *map(col, ROW_KEY)))
        .cast("int")
        .alias("copies")
    )


def _deterministic_uniform(*columns: Column) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 24) / 2**40


def _words(text_column: str) -> Column:
    """Split text on ASCII whitespace, producing empty strings between consecutive delimiters.

    Whitespace is normalized to spaces first because a single-character split bypasses the regex engine.
    """
    return split(regexp_replace(text_column, "[\t-\r]", " "), " ")


def _bucket(n_buckets: int) -> Column:
    return pmod(F.hash("word"), lit(n_buckets)).alias("bucket")
