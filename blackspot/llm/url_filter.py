"""URL filtering that allows or blocks pages by manual rules, falling back to a trained model."""

import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from blackspot.llm.ngrams import (
    NgramModel,
    NgramSpace,
    to_text_fields,
    count_features,
    fit_logistic,
)
from blackspot.workspace import materialize

ALLOW, BLOCK = "allow", "block"
# Host and path have separate features because a word is a stronger signal in the host than in the path.
FEATURE_SPACE = NgramSpace(sizes=(3, 4, 5), bits=18, n_fields=2)
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``. Empty if missing."""
    return translate(_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``. Empty if missing."""
    return _url_part(url, 2)


def fit_url_model(
    labelled_urls: DataFrame, max_examples: int = 100_000, penalty: float = 1.0
) -> NgramModel:
    """Fit a logistic regression that predicts ``blocked`` from hashed character n-grams of the ``url`` host and path.

    At most ``max_examples`` distinct rows are sampled by hash. Unlabelled rows are ignored. With only one class the
    model always predicts that class, and with no labels it blocks nothing.
    """
    examples = materialize(
        labelled_urls.select(
            "url", col("blocked").cast("boolean").cast("int").alias("label")
        )
        .filter(col("label").isNotNull())
        .distinct()
        .orderBy(xxhash64("url"), "url", "label")
        .limit(max_examples)
        .select("label", to_text_fields(url_host(col("url")), url_path(col("url"))))
    )
    return fit_logistic(
        examples,
        FEATURE_SPACE,
        count_features(examples, FEATURE_SPACE).withColumn("scale", lit(1.0)),
        penalty,
    )


def classify_urls(
    pages: DataFrame,
    model: NgramModel,
    rules: Iterable[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_chance`` for each ``url``, without a shuffle.

    The longest matching rule applies, and block rules take precedence on ties. If no rule matches, ``rule`` is null
    and the URL is blocked when ``block_chance >= threshold``. Rules are inlined into the query plan, so they suit a
    short list of exceptions; a long blocklist is better used as training labels for the model.

    A URL that is null or has no ``://`` is scored with an empty host and path. Every row is classified, including
    duplicates. Other columns pass through; existing columns with the same names as the new ones are overwritten.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    if invalid_verdicts := {rule.verdict for rule in sorted_rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule must {ALLOW} or {BLOCK}, not {sorted(invalid_verdicts)}"
        )
    host, path = col("host"), col("path")
    conditions = [
        ((host == rule.host) | host.endswith(f".{rule.host}"))
        & path.startswith(rule.path)
        for rule in sorted_rules
    ]
    model_verdict = when(col("block_chance") >= threshold, BLOCK).otherwise(ALLOW)
    no_rule = lit(None).cast("string")
    return (
        pages.withColumns({"host": url_host(col("url")), "path": url_path(col("url"))})
        .withColumn("block_chance", model.chance(to_text_fields(host, path)))
        .withColumn(
            "rule",
            coalesce(
                *(
                    when(cond, rule.name)
                    for cond, rule in zip(conditions, sorted_rules)
                ),
                no_rule,
            ),
        )
        .withColumn(
            "verdict",
            coalesce(
                *(
                    when(cond, rule.verdict)
                    for cond, rule in zip(conditions, sorted_rules)
                ),
                model_verdict,
            ),
        )
    )


def _url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, group), lit(""))
