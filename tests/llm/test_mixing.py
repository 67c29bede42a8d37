import random
from collections import Counter

import numpy as np
import pytest

from blackspot.llm import queries
from blackspot.llm.mixing import DomainClassifier, Mixture
from tests.building import make_dataframe
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    documents,
    make_random_text,
    with_conflicting_columns,
    with_edge_case_rows,
)

LABELLED_TEXT_SCHEMA = "text string, domain string"
DOMAINS = ["web", "code", "books"]


def make_domain_text(domain: str, n_words: int, seed: int) -> str:
    return " ".join(
        random.Random(seed).choices(
            f"{make_random_text(30, domain)} {make_random_text(60, 'common')}".split(),
            k=n_words,
        )
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (make_domain_text(domain, 20, seed), domain)
        for domain in DOMAINS
        for seed in range(12)
    ]
    return DomainClassifier.fit(
        make_dataframe(
            spark,
            [*rows, (None, "web"), ("x", None), ("y", "other")],
            LABELLED_TEXT_SCHEMA,
        ),
        DOMAINS,
    )


@pytest.fixture(scope="module")
def rows():
    texts = [
        make_domain_text(
            DOMAINS[(seed % 10 > 5) + (seed % 10 > 8)], 2 + seed % 30, seed
        )
        for seed in range(3000)
    ]
    return with_edge_case_rows([*texts, make_domain_text("web", 500, 1)])


def test_expected_and_sampled_token_counts_match_targets(spark, classifier, rows):
    df = with_conflicting_columns(documents(spark, rows))
    mixture = Mixture.fit(
        df, classifier, {"web": 3, "code": 4, "books": 3}, tolerance=1e-6
    )
    decisions = mixture.decisions().collect()
    assert_same_rows(
        [row[:2] for row in decisions],
        [(doc_id, len((text or "").encode().split())) for doc_id, text in rows],
    )

    domain_tokens = np.array(
        [np.multiply(row.posterior, row.n_tokens) for row in decisions]
    )
    rates, copies = np.array([(row.rate, row.copies) for row in decisions]).T
    targets = domain_tokens.sum() * np.array([0.3, 0.4, 0.3])
    assert sum(max(row.posterior) < 0.95 for row in decisions) > 100
    assert (
        rates @ domain_tokens
        == pytest.approx(targets, rel=1e-4)
        == list(mixture.expected.values())
    )
    assert (
        copies @ domain_tokens == pytest.approx(targets, rel=0.06)
        and (np.abs(copies - rates) < 1).all()
    )

    sample_df = mixture.sample(df)
    expected_copies = Counter()
    for row in decisions:
        expected_copies[row.doc_id] += row.copies
    assert (
        sample_df.dtypes == df.dtypes
        and Counter(row.doc_id for row in sample_df.collect()) == +expected_copies
    )
    for step_df in (classifier.posteriors(df), mixture.decisions(), sample_df):
        assert not any(
            keyword in get_physical_plan(step_df)
            for keyword in ("Python", "Arrow", "Pandas")
        )


def test_infeasible_targets_get_closest_rates_within_bounds(spark, classifier, rows):
    mixture = Mixture.fit(
        documents(spark, rows),
        classifier,
        {"code": 1, "books": 9},
        max_rate=2,
        tolerance=1e-5,
    )
    residuals = [
        (mixture.targets[domain] - mixture.expected[domain]) / mixture.available[domain]
        for domain in DOMAINS
    ]
    # At the constrained least-squares optimum, any rate with a nonzero gradient must be at its bound.
    for row in mixture.decisions().where("n_tokens > 0").collect():
        neg_gradient = np.dot(row.posterior, residuals)
        assert 0 <= row.rate <= 2 and (
            abs(neg_gradient) < 0.05 or row.rate == (2 if neg_gradient > 0 else 0)
        )
    assert mixture.expected["books"] == pytest.approx(
        2 * mixture.available["books"], rel=0.03
    )


def test_long_mixed_text_splits_posterior_between_domains(spark, classifier):
    mixed_text = (
        f"{make_domain_text('web', 50_000, 1)} {make_domain_text('code', 50_000, 1)}"
    )
    result = classifier.posteriors(documents(spark, [(1, mixed_text)])).first()
    assert result.n_tokens == 100_000 and result.posterior == pytest.approx(
        [0.5, 0.5, 0], abs=0.1
    )


def test_handles_empty_inputs_and_rejects_invalid_weights(spark):
    untrained_classifier = DomainClassifier.fit(
        make_dataframe(spark, [], LABELLED_TEXT_SCHEMA), ["a", "b"]
    )
    decisions_df = Mixture.fit(
        documents(spark, [(1, "some text"), (2, None)]),
        untrained_classifier,
        {"a": 1, "b": 1},
    ).decisions()
    assert_same_rows(
        decisions_df, [(1, 2, "a", [0.5, 0.5], 1.0, 1), (2, 0, "a", [0.5, 0.5], 0.0, 0)]
    )
    assert (
        Mixture.fit(documents(spark, []), untrained_classifier, {"a": 1})
        .decisions()
        .collect()
        == []
    )
    with pytest.raises(ValueError, match="weights must"):
        Mixture.fit(documents(spark, []), untrained_classifier, {"c": 1})


def test_mixing_rates_query_matches_target_language_weights(spark, sample_dir):
    languages_df = queries.read(spark, sample_dir, "documents").select("doc_id", "lang")
    rates = (
        queries.mixing_rates(spark, sample_dir).join(languages_df, "doc_id").toPandas()
    )
    shares = (rates.rate * rates.n_tokens).groupby(
        rates.lang
    ).sum() / rates.n_tokens.sum()
    assert (rates.domain == rates.lang).mean() > 0.95
    assert shares.to_dict() == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.01)
