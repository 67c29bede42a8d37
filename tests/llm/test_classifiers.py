"""Tests for the toxicity and URL filters. The insults and sites used here are synthetic."""

import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit, pmod, spark_partition_id, zeroifnull

from blackspot.llm import ngrams, queries
from blackspot.llm.toxicity import (
    FEATURE_SPACE,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from blackspot.llm.url_filter import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls
from tests.building import make_dataframe
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    roc_auc,
    get_shuffle_row_counts,
)
from tests.llm.corpora import (
    documents,
    make_random_text,
    with_conflicting_columns,
    with_edge_case_rows,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
URL_SCHEMA = "url string, blocked boolean"


def make_toxic_text(seed: int) -> str:
    return f"{make_random_text(20, seed)} {('Nincompoop', 'dünderhead')[seed % 2]} {make_random_text(20, -seed)}"


@pytest.fixture(scope="module")
def toxicity(spark):
    rows = [
        (
            doc_id,
            (
                make_toxic_text(doc_id)
                if doc_id % 5 == 0
                else make_random_text(40, doc_id)
            ),
        )
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (None, 1),
        (1, None),
        (5, 0),
        (999, 1),
    ]
    return fit_toxicity(
        with_conflicting_columns(documents(spark, rows)),
        make_dataframe(spark, labels, LABEL_SCHEMA),
    )


def test_ngrams_cover_each_text_without_crossing_boundaries(monkeypatch):
    monkeypatch.setattr(ngrams, "_CHARS_AT_ONCE", 50)
    texts = ["", "ab", "ÄB", make_random_text(40, 1), "x", "🚗" * 70]
    batches = ngrams.NgramSpace((3, 5), 30).occurrences(
        pa.array([[text.encode()] for text in texts])
    )
    counts = [
        int((row_indices == row).sum())
        for n_rows, row_indices, _ in batches
        for row in range(n_rows)
    ]
    padded = [f" {text.lower()} " for text in texts]
    assert counts == [
        len({text[pos : pos + n] for n in (3, 5) for pos in range(len(text) - n + 1)})
        for text in padded
    ]


@pytest.mark.parametrize(
    "space",
    [
        FEATURE_SPACE,
        ngrams.NgramSpace((3, 4), 16, n_fields=2),
        ngrams.NgramSpace((3,), 4),
    ],
)
def test_feature_counts_are_exact_for_edge_case_and_duplicate_texts(spark, space):
    rows = with_edge_case_rows(
        [make_random_text(40_000, 1), *[make_toxic_text(2)] * 50]
    )
    label = zeroifnull(pmod("doc_id", lit(2))).cast("int").alias("label")
    examples_df = documents(spark, rows).select(
        label, ngrams.to_text_fields(*[col("text")] * space.n_fields)
    )
    expected = Counter()
    for example in examples_df.collect():
        ((_, _, features),) = space.occurrences(pa.array([example.fields]))
        expected.update((feature, example.label) for feature in features.tolist())
    features = sorted({feature for feature, _ in expected})
    counts_df = ngrams.count_features(examples_df, space)
    assert counts_df.dtypes == [
        ("feature", "bigint"),
        ("positives", "bigint"),
        ("negatives", "bigint"),
    ]
    assert sorted(counts_df.collect()) == [
        (feature, expected[feature, 1], expected[feature, 0]) for feature in features
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_has_no_features(spark, texts):
    examples_df = documents(spark, enumerate(texts)).select(
        lit(1).alias("label"), ngrams.to_text_fields(col("text"))
    )
    assert ngrams.count_features(examples_df, FEATURE_SPACE).collect() == []


def test_count_features_uses_one_compact_shuffle_and_small_partitions(spark):
    df = documents(
        spark, [(doc_id, make_random_text(500, doc_id)) for doc_id in range(30)]
    )
    examples_df = df.select(
        expr("int(doc_id % 2) AS label"), ngrams.to_text_fields(col("text"))
    )
    counts_df = ngrams.count_features(examples_df, FEATURE_SPACE).withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = Counter(counts_df.toArrow()["task"].to_pylist())
    (n_shuffled,) = get_shuffle_row_counts(counts_df)
    assert 0 < n_shuffled < partition_sizes.total() / 10
    assert max(partition_sizes.values()) < partition_sizes.total() / 50


def test_detects_single_insult_at_end_of_long_text(spark, toxicity):
    long_text = " ".join([make_random_text(50, 7)] * 2000)
    rows = with_edge_case_rows(
        [f"{long_text} NINCOMPOOP", make_toxic_text(1001), long_text]
    )
    scored = score_toxicity(documents(spark, rows), toxicity).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert {row.doc_id for row in scored if row.predicted} == {0, 1}
    assert len({row.score for row in scored if not row.text}) == 1


def test_drop_toxic_preserves_clean_rows_without_shuffle(spark, toxicity):
    df = with_conflicting_columns(
        documents(spark, with_edge_case_rows([make_toxic_text(1001)]))
    )
    assert_same_rows(drop_toxic(df, toxicity), df.where("doc_id IS DISTINCT FROM 0"))
    assert "Exchange" not in get_physical_plan(drop_toxic(df, toxicity))
    assert score_toxicity(df, toxicity).where("predicted = 1").count() == 1
    assert score_toxicity(documents(spark, []), toxicity).collect() == []


def test_save_load_round_trip_preserves_scores(spark, toxicity, tmp_path):
    df = documents(spark, with_edge_case_rows([make_toxic_text(1001)]))
    for name, model in {
        "fitted": toxicity,
        "blank": fit_toxicity(df, make_dataframe(spark, [], LABEL_SCHEMA)),
    }.items():
        model.save(spark, str(tmp_path / name))
        loaded = ngrams.NgramModel.load(spark, str(tmp_path / name))
        assert_same_rows(score_toxicity(df, loaded), score_toxicity(df, model))


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([0, 0], 0), ([1, 1], 1), ([0, 1], 0.5)]
)
def test_uninformative_training_data_gives_constant_score(spark, labels, score):
    df = documents(spark, [(0, None), (1, "")])
    model = fit_toxicity(df, make_dataframe(spark, enumerate(labels), LABEL_SCHEMA))
    assert [row.score for row in score_toxicity(df, model).collect()] == [score, score]


def test_toxicity_metrics_on_held_out_documents(spark, large_sample_dir):
    scores = queries.toxicity_scores(spark, large_sample_dir).toPandas()
    assert (
        scores.held_out
        == [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores.doc_id]
    ).all()
    assert (scores.predicted == (scores.score >= 0.3)).all()
    holdout = scores[scores.held_out].merge(
        queries.read(spark, large_sample_dir, "labels").toPandas()
    )
    assert roc_auc(holdout.toxic, holdout.score) > 0.97
    assert (
        holdout.predicted[holdout.toxic == 1].mean() > 0.85
        and holdout.predicted[holdout.toxic == 0].mean() < 0.02
    )


def make_labelled_urls(count: int, seed: int) -> list[tuple[str, bool]]:
    rng = random.Random(seed)
    sites = [
        (
            make_random_text(3, rng.random()).split(),
            rng.choice(["", "", "jackpot", "-pills"]),
        )
        for _ in range(count)
    ]
    return [
        (
            f"https://{a}{spam_term}.{b}.test/{c}/{rng.choice(['', 'pills'])}",
            bool(spam_term),
        )
        for (a, b, c), spam_term in sites
    ]


@pytest.fixture(scope="module")
def url_model(spark):
    return fit_url_model(
        make_dataframe(
            spark,
            [*make_labelled_urls(400, 1), (None, False), ("http://a.test/", None)],
            URL_SCHEMA,
        )
    )


def test_unseen_urls_are_classified_by_terms_in_host_not_path(spark, url_model):
    classified_df = classify_urls(
        make_dataframe(spark, make_labelled_urls(300, 2), URL_SCHEMA), url_model
    )
    assert classified_df.where((col("verdict") == BLOCK) != col("blocked")).count() == 0
    assert "Exchange" not in get_physical_plan(classified_df)


def test_longest_matching_rule_overrides_model(spark, url_model):
    rules = [
        UrlRule(ALLOW, "org"),
        UrlRule(BLOCK, "site.org", "/es/"),
        UrlRule(ALLOW, "a.site.org", "/es/1"),
    ]
    expected = {
        "http://jackpot.ORG/x?y#z": ("jackpot.org", "/x", "org/", ALLOW),
        "http://jackpot.org": ("jackpot.org", "", None, BLOCK),
        "http://jackpot.org?to=/a": ("jackpot.org", "", None, BLOCK),
        "http://site.org/es/": ("site.org", "/es/", "site.org/es/", BLOCK),
        "http://b.a.site.org/es/12": (
            "b.a.site.org",
            "/es/12",
            "a.site.org/es/1",
            ALLOW,
        ),
        "http://website.org/es/": ("website.org", "/es/", "org/", ALLOW),
        "http://site.org/ES/": ("site.org", "/ES/", "org/", ALLOW),
        "x://Me@ÉA.org:80/a://b\nc": ("me@Éa.org:80", "/a://b\nc", None, ALLOW),
        "http://a.net/" + "x" * 300_000: ("a.net", "/" + "x" * 300_000, None, ALLOW),
        "site.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = with_conflicting_columns(
        make_dataframe(spark, [(url,) for url in expected] * 2, "url string")
    )
    classified_df = classify_urls(
        pages_df.withColumns(dict.fromkeys(["host", "rule"], lit(0))), url_model, rules
    )
    actual_df = classified_df.select("url", "host", "path", "rule", "verdict")
    assert_same_rows(
        actual_df, [(url, *outcome) for url, outcome in expected.items()] * 2
    )


def test_no_urls_are_blocked_without_training_data(spark):
    model = fit_url_model(make_dataframe(spark, [], URL_SCHEMA))
    assert {
        row.verdict
        for row in classify_urls(
            make_dataframe(spark, make_labelled_urls(9, 3), URL_SCHEMA), model
        ).collect()
    } == {ALLOW}
    assert classify_urls(make_dataframe(spark, [], URL_SCHEMA), model).collect() == []
