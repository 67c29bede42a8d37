"""Test model quality on held-out sample data and robustness to edge cases and very small inputs."""

import math

import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col, explode, lit, sequence

from blackspot.models import evaluation
from blackspot.models.classifiers import RiskModel, split_examples
from blackspot.models.encoding import FeatureEncoder
from blackspot.operators.cleaning import clean
from blackspot.operators.features import derive_features
from blackspot.plans import training
from blackspot.queries import models, streams
from blackspot.queries import sql_parts as sql
from blackspot.queries.inputs import unpack_temp_exports, load_features
from blackspot.sources.tables import read_table
from tests.building import make_accident, make_dataframe
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_rows,
    read_json_lines,
    roc_auc,
)

# The lowest acceptable ROC-AUC on held-out rows.
MIN_QUALITY_SCORES = {
    ("severity", "logistic"): 0.78,
    ("severity", "forest"): 0.72,
    ("high_risk", "logistic"): 0.78,
    ("high_risk", "forest"): 0.72,
    ("high_risk", "boosted"): 0.76,
}


def make_features(spark, accidents: list[dict]):
    return derive_features(clean(make_dataframe(spark, accidents)))


@pytest.fixture(scope="module")
def examples(spark, sample_dir):
    return split_examples(load_features(spark, sample_dir))


def test_split_depends_only_on_id(spark, examples):
    splits = dict(examples.select("id", "split").collect())
    assert list(splits.values()).count("test") / len(splits) == pytest.approx(
        0.2, abs=0.02
    )
    same_ids_df = split_examples(
        make_features(
            spark, [make_accident(id=accident_id) for accident_id in list(splits)[:200]]
        )
    )
    assert all(
        splits[accident_id] == split
        for accident_id, split in same_ids_df.select("id", "split").collect()
    )


def test_saved_encoder_applies_same_encoding_to_new_rows(spark, tmp_path):
    train_rows = [
        make_accident(1, temperature_f=10.0),
        make_accident(2, temperature_f=30.0),
        make_accident(3, temperature_f=math.inf, state='E"B\\'),
    ]
    FeatureEncoder.fit(make_features(spark, train_rows)).save(
        spark, str(tmp_path / "encoding.json")
    )
    encoder = FeatureEncoder.load(spark, str(tmp_path / "encoding.json"))
    assert encoder.slot_names[31:] == [
        "weather_group=Unknown",
        "state=SC",
        'state=E"B\\',
    ]
    assert not {"id", "severity", "high_risk"} & set(encoder.slot_names)

    new_rows = [
        make_accident(4, temperature_f=math.nan, state="new", weather_condition="Rain"),
        make_accident(5, state='E"B\\'),
    ]
    for row, expected_one_hot in zip(
        encoder.one_hot(make_features(spark, new_rows)).collect(),
        ([0, 0, 0], [1, 0, 1]),
    ):
        vector = row.features.toArray().tolist()
        values_by_name = dict(zip(encoder.slot_names, vector, strict=True))
        assert (
            values_by_name["temperature_f"],
            values_by_name["humidity_pct"],
            vector[31:],
        ) == (20.0, 0.0, expected_one_hot)


@pytest.mark.parametrize(("task", "algorithm"), MIN_QUALITY_SCORES)
def test_edge_case_probabilities_are_valid_and_reproduced_by_saved_model(
    spark, awkward_dir, tmp_path, task, algorithm
):
    features = load_features(spark, awkward_dir)
    predictions = training.train(features, str(tmp_path), task, algorithm).table
    eligible_df = features.where(
        "severity BETWEEN 1 AND 4" if task == "severity" else "true"
    ).distinct()
    assert_same_rows(
        predictions.drop("split"),
        RiskModel.load(spark, str(tmp_path)).predict(eligible_df, "id", task),
    )

    pdf = predictions.toPandas()
    if task == "severity":
        probabilities = pdf[["p1", "p2", "p3", "p4"]].to_numpy()
        assert (probabilities >= 0).all() and probabilities.sum(
            axis=1
        ) == pytest.approx(1)
        assert (pdf.prediction == probabilities.argmax(axis=1) + 1).all()
    else:
        assert (
            pdf.score.between(0, 1).all()
            and (pdf.prediction == (pdf.score > 0.5)).all()
        )


@pytest.mark.parametrize(("task", "algorithm"), MIN_QUALITY_SCORES)
def test_fits_on_single_row(spark, task, algorithm):
    model = RiskModel.fit(
        make_features(spark, [make_accident(1, state=None)]), task, algorithm
    )
    predicted = model.predict(
        make_features(spark, [make_accident(2, severity=4, distance_mi=9.0)])
    ).first()
    assert predicted.prediction == (2 if task == "severity" else 0) and not any(
        map(math.isnan, predicted)
    )


def test_high_cardinality_state_produces_sparse_vectors(spark):
    replicated_df = make_features(spark, [make_accident()]).withColumn(
        "n", explode(sequence(lit(1), lit(60_000)))
    )
    parity = col("n") % 2
    features = replicated_df.withColumns(
        {
            "state": col("n").cast("string"),
            "high_risk": parity,
            "distance_mi": parity * 1.0,
        }
    )
    model = RiskModel.fit(features, "high_risk", "logistic")
    vector = model.encoder.one_hot(features).first().features
    assert vector.size == 31 + 1 + 60_000 and len(vector.indices) < 33
    assert (
        model.predict(features, "high_risk").where("prediction = high_risk").count()
        == 60_000
    )


@pytest.mark.parametrize("algorithm", ["logistic", "forest"])
def test_extreme_values_do_not_overflow_or_degrade_model(spark, algorithm):
    readings = [1.7e308, 1.7e308, 1.7e308, -1.7e308, None]
    features = make_features(
        spark,
        [
            make_accident(
                n, severity=2 + n % 2, distance_mi=n % 2, pressure_in=readings[n % 5]
            )
            for n in range(100)
        ],
    )
    model = RiskModel.fit(features, "high_risk", algorithm)
    assert model.encoder.means["pressure_in"] == pytest.approx(0.85e308)
    assert all(
        row.prediction == row.high_risk
        for row in model.predict(features, "high_risk").collect()
    )
    assert (
        0
        <= model.predict(make_features(spark, [make_accident(distance_mi=-1.7e308)]))
        .first()
        .score
        <= 1
    )


def test_trees_distinguish_unknown_state_from_most_frequent_state(spark):
    rows = [
        make_accident(n, state="SC" if n % 3 else None, severity=2 if n % 3 else 4)
        for n in range(150)
    ]
    model = RiskModel.fit(make_features(spark, rows), "high_risk", "boosted", maxIter=3)
    new_features = make_features(
        spark, [make_accident(state=label) for label in ("SC", None, "never seen")]
    )
    assert [row.prediction for row in model.predict(new_features).collect()] == [
        0,
        1,
        1,
    ]


def test_class_weights_improve_recall_of_rare_severities(spark, sample_dir, tmp_path):
    features = load_features(spark, sample_dir)
    unweighted_recalls = training.train_balanced(
        features, str(tmp_path / "plain"), remedy="none"
    ).figures["recall"]
    predictions, metrics = training.train_balanced(features, str(tmp_path))
    pdf = predictions.toPandas()
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    assert train.groupby("severity").weight.sum().tolist() == pytest.approx(
        [len(train) / 4] * 4
    )
    assert test.weight.isna().all() and set(test.prediction) == {1, 2, 3, 4}
    recalls = (test.prediction == test.severity).groupby(test.severity).mean()
    assert (
        metrics["recall"] == pytest.approx(recalls.to_dict())
        and len(read_csv_rows(tmp_path / "confusion_matrix")) == 17
    )
    assert recalls.mean() >= max(0.42, sum(unweighted_recalls.values()) / 4 + 0.1)
    assert RiskModel.load(spark, str(tmp_path / "model")).remedy == "weighted"


def test_batch_scoring_uses_saved_threshold_and_accepts_unlabeled_rows(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_accident(n, distance_mi=n % 2, severity=3 if n % 6 == 1 else 2)
        for n in range(300)
    ]
    training.train(
        make_features(spark, rows), str(tmp_path / "model"), remedy="threshold"
    )
    monkeypatch.setattr(RiskModel, "fit", lambda *_: pytest.fail("fitted again"))
    new_rows = [
        make_accident(1, severity=None, distance_mi=1),
        make_accident(2, severity=4, distance_mi=0),
    ]
    new_rows += [new_rows[0], make_accident(3, start_lat=0)]
    scores, metrics = training.score(
        make_dataframe(spark, new_rows),
        str(tmp_path / "model"),
        str(tmp_path / "scores"),
    )
    assert metrics == {"n_scored": 3, "n_flagged": 2, "n_left_out": 1}
    assert_same_rows(
        scores.select("id", "high_risk", "prediction"),
        [("A-1", None, 1)] * 2 + [("A-2", 1, 0)],
    )
    assert all(
        row.score < 0.5 and row.prediction == (row.score > row.cutoff)
        for row in scores.collect()
    )


def test_batch_scoring_meets_min_auc_on_new_accidents(spark, sample_dir):
    labeled_pdf = (
        models.batch_scoring_job(spark, sample_dir)
        .where("high_risk IS NOT NULL")
        .toPandas()
    )
    assert roc_auc(labeled_pdf.high_risk, labeled_pdf.score) >= 0.75


def test_full_feature_set_outperforms_each_feature_group(spark, sample_dir, tmp_path):
    results = training.compare_factors(
        load_features(spark, sample_dir), str(tmp_path)
    ).table.toPandas()
    results = results.set_index("factor_set")
    scores = pd.read_parquet(tmp_path / "scores")
    assert results.n_predictors.filter(like="only").to_dict() == {
        "only_time": 8,
        "only_weather": 8,
        "only_road": 13,
        "only_location": 3,
    }
    assert (
        results.roc_auc["all"] >= 0.76
        and (results.auc_loss.filter(like="only") > 0).all()
    )
    expected_aucs = {
        name: roc_auc(group.high_risk, group.score)
        for name, group in scores.groupby("factor_set")
    }
    assert len(expected_aucs) == 9 and results.roc_auc.to_dict() == pytest.approx(
        expected_aucs
    )


def test_held_out_rows_do_not_leak_into_training(spark, tmp_path):
    rows = [
        make_accident(n, severity=2 + n % 2, distance_mi=n % 5 + n % 2 / 2)
        for n in range(100)
    ]
    baseline = (
        training.train(make_features(spark, rows), str(tmp_path))
        .table.toPandas()
        .set_index("id")
        .sort_index()
    )
    modified_rows = [
        (
            row | {"severity": 4, "distance_mi": 1e6, "state": "EB"}
            if baseline.split[row["id"]] == "test"
            else row
        )
        for row in rows
    ]
    retrained = (
        training.train(make_features(spark, modified_rows), str(tmp_path))
        .table.toPandas()
        .set_index("id")
        .sort_index()
    )
    assert retrained.score[baseline.split == "train"].to_numpy() == pytest.approx(
        baseline.score[baseline.split == "train"].to_numpy()
    )


def test_model_comparison_metrics_match_predictions_and_meet_min_auc(
    spark, sample_dir, examples, tmp_path
):
    comparison = training.compare_models(
        load_features(spark, sample_dir), str(tmp_path)
    ).table.collect()
    assert sorted((row.task, row.model) for row in comparison) == sorted(
        MIN_QUALITY_SCORES
    )
    assert len(read_csv_rows(tmp_path / "comparison")) == 1 + len(MIN_QUALITY_SCORES)
    for row in comparison:
        test_pdf = pd.read_parquet(tmp_path / f"{row.task}_{row.model}" / "predictions")
        is_correct = test_pdf.prediction == test_pdf[row.task]
        assert (
            row.n_rows
            == examples.where(
                "severity BETWEEN 1 AND 4" if row.task == "severity" else "true"
            ).count()
        )
        assert (
            row.n_test
            == len(test_pdf)
            == sum(
                int(cell[2])
                for cell in read_csv_rows(
                    tmp_path / f"{row.task}_{row.model}" / "confusion_matrix"
                )[1:]
            )
        )
        assert (row.accuracy, row.macro_recall) == pytest.approx(
            (is_correct.mean(), is_correct.groupby(test_pdf[row.task]).mean().mean())
        )
        if row.task == "severity":
            assert (
                row.roc_auc is None
                and roc_auc(test_pdf.severity >= 3, test_pdf.p3 + test_pdf.p4)
                >= MIN_QUALITY_SCORES[row.task, row.model]
            )
        else:
            assert row.roc_auc == pytest.approx(
                roc_auc(test_pdf.high_risk, test_pdf.score)
            )
            assert row.roc_auc >= MIN_QUALITY_SCORES[row.task, row.model]


def test_auc_metrics_match_mllib(spark, awkward_dir):
    scored_df = evaluation.extract_logged_scores(
        read_table(spark, awkward_dir, "scoring_log")
    ).where("model_name = 'coarse'")
    metrics = evaluation.binary_metrics(scored_df, "model_name").first()
    for metric_name, actual in (
        ("areaUnderROC", metrics.roc_auc),
        ("areaUnderPR", metrics.pr_auc),
    ):
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score",
            labelCol="high_risk",
            metricName=metric_name,
            numBins=0,
        )
        assert actual == pytest.approx(evaluator.evaluate(scored_df))


def test_tuning_evaluates_only_best_depth_on_test_set(
    spark, sample_dir, examples, tmp_path
):
    results = (
        training.tune(load_features(spark, sample_dir), str(tmp_path))
        .table.orderBy("max_depth")
        .toPandas()
    )
    best = results.loc[results.cv_roc_auc.idxmax()]
    assert (
        list(results.max_depth) == [4, 8, 12]
        and best.is_best
        and results.is_best.sum() == results.test_roc_auc.count() == 1
    )
    assert (
        best.test_roc_auc >= 0.75 and abs(best.test_roc_auc - best.cv_roc_auc) <= 0.06
    )
    test_pdf = (
        RiskModel.load(spark, str(tmp_path))
        .predict(examples.where("split = 'test'"), "high_risk")
        .toPandas()
    )
    assert best.test_roc_auc == pytest.approx(
        roc_auc(test_pdf.high_risk, test_pdf.score)
    )


def test_stream_scoring_meets_min_auc(spark, sample_dir):
    scores = streams.stream_scoring(spark, sample_dir).toPandas()
    assert (
        scores.update_id.is_unique and roc_auc(scores.high_risk, scores.score) >= 0.62
    )


@pytest.mark.parametrize("tables", ["large_sample_dir", "awkward_dir"])
def test_prediction_map(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    training.release_model(load_features(spark, data_dir), str(tmp_path / "model"))
    counties = training.prediction_map(
        spark,
        str(tmp_path / "model"),
        unpack_temp_exports(spark, data_dir),
        data_dir,
        str(tmp_path),
    ).table
    filtered_sql = (
        f"(FROM {sql.features(sql.INGESTED)} WHERE state = 'SC' AND year = 2022)"
    )
    observed_sql = f"""
        SELECT geoid, c.name AS county_name, count(id) AS n_accidents, avg(high_risk) AS observed_rate,
               n_accidents >= 50 AS enough_data
        FROM {sql.COUNTIES} c JOIN state_boundaries USING (statefp) LEFT JOIN {sql.join_counties(filtered_sql)} USING (geoid)
        WHERE stusps = 'SC' GROUP BY 1, 2
    """
    assert_matches_sql(counties.drop("predicted_rate"), observed_sql, data_dir)

    scored_pdf = pd.read_parquet(tmp_path / "scored")
    assert_same_rows(
        counties.select("geoid", "predicted_rate").dropna(),
        scored_pdf.groupby("geoid").score.mean().items(),
    )
    county_properties = [
        feature["properties"] for feature in read_json_lines(tmp_path / "map")
    ]
    assert len(county_properties) == counties.count()
    assert all(
        (county["predicted_rate"] is None) == (county["n_accidents"] < 50)
        for county in county_properties
    )
    if tables == "large_sample_dir":
        assert roc_auc(scored_pdf.high_risk, scored_pdf.score) >= 0.65
        assert abs(scored_pdf.score.mean() - scored_pdf.high_risk.mean()) <= 0.15
