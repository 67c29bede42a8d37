"""MLlib classifiers for severity and high risk, each bundled with its feature encoder."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml import classification as mllib
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from blackspot.models.capacity import room_to_fit, get_rows_per_task
from blackspot.models.encoding import PREDICTORS, FeatureEncoder
from blackspot.operators.cleaning import deduplicate_accidents
from blackspot.operators.sampling import uniform_hash
from blackspot.sources import files
from blackspot.workspace import materialize_splittable, run_concurrently

TEST_FRACTION = 0.2
ALERT_CUTOFF = 0.5
SEED = 17


@dataclass(frozen=True)
class Task:
    """A label column, its consecutive classes, and SQL output expressions over ``chances`` and ``_cutoff``."""

    label: str
    classes: range
    outputs: tuple[str, ...]


@dataclass(frozen=True)
class Algorithm:
    estimator: type[Estimator]
    model: type[Model]
    settings: dict[str, Any]
    is_tree: bool


TASKS = {
    "severity": Task(
        "severity",
        range(1, 5),
        (
            "int(array_position(chances, array_max(chances))) AS prediction",
            *(f"chances[{level - 1}] AS p{level}" for level in range(1, 5)),
        ),
    ),
    "high_risk": Task(
        "high_risk",
        range(2),
        ("chances[1] AS score", "int(chances[1] > _cutoff) AS prediction"),
    ),
}

ALGORITHMS = {
    "logistic": Algorithm(
        mllib.LogisticRegression,
        mllib.LogisticRegressionModel,
        {"regParam": 0.005, "maxIter": 30, "tol": 1e-3},
        is_tree=False,
    ),
    "forest": Algorithm(
        mllib.RandomForestClassifier,
        mllib.RandomForestClassificationModel,
        {"numTrees": 20, "maxDepth": 8, "minInstancesPerNode": 10, "seed": SEED},
        is_tree=True,
    ),
    "boosted": Algorithm(
        mllib.GBTClassifier,
        mllib.GBTClassificationModel,
        {
            "maxIter": 12,
            "maxDepth": 4,
            "stepSize": 0.3,
            "minInstancesPerNode": 10,
            "seed": SEED,
        },
        is_tree=True,
    ),
}


def split_examples(features: DataFrame) -> DataFrame:
    """Deduplicate accidents, assign a train/test ``split`` by id hash, and materialize for iterative training."""
    split = when(uniform_hash("split") < TEST_FRACTION, "test").otherwise("train")
    examples = deduplicate_accidents(
        features, "severity", "high_risk", *PREDICTORS
    ).withColumn("split", split)
    return materialize_splittable(
        examples, max(1, get_rows_per_task(features.sparkSession) // 4)
    )


def filter_task_examples(examples: DataFrame, task: str) -> DataFrame:
    """Keep the examples whose label is one of the task's classes."""
    return examples.filter(col(TASKS[task].label).isin(*TASKS[task].classes))


@dataclass(frozen=True)
class RiskModel:
    """A fitted encoder and classifier, with a class imbalance strategy (``remedy``) and alert threshold (``cutoff``).

    If the training data has fewer than two classes, no classifier is fitted. The model then predicts the class
    priors for every accident, or uniform probabilities if the training data was empty.
    """

    task: str
    algorithm: str
    class_sizes: list[int]
    encoder: FeatureEncoder
    classifier: Model | None = None
    remedy: str = "none"
    cutoff: float = ALERT_CUTOFF

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        task: str,
        algorithm: str,
        predictors: Sequence[str] = PREDICTORS,
        encoder: FeatureEncoder | None = None,
        **params: Any,
    ) -> "RiskModel":
        """Fit the encoder and classifier on ``df`` only. ``params`` are MLlib parameters, such as ``weightCol``.

        Models trained on the same data can share an ``encoder`` fitted on it, in which case ``predictors`` is ignored.
        """
        df, task_spec, algo_spec = (
            filter_task_examples(df, task),
            TASKS[task],
            ALGORITHMS[algorithm],
        )
        class_sizes, encoder = run_concurrently(
            df.sparkSession,
            df.agg(
                *(
                    count_if(col(task_spec.label) == label)
                    for label in task_spec.classes
                )
            ).first,
            lambda: encoder or FeatureEncoder.fit(df, predictors),
        )
        model = cls(task, algorithm, list(class_sizes), encoder)
        if not model.has_contrast:
            return model
        if algo_spec.is_tree:
            params.setdefault("maxBins", max([31, *encoder.n_repeated.values()]) + 1)
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": len(task_spec.classes)}
        }
        label = (col(task_spec.label) - float(task_spec.classes[0])).alias(
            "label", metadata=label_metadata
        )
        encoded = model._encoded(
            df, task_spec.label, *filter(None, [params.get("weightCol")])
        )
        with room_to_fit(df.sparkSession, model.n_train):
            classifier = algo_spec.estimator(**(algo_spec.settings | params)).fit(
                encoded.select("*", label)
            )
        return replace(
            model, classifier=_drop_training_summary(classifier, df.sparkSession)
        )

    @property
    def n_train(self) -> int:
        return sum(self.class_sizes)

    def predict(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Score a batch or streaming DataFrame, returning ``keep_cols`` and the task's output columns."""
        if self.classifier is None:
            weights = self.class_sizes if self.n_train else [1] * len(self.class_sizes)
            scored = df.withColumn(
                "chances", lit([weight / sum(weights) for weight in weights])
            )
        else:
            scored = self.classifier.transform(self._encoded(df, *keep_cols))
            scored = scored.withColumn("chances", vector_to_array(col("probability")))
        return scored.withColumn("_cutoff", lit(self.cutoff)).selectExpr(
            *keep_cols, *TASKS[self.task].outputs
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory, overwriting any existing model."""
        if self.classifier is not None:
            self.classifier.write().overwrite().save(f"{path}/classifier")
        self.encoder.save(spark, f"{path}/encoding.json")
        metadata = {
            name: getattr(self, name)
            for name in ("task", "algorithm", "class_sizes", "remedy", "cutoff")
        }
        files.write_text(spark, f"{path}/model.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        metadata = json.loads(files.read_text(spark, f"{path}/model.json"))
        model = cls(
            **metadata, encoder=FeatureEncoder.load(spark, f"{path}/encoding.json")
        )
        if not model.has_contrast:
            return model
        return replace(
            model,
            classifier=ALGORITHMS[model.algorithm].model.load(f"{path}/classifier"),
        )

    @property
    def has_contrast(self) -> bool:
        return max(self.class_sizes) < self.n_train

    def _encoded(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        if ALGORITHMS[self.algorithm].is_tree:
            return self.encoder.indexed(df, *keep_cols)
        return self.encoder.one_hot(df, *keep_cols, scaled=True)


def _drop_training_summary(classifier: Model, spark: SparkSession) -> Model:
    """Drop the summary: it captures the session in scoring tasks, and a session with observations won't serialize."""
    if getattr(classifier, "hasSummary", False):
        classifier._java_obj.setSummary(spark._jvm.scala.Option.empty())
    return classifier
