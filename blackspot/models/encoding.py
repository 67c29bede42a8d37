"""Encode features as numeric vectors. The id and label columns are never used as predictors."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import chain

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, least, lit

from blackspot.schema import FEATURE_COLUMNS, MEASURE_COLUMNS
from blackspot.sources import files
from blackspot.workspace import run_concurrently

CATEGORICAL_PREDICTORS = ("weather_group", "state")
NUMERIC_PREDICTORS = tuple(
    name
    for name in FEATURE_COLUMNS
    if name not in ("id", "severity", "high_risk", "county", *CATEGORICAL_PREDICTORS)
)
PREDICTORS = (*NUMERIC_PREDICTORS, *CATEGORICAL_PREDICTORS)
_CONTINUOUS_PREDICTORS = tuple(
    name for name in NUMERIC_PREDICTORS if name in (*MEASURE_COLUMNS, "duration_min")
)

# Values are divided by this before summing to avoid overflow. Using a power of two preserves precision.
_SUM_SCALE = 2.0**64
# Scaled values are clipped to this many half-ranges from the mean to keep a linear model's sums finite.
_CLIP_LIMIT = 1e100
# Whole-stage codegen only applies to aggregates with few fields, and each column needs four.
_COLUMNS_PER_SCAN = 8


def _finite_or_null_sql(name: str) -> str:
    return (
        f"if(abs({name}) < double('inf'), {name}, NULL)"
        if name in _CONTINUOUS_PREDICTORS
        else f"double({name})"
    )


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes predictors using statistics from the training data.

    For numeric predictors, it stores the mean and spread (half-range) of the finite values. For categorical ones, it
    stores the values by descending frequency, of which the first ``n_repeated`` occur more than once.
    """

    means: dict[str, float]
    spreads: dict[str, float]
    categories: dict[str, list[str]]
    n_repeated: dict[str, int]

    @classmethod
    def fit(
        cls, df: DataFrame, predictors: Sequence[str] = PREDICTORS
    ) -> "FeatureEncoder":
        numeric_stats, category_stats = run_concurrently(
            df.sparkSession,
            lambda: _compute_numeric_stats(
                df, [name for name in NUMERIC_PREDICTORS if name in predictors]
            ),
            lambda: _compute_category_stats(
                df, [name for name in CATEGORICAL_PREDICTORS if name in predictors]
            ),
        )
        return cls(*numeric_stats, *category_stats)

    @property
    def slot_names(self) -> list[str]:
        """The feature name for each slot of the :meth:`one_hot` vector."""
        return [
            *self.means,
            *(
                f"{name}={value}"
                for name, values in self.categories.items()
                for value in values
            ),
        ]

    def one_hot(
        self, df: DataFrame, *keep_cols: str, scaled: bool = False
    ) -> DataFrame:
        """Return ``keep_cols`` and a ``features`` vector of mean-imputed numeric values, then one-hot categories.

        The vector is sparse when that is smaller. Null and unseen categories encode as all zeros. For linear models,
        ``scaled`` centres continuous values and divides by the half-range, so constants are 0 and outliers are bounded.
        """
        category_cols = [name for name, values in self.categories.items() if values]
        numeric_exprs = {
            f"_number_{name}": expr
            for name, expr in zip(self.means, self._numbers(scaled))
        }
        numeric_cols = (
            F.expr(f"{expr} AS {name}") for name, expr in numeric_exprs.items()
        )
        indices = [
            self._place(name, len(self.categories[name])) for name in category_cols
        ]
        encoded = self._with_places(df).select(*keep_cols, *numeric_cols, *indices)
        one_hot_cols = [f"_slots_{name}" for name in category_cols]
        if category_cols:
            # The last index is reserved for unknown values, so dropLast encodes them as all zeros.
            encoder = OneHotEncoder(
                inputCols=[f"_place_{name}" for name in category_cols],
                outputCols=one_hot_cols,
                dropLast=True,
            )
            encoded = encoder.fit(encoded).transform(encoded)
        assembled = VectorAssembler(
            inputCols=[*numeric_exprs, *one_hot_cols], outputCol="features"
        ).transform(encoded)
        return assembled.select(
            *keep_cols,
            col("features").alias(
                "features", metadata=_vector_metadata(len(self.slot_names))
            ),
        )

    def indexed(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols`` and ``features`` with indexed categories, for trees that split on category subsets.

        Null and unseen values share a reserved index. Values seen only once also map to it, so trees can learn it.
        """
        indices = array(
            *(self._place(name, n_known) for name, n_known in self.n_repeated.items())
        )
        attributes = {
            "numeric": [
                {"idx": slot, "name": name} for slot, name in enumerate(self.means)
            ],
            "nominal": [
                {"idx": slot, "name": name, "num_vals": n_known + 1}
                for slot, (name, n_known) in enumerate(
                    self.n_repeated.items(), len(self.means)
                )
            ],
        }
        non_empty_attributes = {
            attr_type: slots for attr_type, slots in attributes.items() if slots
        }
        metadata = _vector_metadata(
            len(self.means) + len(self.categories), attrs=non_empty_attributes
        )
        numeric_values = F.expr(f"array({', '.join(self._numbers())})")
        features = array_to_vector(concat(numeric_values, indices)).alias(
            "features", metadata=metadata
        )
        return self._with_places(df).select(*keep_cols, features)

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_text(
            spark,
            path,
            json.dumps({**asdict(self), "slot_names": self.slot_names}, indent=1),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        saved = json.loads(files.read_text(spark, path))
        return cls(
            saved["means"], saved["spreads"], saved["categories"], saved["n_repeated"]
        )

    def _numbers(self, scaled: bool = False) -> list[str]:
        def impute_and_scale(name: str, mean: float) -> str:
            imputed = f"coalesce({_finite_or_null_sql(name)}, {mean}D)"
            if not scaled or name not in _CONTINUOUS_PREDICTORS:
                return imputed
            normalized = (
                f"({imputed} / 2 - ({mean / 2}D)) / {self.spreads[name] or 1.0}D * 2"
            )
            return f"greatest(-{_CLIP_LIMIT}D, least({_CLIP_LIMIT}D, {normalized}))"

        return [impute_and_scale(name, mean) for name, mean in self.means.items()]

    def _with_places(self, df: DataFrame) -> DataFrame:
        """Add category index columns using a hash lookup. Null and unseen values get the last index."""
        for name, values in self.categories.items():
            if values:
                df = StringIndexerModel.from_labels(
                    values, name, f"_place_{name}", "keep"
                ).transform(df)
        return df

    def _place(self, name: str, n_known: int) -> Column:
        index = least(f"_place_{name}", lit(float(n_known))) if n_known else lit(0.0)
        return index.alias(
            f"_place_{name}",
            metadata={"ml_attr": {"type": "nominal", "num_vals": n_known + 1}},
        )


def _vector_metadata(n_slots: int, **extra_fields: dict) -> dict:
    return {"ml_attr": {"num_attrs": n_slots, **extra_fields}}


def _compute_numeric_stats(
    df: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, float], dict[str, float]]:
    """Compute means and half-ranges in column batches. Both are finite, and 0 for a column with no finite values."""
    agg_exprs = [
        f"array(avg({value} / {_SUM_SCALE}D), min({value}), max({value}))"
        for value in map(_finite_or_null_sql, columns)
    ]
    batches = (
        agg_exprs[start : start + _COLUMNS_PER_SCAN]
        for start in range(0, len(columns), _COLUMNS_PER_SCAN)
    )
    batch_stats = run_concurrently(
        df.sparkSession, *(df.selectExpr(*batch).first for batch in batches)
    )
    means, spreads = {}, {}
    for name, stats in zip(columns, chain(*batch_stats)):
        scaled_mean, low, high = (stat or 0.0 for stat in stats)
        # Clamp the mean to the observed range, or rounding error would make a constant column vary after imputation.
        means[name], spreads[name] = (
            min(max(scaled_mean * _SUM_SCALE, low), high),
            high / 2 - low / 2,
        )
    return means, spreads


def _compute_category_stats(
    df: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, list[str]], dict[str, int]]:
    """Return each column's values by descending frequency and how many repeat. Collects only what the model needs."""
    values = {name: [] for name in columns}
    n_repeated = dict.fromkeys(columns, 0)
    if columns:
        counts = (
            df.unpivot([], list(columns), "name", "value")
            .dropna()
            .groupBy("name", "value")
            .count()
        )
        for name, value, count in sorted(
            counts.collect(), key=lambda row: (-row["count"], row.value)
        ):
            values[name].append(value)
            n_repeated[name] += count > 1
    return values, n_repeated
