"""Linear classifiers over hashed character n-grams. Features are binary: 1 if the n-gram is present, 0 otherwise."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, count_if, explode
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from blackspot.functions.measures import sum_aggs
from blackspot.llm.batches import (
    batch_by_size,
    iter_values,
    to_list_array,
    with_memory_release,
    sorted_distinct,
    encode_utf8,
)

_CHARS_AT_ONCE = 2**17
_FEATURES_AT_ONCE = 2**18
# Counts are aggregated in blocks of consecutive features. A feature's offset within its block fits in a smallint.
_BLOCK_SIZE = 2**15
_MAX_BLOCKS_PER_TASK = 4
# 2**32 divided by the golden ratio, the standard constant for multiplicative hashing.
_FACTOR = np.uint32(0x9E3779B1)


def to_text_fields(*text_cols: Column) -> Column:
    """Combine text columns into the ``fields`` array this module expects. Nulls are treated as empty strings."""
    return array(*(encode_utf8(text_col) for text_col in text_cols)).alias("fields")


@dataclass(frozen=True)
class NgramSpace:
    """Feature space for n-grams of the given sizes in ``n_fields`` lowercased fields, ``2 ** bits`` features each."""

    sizes: tuple[int, ...]
    bits: int
    n_fields: int = 1

    @property
    def n_features(self) -> int:
        return self.n_fields << self.bits

    def occurrences(
        self, fields: pa.Array, vocabulary: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the row count and the sorted, distinct (row, feature) pairs for each batch of rows.

        If ``vocabulary`` is given, only those features are included.
        """
        feature_mask = None
        if vocabulary is not None:
            feature_mask = np.zeros(self.n_features, dtype=bool)
            feature_mask[vocabulary] = True
        for rows in batch_by_size(
            iter_values(fields), _CHARS_AT_ONCE, size=lambda row: sum(map(len, row))
        ):
            texts = [
                f" {text.decode(errors='replace').lower()} "
                for row in rows
                for text in row
            ]
            yield len(rows), *np.divmod(
                self._distinct(texts, feature_mask), self.n_features
            )

    def _distinct(
        self, texts: Sequence[str], feature_mask: np.ndarray | None
    ) -> np.ndarray:
        joined = "".join(texts)
        ends = np.cumsum([len(text) for text in texts])
        bucket_mask = (
            None
            if feature_mask is None
            else feature_mask.reshape(self.n_fields, -1).any(axis=0)
        )
        keys = np.empty(0, dtype=np.int64)
        for start in range(0, len(joined), _CHARS_AT_ONCE):
            chunk = joined[start : start + _CHARS_AT_ONCE + max(self.sizes) - 1]
            key_arrays = [keys]
            for size, buckets in self._buckets(
                np.frombuffer(chunk.encode("utf-32-le"), dtype="<u4")
            ):
                positions = (
                    np.arange(len(buckets))
                    if feature_mask is None
                    else np.flatnonzero(bucket_mask.take(buckets))
                )
                text_indices = np.repeat(
                    np.arange(len(ends)),
                    np.diff(positions.searchsorted(ends - start), prepend=0),
                )
                key_arrays.append(
                    (text_indices << self.bits | buckets[positions])[
                        start + positions + size <= ends[text_indices]
                    ]
                )
            keys = sorted_distinct(np.concatenate(key_arrays))
        return (
            keys if feature_mask is None else keys[feature_mask[keys % self.n_features]]
        )

    def _buckets(self, code_points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        hashes = np.ones(len(code_points) + 1, dtype=np.uint32)
        for size in range(1, max(self.sizes) + 1):
            hashes = (hashes[:-1] ^ code_points[size - 1 :]) * _FACTOR
            if size in self.sizes:
                yield size, hashes >> (32 - self.bits)


@dataclass(frozen=True)
class NgramModel:
    """A logistic regression model whose size is bounded by its feature space."""

    space: NgramSpace
    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def chance(self, fields: Column) -> Column:
        """Predict the probability of label 1 using the full text of each field."""

        @arrow_udf("double")
        def ngram_chance(rows: pa.Array) -> pa.Array:
            weight_sums = [
                np.bincount(
                    row_indices,
                    self.weights[self.features.searchsorted(feature_ids)],
                    minlength=n_rows,
                )
                for n_rows, row_indices, feature_ids in self.space.occurrences(
                    rows, self.features
                )
            ]
            return pa.array(
                np.exp(
                    -np.logaddexp(
                        0, -self.intercept - np.concatenate([[], *weight_sums])
                    )
                )
            )

        return ngram_chance(fields)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new single-row Parquet table so later crawls can be scored consistently."""
        row = vars(self.space) | {
            "features": self.features,
            "weights": self.weights,
            "intercept": self.intercept,
        }
        spark.createDataFrame(pa.Table.from_pylist([row])).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramModel":
        row = spark.read.parquet(path).first()
        space = NgramSpace(tuple(row.sizes), row.bits, row.n_fields)
        return cls(
            space,
            np.array(row.features, dtype=np.int64),
            np.array(row.weights),
            row.intercept,
        )


def count_labels(examples: DataFrame) -> tuple[int, int]:
    """Return the number of positive (label 1) and negative (label 0) examples."""
    return tuple(
        examples.agg(count_if(col("label") == 1), count_if(col("label") == 0)).first()
    )


def count_features(examples: DataFrame, space: NgramSpace) -> DataFrame:
    """Count the ``positives`` and ``negatives`` that contain each observed ``feature``.

    Counts are pre-aggregated per task. Most features occur only once or twice in a task, so features in the same block
    with equal counts are packed into one row.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, space.n_features), dtype=np.int32)
        for batch in batches:
            for label, label_counts in enumerate(counts):
                for _, _, features in space.occurrences(
                    batch["fields"].filter(batch["label"].to_numpy() == label)
                ):
                    np.add.at(label_counts, features, np.int32(1))
        for start in range(0, space.n_features, _FEATURES_AT_ONCE):
            feature_ids = start + np.flatnonzero(
                counts[:, start : start + _FEATURES_AT_ONCE].any(axis=0)
            )
            blocks, offsets = np.divmod(feature_ids.astype(np.int32), _BLOCK_SIZE)
            group_cols = {
                "block": blocks,
                "positives": counts[1, feature_ids],
                "negatives": counts[0, feature_ids],
            }
            table = pa.table(group_cols | {"offset": offsets.astype(np.int16)})
            yield from table.group_by(list(group_cols), use_threads=False).aggregate(
                [("offset", "list")]
            ).to_batches()

    feature = col("block").cast("bigint") * _BLOCK_SIZE + col("offset")
    return (
        examples.mapInArrow(
            with_memory_release(count_partition),
            "block int, positives int, negatives int, offset_list array<smallint>",
        )
        # Features are already distinct within a task, so a map-side hash aggregation would only waste memory.
        .repartitionById(
            _num_aggregation_partitions(examples.sparkSession, space), "block"
        )
        .withColumn("offset", explode("offset_list"))
        .groupBy("block", "offset")
        .agg(*sum_aggs("positives", "negatives"))
        .select(feature.alias("feature"), "positives", "negatives")
    )


def _num_aggregation_partitions(spark: SparkSession, space: NgramSpace) -> int:
    """Return the session's shuffle partition count, adjusted so each partition gets a small, whole number of blocks.

    Adaptive query execution would size partitions by the small shuffle data rather than by the aggregation hash table.
    """
    n_blocks = math.ceil(space.n_features / _BLOCK_SIZE)
    blocks_per_partition = max(
        1, n_blocks // int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return math.ceil(n_blocks / min(blocks_per_partition, _MAX_BLOCKS_PER_TASK))


def fit_logistic(
    examples: DataFrame, space: NgramSpace, vocabulary: DataFrame, l2_penalty: float
) -> NgramModel:
    """Fit a distributed logistic regression that predicts ``label`` (0 or 1) from ``fields``.

    ``vocabulary`` lists each ``feature`` to use and its ``scale``, the value it takes when present. ``l2_penalty`` is
    the regularization strength relative to the summed loss. If either class is missing or there are no features, the
    model predicts the positive class rate for every row, or 0 if there are no examples.
    """
    sorted_vocabulary = (
        vocabulary.select("feature", "scale").toArrow().sort_by("feature")
    )
    features = sorted_vocabulary["feature"].to_numpy()
    scales = sorted_vocabulary["scale"].to_numpy()
    positives, negatives = count_labels(examples)
    if not (positives and negatives):
        return NgramModel(
            space, features[:0], scales[:0], np.inf if positives else -np.inf
        )
    if not len(features):
        return NgramModel(space, features, scales, float(np.log(positives / negatives)))

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first_row = 0
            for n_rows, row_indices, feature_ids in space.occurrences(
                batch["fields"], features
            ):
                indices = features.searchsorted(feature_ids)
                offsets = row_indices.searchsorted(np.arange(n_rows + 1))
                vectors = _to_sparse_vectors(
                    len(features),
                    to_list_array(indices, offsets),
                    to_list_array(scales[indices], offsets),
                )
                yield pa.record_batch(
                    {
                        "label": batch["label"].slice(first_row, n_rows),
                        "features": vectors,
                    }
                )
                first_row += n_rows

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    vectors = examples.mapInArrow(with_memory_release(vectorize), schema)
    # Standardization would cancel out the feature scaling.
    model = LogisticRegression(
        regParam=l2_penalty / (positives + negatives), standardization=False
    ).fit(vectors)
    return NgramModel(
        space, features, model.coefficients.toArray() * scales, model.intercept
    )


def _to_sparse_vectors(size: int, indices: pa.Array, values: pa.Array) -> pa.Array:
    """Build MLlib vectors in their Arrow representation. Type code 0 marks a sparse vector."""
    type_codes = np.zeros(len(indices), dtype=np.int8)
    sizes = np.full(len(indices), size, dtype=np.int32)
    vector_type = to_arrow_type(VectorUDT.sqlType())
    return pa.StructArray.from_arrays(
        [type_codes, sizes, indices, values], names=vector_type.names
    ).cast(vector_type)
