"""Deterministic sampling and class weights.

Sampling is based on a hash of the id, so results are stable across runs, row orderings and retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from blackspot.operators.cleaning import deduplicate_accidents
from blackspot.operators.joins import null_safe_join
from blackspot.workspace import materialize

# Each stratum is split into 2 ** _BUCKET_BITS hash ranges, only one of which has to be sorted.
_BUCKET_BITS = 12


def draw(salt: str) -> Column:
    """Return a pseudorandom 64-bit hash of the id. Different salts give independent hashes."""
    return xxhash64(lit(salt), "id")


def uniform_hash(salt: str) -> Column:
    """Return the hash from :func:`draw` scaled to [0, 1)."""
    return shiftrightunsigned(draw(salt), 11) / float(2**53)


def stratified_sample(
    accidents: DataFrame, strata: Sequence[str], downsample_factor: int = 10
) -> DataFrame:
    """Sample exactly ``ceil(n / downsample_factor)`` of the ``n`` distinct accidents in each stratum.

    Selects the accidents with the smallest hashes and adds ``n_accidents`` and ``n_sampled``. Each stratum's
    cutoff is computed from the ids alone, so full records are shuffled only if they are sampled.
    """
    sort_key = struct(draw("stratified sample").alias("draw"), "id")
    sort_keys_df = materialize(
        deduplicate_accidents(accidents, *strata).select(
            *strata, sort_key.alias("ticket")
        )
    )
    cutoffs = materialize(
        _find_stratum_cutoffs(sort_keys_df, strata, downsample_factor)
    )
    return (
        null_safe_join(accidents, cutoffs, strata)
        .filter(sort_key <= col("ticket"))
        .drop("ticket")
        .distinct()
    )


def _find_stratum_cutoffs(
    sort_keys_df: DataFrame, strata: Sequence[str], downsample_factor: int
) -> DataFrame:
    """Find each stratum's cutoff key, using a histogram of the hashes to rank only the bucket that contains it."""
    bucketed = sort_keys_df.withColumn(
        "bucket", shiftright("ticket.draw", 64 - _BUCKET_BITS)
    )
    bucket_keys = [*strata, "bucket"]
    stratum_window = Window.partitionBy(*strata)
    cutoff_buckets = materialize(
        bucketed.groupBy(*bucket_keys)
        .agg(count("*").alias("size"))
        .withColumn("n_accidents", F.sum("size").over(stratum_window))
        .withColumn(
            "n_sampled",
            expr(f"(n_accidents + {downsample_factor - 1}) div {downsample_factor}"),
        )
        .withColumn(
            "wanted",
            col("n_sampled")
            + col("size")
            - F.sum("size").over(stratum_window.orderBy("bucket")),
        )
        .filter("wanted BETWEEN 1 AND size")
    )
    return (
        null_safe_join(bucketed, cutoff_buckets, bucket_keys)
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(*bucket_keys).orderBy("ticket")),
        )
        .filter("place = wanted")
        .select(*strata, "n_accidents", "n_sampled", "ticket")
    )


def _count_by_class(accidents: DataFrame, label: Column) -> DataFrame:
    """Return the row count of each non-null class, along with summary statistics across all classes."""
    labeled = accidents.filter(label.isNotNull())
    class_counts = materialize(
        labeled.groupBy(label.alias("_class")).agg(count("*").alias("_size"))
    )
    overall_stats = class_counts.agg(
        expr(
            "struct(sum(_size) AS n_rows, count(*) AS n_classes, min(_size) AS smallest)"
        )
    )
    return class_counts.withColumn("_all", overall_stats.scalar())


def _with_class_statistic(
    accidents: DataFrame, label: Column, output_column: str, statistic: Column
) -> DataFrame:
    with_counts = accidents.join(
        _count_by_class(accidents, label), label == col("_class"), "left"
    )
    return with_counts.select(*accidents.columns, statistic.alias(output_column))


def with_class_weight(
    accidents: DataFrame, label: Column, output_column: str = "weight"
) -> DataFrame:
    """Add balanced class weights that sum to the number of labeled rows. Null labels get a null weight."""
    return _with_class_statistic(
        accidents, label, output_column, expr("_all.n_rows / (_all.n_classes * _size)")
    )


def with_balanced_sample(
    accidents: DataFrame, label: Column, output_column: str = "sampled"
) -> DataFrame:
    """Add an undersampling flag selecting the entire minority class and about as many rows from each other class."""
    return _with_class_statistic(
        accidents,
        label,
        output_column,
        uniform_hash("class balance") < expr("_all.smallest / _size"),
    )
