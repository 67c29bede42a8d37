"""Read and write layers: Parquet tables of accidents partitioned by state.

A state label can be any string, but a directory name can't, so only postal codes get their own partition. All other
labels share a fallback partition and are stored in a separate column, from which :func:`read_layer` restores them.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import StringType, StructField, StructType

from blackspot.sources import files
from blackspot.sources.manifests import read_latest_manifest

PARTITION_COLUMN = "state"
FALLBACK_PARTITION = "_other"
_STATE_CODE_PATTERN = r"\A[A-Z]{2}\z"
_LABEL_COLUMN = "_state_label"
_SCHEMA_FILE = "_schema.json"


class LayerWriteResult(NamedTuple):
    rows: DataFrame
    n_rows: int


def to_storage_layout(accidents: DataFrame) -> DataFrame:
    """Map ``state`` labels that aren't postal codes to the fallback partition, keeping them in a separate column."""
    state = col(PARTITION_COLUMN)
    is_fallback = ~state.rlike(_STATE_CODE_PATTERN)
    partition_value = when(is_fallback, FALLBACK_PARTITION).otherwise(state)
    return accidents.withColumns(
        {PARTITION_COLUMN: partition_value, _LABEL_COLUMN: when(is_fallback, state)}
    )


def cluster_by_state(df: DataFrame) -> DataFrame:
    """Rebalance rows by state before a write. Unlike ``repartition``, this splits a skewed partition across tasks."""
    return df.hint("rebalance", PARTITION_COLUMN)


def is_clustered(spark: SparkSession, path: str) -> bool:
    """Return whether a table is partitioned by state and isn't a streaming sink, which appends many small files."""
    is_partitioned = bool(files.glob_paths(spark, f"{path}/{PARTITION_COLUMN}=*"))
    return is_partitioned and not files.exists(spark, f"{path}/_spark_metadata")


def write_layer(
    accidents: DataFrame, path: str, clustered: bool = False
) -> LayerWriteResult:
    """Overwrite the layer at ``path``, read it back, and verify the row count.

    Set ``clustered`` to skip the shuffle when the rows come from another layer and are already clustered by state.
    """
    spark = accidents.sparkSession
    write_metrics = Observation()
    output_df = (
        to_storage_layout(accidents)
        if clustered
        else cluster_by_state(to_storage_layout(accidents))
    )
    (
        output_df.observe(write_metrics, count("*").alias("n_rows"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )
    write_schema(spark, path, accidents.schema)
    layer = read_layer(spark, path)
    n_written = write_metrics.get["n_rows"]
    n_read = layer.count()
    if n_read != n_written:
        raise RuntimeError(f"wrote {n_written} rows to {path} but read back {n_read}")
    return LayerWriteResult(layer, n_read)


def overwrite_partitions(
    accidents: DataFrame, path: str, *subpartition_columns: str
) -> None:
    """Overwrite only the partitions present in ``accidents``. This is idempotent."""
    (
        cluster_by_state(to_storage_layout(accidents))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN, *subpartition_columns)
        .parquet(path)
    )


def write_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Store a layer's schema alongside its data to preserve column order and keep an empty layer readable."""
    files.write_text(spark, f"{path}/{_SCHEMA_FILE}", schema.json())


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read a layer, or any Parquet table of accidents. ``state`` is read as a string even if it looks numeric.

    If updates have been merged into the layer, only the files in its latest manifest are read.
    """
    manifest = read_latest_manifest(spark, path)
    return read_files(spark, path, manifest[1]["files"] if manifest else None)


def read_files(
    spark: SparkSession,
    path: str,
    file_names: Sequence[str] | None,
    *extra_columns: Column,
) -> DataFrame:
    """Read the given files of a layer, or all of them if ``None``. ``extra_columns`` may reference ``_metadata``."""
    if schema_json := files.read_text_or_empty(spark, f"{path}/{_SCHEMA_FILE}"):
        fields = list(StructType.fromJson(json.loads(schema_json)))
    else:
        state = StructField(PARTITION_COLUMN, StringType())
        inferred_schema = spark.read.parquet(path).schema
        fields = [
            state if field.name == state.name else field
            for field in inferred_schema
            if field.name != _LABEL_COLUMN
        ]
    reader = spark.read.schema(
        StructType([*fields, StructField(_LABEL_COLUMN, StringType())])
    )
    if file_names is None:
        stored_df = reader.parquet(path)
    else:
        stored_df = reader.option("basePath", path).parquet(
            *(f"{path}/{name}" for name in file_names)
        )
    columns = [*(field.name for field in fields), *extra_columns]
    if not files.exists(spark, f"{path}/{PARTITION_COLUMN}={FALLBACK_PARTITION}"):
        return stored_df.select(*columns)
    # Scan the fallback partition separately so that filters on state still benefit from partition pruning.
    is_fallback = col(PARTITION_COLUMN).eqNullSafe(FALLBACK_PARTITION)
    fallback_df = stored_df.filter(is_fallback).withColumn(
        PARTITION_COLUMN, col(_LABEL_COLUMN)
    )
    return (
        stored_df.filter(~is_fallback)
        .select(*columns)
        .union(fallback_df.select(*columns))
    )


def list_files(spark: SparkSession, path: str) -> set[str]:
    """List all data files in a layer's state partitions, as ``state=<value>/<file>``."""
    return {
        "/".join(file_path.split("/")[-2:])
        for file_path in files.glob_paths(spark, f"{path}/{PARTITION_COLUMN}=*/[^._]*")
    }
