"""Streaming source and deduplication for the live feed of new and revised accidents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from blackspot.schema import UPDATE_SCHEMA
from blackspot.sources.exports import FILE_STREAM_OPTIONS, FILES_PER_BATCH


def stream_updates(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet update files as they arrive in a directory. A single file is read as a bounded feed."""
    parent, _, name = path.rstrip("/").rpartition("/")
    # The file source requires a plain path to be a directory, but a glob pattern can also match a single file.
    pattern = f"{parent or '.'}/{{{name}}}"
    reader = spark.readStream.options(
        **FILE_STREAM_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return reader.schema(UPDATE_SCHEMA).parquet(pattern)


def deduplicate_stream(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key, regardless of how often or how late duplicates arrive. Null counts as a key value.

    Spark's streaming deduplication has no map-side step, so a producer that keeps resending one row would skew the
    shuffle and overload a single task. To avoid that, duplicates are first dropped within each Arrow batch.
    """
    return deduplicate_within_batches(stream_df, *keys).dropDuplicates(list(keys))


def deduplicate_within_batches(df: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row per key within each Arrow batch. Requires no state or shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {key: batch[key] for key in keys} | {"_row": np.arange(len(batch))}
            )
            first_indices = indexed_keys.group_by(
                list(keys), use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_indices["_row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema)
