"""Shared helpers for reading and staging query inputs."""

from pyspark.sql import DataFrame, SparkSession

from blackspot.operators.cleaning import clean, filter_valid_accidents
from blackspot.operators.features import derive_features
from blackspot.sources.exports import unpack_exports
from blackspot.sources.layers import write_layer
from blackspot.sources.tables import read_table
from blackspot.workspace import intermediate_path


def read_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accidents")


def read_valid_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accidents that pass the cleaning filters, with their original values."""
    return filter_valid_accidents(read_accidents(spark, data_dir))


def read_clean_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(read_accidents(spark, data_dir))


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_features(read_clean_accidents(spark, data_dir))


def write_temp_layer(df: DataFrame) -> str:
    """Write ``df`` to a temporary layer and return its path, for jobs that read a stored layer."""
    path = intermediate_path(df.sparkSession)
    write_layer(df, path)
    return path


def unpack_temp_exports(spark: SparkSession, data_dir: str) -> str:
    """Unpack the CSV files archived in the ``accident_csv`` table to a temporary directory and return its path."""
    temp_dir = intermediate_path(spark)
    unpack_exports(read_table(spark, data_dir, "accident_csv"), temp_dir)
    return temp_dir
