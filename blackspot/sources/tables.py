"""Schemas and readers for the named Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from blackspot import schema

TABLE_SCHEMAS = {
    "accidents": schema.ACCIDENT_SCHEMA,
    "accident_updates": schema.UPDATE_SCHEMA,
    "accident_csv": schema.CSV_LINE_SCHEMA,
    "scoring_log": schema.SCORING_LOG_SCHEMA,
    "state_boundaries": schema.STATE_SCHEMA,
    "county_boundaries": schema.COUNTY_SCHEMA,
    "boundary_features": schema.RELEASE_SCHEMA,
    "boundary_shapefiles": schema.SHAPEFILE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_counties(spark: SparkSession, boundary_dir: str) -> DataFrame:
    return read_table(spark, boundary_dir, "county_boundaries")


def read_states(spark: SparkSession, boundary_dir: str) -> DataFrame:
    return read_table(spark, boundary_dir, "state_boundaries")
