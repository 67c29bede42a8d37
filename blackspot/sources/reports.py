"""Sinks for reports. Each overwrites its output directory."""

import json

from pyspark.sql import Column, DataFrame, SparkSession

from blackspot.sources import files

# Standard CSV: quotes inside a field are doubled, there is no other escape character, and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_report(report: DataFrame, path: str, *sort_columns: Column | str) -> None:
    """Write an aggregated report as a single sorted CSV file with a header. Not meant for row-level accident data."""
    report.repartition(1).sortWithinPartitions(*sort_columns).write.mode(
        "overwrite"
    ).options(**CSV_DIALECT).csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV report with an explicit schema, so that codes keep their leading zeros."""
    strict_reader = spark.read.options(
        **CSV_DIALECT, multiLine="true", enforceSchema="false", mode="FAILFAST"
    )
    return strict_reader.schema(schema).csv(path)


def write_json_document(df: DataFrame, path: str) -> dict:
    """Write a single-row DataFrame as a JSON document, including null fields, and read it back as a dict."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    spark = df.sparkSession
    return json.loads(
        "".join(
            files.read_text(spark, part)
            for part in files.glob_paths(spark, f"{path}/part-*")
        )
    )


def write_lines(df: DataFrame, column: str, path: str, *partition_columns: str) -> None:
    """Write a string column as text with one value per line, partitioned by ``partition_columns``."""
    writer = (
        df.select(column, *partition_columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    writer.partitionBy(*partition_columns).text(path)


def write_table(
    df: DataFrame, path: str, read_session: SparkSession | None = None
) -> DataFrame:
    """Write a Parquet table and read it back.

    Streaming micro-batches run in a session with adaptive query execution disabled; pass ``read_session`` to avoid it.
    """
    df.write.mode("overwrite").parquet(path)
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(path)
