"""Read and restore raw accident CSV exports, stored as files or archived as a table of lines."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
    zeroifnull,
)

from blackspot.schema import ACCIDENT_COLUMNS
from blackspot.sources.reports import CSV_DIALECT
from blackspot.workspace import prepare_join_lookup, materialize

LINES_PER_PART = 1_000_000
FILES_PER_BATCH = 1000

# By default the file source skips files that are a week older than the newest one, such as a late backfill.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

RAW_SCHEMA = ", ".join(f"{name} string" for name in ACCIDENT_COLUMNS)

# CSV headers that include a unit. All others match their column name, ignoring case.
_CSV_HEADERS = {
    "distance_mi": "Distance(mi)",
    "temperature_f": "Temperature(F)",
    "wind_chill_f": "Wind_Chill(F)",
    "humidity_pct": "Humidity(%)",
    "pressure_in": "Pressure(in)",
    "visibility_mi": "Visibility(mi)",
    "wind_speed_mph": "Wind_Speed(mph)",
    "precipitation_in": "Precipitation(in)",
}
# Matches the suffix of a path written by unpack_exports, capturing the export directory and part number.
_UNPACKED_PART_PATTERN = r"(/file_name=[^/]*)/part=(\d+)/[^/]*$"

# Validate every file's header so that a schema mismatch fails the job instead of loading misaligned columns.
_EXPORT_OPTIONS = {
    **CSV_DIALECT,
    "enforceSchema": "false",
    "recursiveFileLookup": "true",
}


def column_name(heading: str) -> str:
    """Normalize a CSV header to a column name: ``Humidity(%)`` becomes ``humidity_pct``."""
    return re.sub(r"[^a-z0-9]+", "_", heading.lower().replace("%", "pct")).strip("_")


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory, with all columns as strings.

    Blank lines are skipped, empty and missing fields are null, and extra fields are dropped.
    """
    raw_df = spark.read.options(**_EXPORT_OPTIONS).csv(path)
    return raw_df.toDF(*map(column_name, raw_df.columns))


def stream_exports(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream exports from a directory, with all columns as strings and the source ``file_name`` added.

    A header mismatch fails the stream before any row of that micro-batch is loaded.
    """
    return (
        spark.readStream.schema(
            ", ".join(
                f"`{_CSV_HEADERS.get(name, name)}` string" for name in ACCIDENT_COLUMNS
            )
        )
        .options(
            **(_EXPORT_OPTIONS | FILE_STREAM_OPTIONS),
            maxFilesPerTrigger=files_per_batch,
        )
        .csv(input_dir)
        .withColumn("file_name", _extract_export_name(col("_metadata.file_path")))
        .toDF(*ACCIDENT_COLUMNS, "file_name")
    )


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a CSV file or directory as ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Large files are split into blocks. Lines are numbered per block, then offset by the line count of preceding blocks.
    """
    uri = col("_metadata.file_path")
    block_keys = ["export", "part", "block_start"]
    lines = materialize(
        spark.read.text(path, recursiveFileLookup=True).select(
            regexp_replace(uri, _UNPACKED_PART_PATTERN, "$1/").alias("export"),
            zeroifnull(
                regexp_extract(uri, _UNPACKED_PART_PATTERN, 2).try_cast("int")
            ).alias("part"),
            col("_metadata.file_block_start").alias("block_start"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    repeats_header = expr("int(part > 0 AND block_start = 0)")
    preceding_window = (
        Window.partitionBy("export")
        .orderBy(*block_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        lines.groupBy(*block_keys)
        .agg(
            (F.min("serial") + repeats_header).alias("first"),
            (count("*") - repeats_header).alias("n_lines"),
        )
        .withColumn("n_before", zeroifnull(F.sum("n_lines").over(preceding_window)))
        .withColumn("file_name", _extract_export_name(col("export")))
    )
    joined_df = lines.join(
        prepare_join_lookup(block_offsets, 160 + 3 * octet_length("export")), block_keys
    ).filter("serial >= first")
    return joined_df.selectExpr(
        "file_name", "n_before + serial - first + 1 AS line_no", "line_text"
    )


def check_headers(lines: DataFrame) -> None:
    """Raise ``ValueError`` unless every file's header lists the expected columns in order."""
    for header, file_name in (
        lines.filter("line_no = 1")
        .groupBy("line_text")
        .agg(F.min("file_name"))
        .toLocalIterator()
    ):
        if tuple(map(column_name, header.split(","))) != ACCIDENT_COLUMNS:
            raise ValueError(
                f"the header of {file_name} doesn't name the expected columns"
            )


def _extract_export_name(uri: Column) -> Column:
    """Extract the ``file_name=<name>`` partition value from a URI, falling back to the file's base name."""

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    partition_value = substring_index(substring_index(uri, "/file_name=", -1), "/", 1)
    base_name = percent_decode(substring_index(uri, "/", -1))
    return when(
        uri.contains("/file_name="), percent_decode(percent_decode(partition_value))
    ).otherwise(base_name)


def unpack_exports(
    lines: DataFrame, output_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Restore CSV files from an archive of ``file_name``, ``line_no`` and ``line_text`` into a new directory.

    A large export is split into parts that each repeat the header, so no single task has to write all of it.
    """
    lines_with_part = lines.withColumn(
        "part", expr(f"(line_no - 1) div {lines_per_part}")
    )
    later_parts = (
        lines_with_part.filter(col("line_no") > lines_per_part)
        .select("file_name", "part")
        .distinct()
    )
    headers = later_parts.join(lines.filter("line_no = 1"), "file_name")
    (
        lines_with_part.unionByName(headers)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
        .drop("line_no")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("file_name", "part")
        .text(output_dir)
    )
