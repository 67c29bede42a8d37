"""Parallel reader for the objects of a large array in a JSON file.

Spark's JSON reader parses a whole document in one task, as one row. This module instead uses the text reader to split
the file into *fragments* at every ``{``. Running totals of quotes and braces then identify which splits fall inside a
string, and which start a *child*: an object whose only enclosing object is the document root.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get_json_object,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from blackspot.workspace import materialize, scratch_space

_BLOCK_KEYS = ["file", "block"]
# Matches the text between a key and the first object in its value.
_AFTER_KEY_PATTERN = r'"\s*+:[^":}]*+\z'


def read_array_objects(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read the array at each file's top-level ``key``, returning one row per object as a JSON string in ``value``.

    Non-object elements are skipped, and malformed objects are returned unchanged. A file with unterminated strings or
    unbalanced braces, such as a truncated download, raises ``ValueError``.
    """
    with scratch_space(spark) as persist_result:
        fragments = materialize(
            spark.read.text(path, lineSep="{").select(
                col("_metadata.file_path").alias("file"),
                col("_metadata.file_block_start").alias("block"),
                monotonically_increasing_id().alias("place"),
                "value",
            )
        )
        children = materialize(
            _assign_child_index(fragments)
            .join(fragments, [*_BLOCK_KEYS, "place"])
            .groupBy("file", "child")
            .agg(
                sort_array(collect_list(struct("block", "place", "value")))[
                    "value"
                ].alias("parts")
            )
            .select(
                "file",
                "child",
                concat(lit("{"), array_join("parts", "{")).alias("value"),
            )
        )
        # A child's text extends to the next child. If that one starts a new member, the text ends with the member's key.
        is_target_key = (
            col("value").rlike(f'"{re.escape(key)}{_AFTER_KEY_PATTERN}').alias("wanted")
        )
        members = children.filter(col("value").rlike(_AFTER_KEY_PATTERN)).select(
            "file", col("child").alias("after"), is_target_key
        )
        member_ranges = members.withColumn(
            "last", lead("after").over(Window.partitionBy("file").orderBy("after"))
        )
        candidates = children.join(materialize(member_ranges.filter("wanted")), "file")
        objects = candidates.filter("child > after AND (last IS NULL OR child <= last)")
        return persist_result(
            objects.select(
                coalesce(get_json_object("value", "$"), "value").alias("value")
            )
        )


def _assign_child_index(fragments: DataFrame) -> DataFrame:
    """Assign each fragment the index of its ``child`` within the file. Text before the first child gets index 0."""
    text = col("text")
    token_counts = fragments.withColumn(
        "text", regexp_replace("value", r"\\.", "")
    ).select(
        *_BLOCK_KEYS,
        "place",
        _count_occurrences(text, '"').alias("quotes"),
        _closing_braces(text).alias("closed_from_outside"),
        _closing_braces(concat(lit('"'), text)).alias("closed_from_string"),
    )
    opens_object = (col("all_quotes") - col("quotes")) % 2 == 0
    depth_delta = when(opens_object, 1 - col("closed_from_outside")).otherwise(
        -col("closed_from_string")
    )
    depth_df = _with_running_total(
        _with_running_total(materialize(token_counts), "all_quotes", col("quotes")),
        "depth",
        depth_delta,
    )

    # A file's first fragment has no opening brace but is counted as if it did, so depth 1 is outside the root object.
    is_balanced = (
        (F.sum("quotes") % 2 == 0) & (F.sum(depth_delta) == 1) & (count("*") > 1)
    )
    if (
        malformed := depth_df.groupBy("file")
        .agg(is_balanced.alias("closes"))
        .filter("NOT closes")
        .first()
    ):
        raise ValueError(f"not a complete JSON object: {malformed.file}")
    starts_child = opens_object & (col("depth") - depth_delta == 2)
    return _with_running_total(depth_df, "child", starts_child.cast("int")).select(
        *_BLOCK_KEYS, "place", "child"
    )


def _with_running_total(fragments: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a per-file running total of ``value``. A window partition holds at most one block, or one row per block."""
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_totals = fragments.groupBy(*_BLOCK_KEYS).agg(F.sum(value).alias(name))
    block_offsets = block_totals.withColumn(
        name, zeroifnull(F.sum(name).over(preceding_window))
    )
    block_running_total = F.sum(value).over(
        Window.partitionBy(*_BLOCK_KEYS).orderBy("place")
    )
    return materialize(
        fragments.join(block_offsets, _BLOCK_KEYS).withColumn(
            name, col(name) + block_running_total
        )
    )


def _closing_braces(text: Column) -> Column:
    """Count closing braces outside strings. The text must have no escapes; its last string may be unterminated."""
    return _count_occurrences(regexp_replace(text, '"[^"]*+"?', ""), "}")


def _count_occurrences(text: Column, character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(character)))
