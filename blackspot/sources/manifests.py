"""Versioned manifests that list a table's files. A change is committed by writing the next manifest."""

import json

from pyspark.sql import SparkSession

from blackspot.sources import files

_MANIFEST_DIR = "_manifests"


def read_latest_manifest(
    spark: SparkSession, table_path: str
) -> tuple[int, dict] | None:
    """Return the version and content of a table's latest manifest, or ``None`` if it has no manifests."""
    paths = files.glob_paths(spark, f"{table_path}/{_MANIFEST_DIR}/*.json")
    if not paths:
        return None
    return int(paths[-1].rpartition("/")[2].removesuffix(".json")), json.loads(
        files.read_text(spark, paths[-1])
    )


def commit_manifest(
    spark: SparkSession, table_path: str, version: int, content: dict
) -> files.OwnedPath:
    """Write a manifest atomically. This fails if another writer has already committed the version."""
    return files.write_text_atomically(
        spark, f"{table_path}/{_MANIFEST_DIR}/{version:012d}.json", json.dumps(content)
    )
