"""Upsert updates into a layer that holds the current version of each accident, using file-level copy-on-write.

A merge never modifies existing files. It appends files containing the new versions, plus the unchanged rows from only
those files that hold a superseded version. It then commits a manifest of the layer's active files. A merge that fails
before the commit is invisible to readers and can be retried. Only one merge may run at a time.

Files that the latest manifest doesn't list are never read again; :func:`retired_files` lists them for clean-up.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    struct,
    substring_index,
    url_decode,
    when,
)

from blackspot.operators.revisions import (
    get_latest_versions,
    supersedes,
    with_null_update_id,
)
from blackspot.plans.result import JobResult, finish_job
from blackspot.sources import files
from blackspot.sources.layers import (
    PARTITION_COLUMN,
    to_storage_layout,
    cluster_by_state,
    list_files,
    read_files,
    read_layer,
    write_layer,
)
from blackspot.sources.manifests import commit_manifest, read_latest_manifest
from blackspot.workspace import (
    broadcast_limit,
    prepare_join_lookup,
    materialize_with_metric,
    scratch_space,
    total_bytes,
)

# Estimated broadcast size of one id in bytes, without and with its update_id.
_ID_BYTES = "96 + 2 * octet_length(id)"
_VERSION_BYTES = f"{_ID_BYTES} + 8"


class _ChangeSet(NamedTuple):
    """The rows to upsert, the ids whose stored version they supersede, and the files to rewrite."""

    rows: DataFrame
    n_rows: int
    revised: DataFrame
    touched: list[str]


def store_accidents(spark: SparkSession, typed_path: str, layer_path: str) -> JobResult:
    """Initialise a layer of current versions from typed accidents, deduplicated by id."""
    layer = write_layer(
        get_latest_versions(with_null_update_id(read_layer(spark, typed_path))),
        layer_path,
    )
    return finish_job("store", layer.rows, n_rows=layer.n_rows)


def merge_updates(spark: SparkSession, updates_path: str, layer_path: str) -> JobResult:
    """Upsert accidents into the layer, rewriting only the files that contain superseded versions."""
    if files.glob_paths(spark, f"{layer_path}/part-*"):
        raise ValueError(f"{layer_path} isn't partitioned by state")
    existing_files = list_files(spark, layer_path)
    if read_latest_manifest(spark, layer_path) is None:
        commit_manifest(spark, layer_path, 0, {"files": sorted(existing_files)})
    version, manifest = read_latest_manifest(spark, layer_path)

    with scratch_space(spark):
        changes, n_changes, updated_ids, affected_files = _detect_changes(
            spark.read.parquet(updates_path), layer_path, manifest["files"]
        )
        if n_changes:
            unchanged_rows = read_files(spark, layer_path, affected_files).join(
                updated_ids, "id", "anti"
            )
            rows = to_storage_layout(unchanged_rows).unionByName(
                cluster_by_state(to_storage_layout(changes))
            )
            rows.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(layer_path)
            active_files = set(manifest["files"]).difference(affected_files) | (
                list_files(spark, layer_path) - existing_files
            )
            commit_manifest(
                spark, layer_path, version + 1, {"files": sorted(active_files)}
            )
    return finish_job(
        "merge",
        read_layer(spark, layer_path),
        n_changes=n_changes,
        n_files_rewritten=len(affected_files),
    )


def retired_files(spark: SparkSession, layer_path: str) -> JobResult:
    """List the files that the latest manifest doesn't reference. Don't delete them while a merge is running."""
    manifest = read_latest_manifest(spark, layer_path)
    unreferenced_files = (
        list_files(spark, layer_path).difference(manifest[1]["files"])
        if manifest
        else ()
    )
    return finish_job(
        "retired-files",
        read_layer(spark, layer_path),
        retired=sorted(unreferenced_files),
    )


def _detect_changes(
    updates: DataFrame, layer_path: str, file_names: list[str]
) -> _ChangeSet:
    """Compare a batch with the layer by ``id`` and ``update_id``. Its other columns are only needed for the write."""
    spark = updates.sparkSession
    file_name = url_decode(substring_index("_metadata.file_path", "/", -2)).alias(
        "stored_in"
    )
    stored = read_files(spark, layer_path, file_names, file_name)
    latest, (n_latest, n_bytes) = materialize_with_metric(
        get_latest_versions(updates.select(*stored.drop("stored_in").columns)),
        struct(count("*"), total_bytes(expr(_VERSION_BYTES))),
    )
    versions = latest.select("id", "update_id").hint(
        "broadcast" if n_bytes <= broadcast_limit(spark) else "merge"
    )

    observation = Observation()
    is_newer = col("is_news")
    matches = (
        stored.select("id", col("update_id").alias("stored_id"), "stored_in")
        .join(versions, "id")
        .withColumn("is_news", supersedes(col("stored_id"), is_stored=lit(True)))
        .observe(
            observation,
            count_if(~is_newer).alias("n_stale"),
            collect_set(when(is_newer, col("stored_in"))).alias("touched"),
        )
    )
    matched_ids = _ids(matches, "is_news")
    n_stale = observation.get["n_stale"]
    affected_files = observation.get["touched"]
    changes = (
        latest.join(matched_ids.filter(~is_newer), "id", "anti") if n_stale else latest
    )
    return _ChangeSet(
        changes, n_latest - n_stale, matched_ids.filter(is_newer), affected_files
    )


def _ids(accidents: DataFrame, *more: str) -> DataFrame:
    """Build an id lookup that joins to full records without shuffling them, provided it fits the broadcast limit."""
    return prepare_join_lookup(accidents.select("id", *more), expr(_ID_BYTES))
