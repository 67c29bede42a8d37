"""Materialization of intermediate results that survives executor loss, and size-checked broadcast joins.

All data is written under ``spark.checkpoint.dir``, the shared directory configured for the cluster.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from blackspot.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_SETTING = "spark.blackspot.broadcastLimitBytes"
# Stays below the 1 GiB default of spark.driver.maxResultSize.
MAX_DEFAULT_BROADCAST_LIMIT = 768 * 2**20

_lock = threading.RLock()
_application_folders: dict[tuple[str, str], str] = {}
_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    with _lock:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        if folder is None:
            if not _is_local(spark):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
                )
            folder = tempfile.mkdtemp(prefix="blackspot-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for a job's output in the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def _get_application_folder(spark: SparkSession) -> str:
    with _lock:
        cache_key = (spark.sparkContext.applicationId, get_shared_folder(spark))
        if cache_key not in _application_folders:
            folder = files.create_unique_subfolder(
                spark, f"{get_shared_folder(spark)}/intermediate"
            )
            folder.remove_at_exit()
            _application_folders[cache_key] = folder.path
        return _application_folders[cache_key]


def intermediate_path(spark: SparkSession) -> str:
    """Return a unique temporary path, cleaned up when the application or enclosing :func:`scratch_space` exits."""
    return (
        f"{_scratch_folder.get() or _get_application_folder(spark)}/{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the intermediate results that the current thread wrote within the block.

    Yields a function that works like :func:`materialize`, except that its output is retained after the block exits.
    """
    parent_folder = _scratch_folder.get() or _get_application_folder(spark)
    folder = files.create_unique_subfolder(spark, parent_folder)
    token = _scratch_folder.set(folder.path)
    try:
        yield lambda frame: _store(frame, f"{parent_folder}/{uuid.uuid4().hex}")
    finally:
        _scratch_folder.reset(token)
        folder.remove()


def _store(frame: DataFrame, path: str, **options: Any) -> DataFrame:
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to an :func:`intermediate_path` and read it back, so that it is computed only once.

    Unlike a checkpoint, a written table gives Spark accurate size statistics for choosing join strategies.
    """
    return _store(frame, intermediate_path(frame.sparkSession))


def materialize_splittable(frame: DataFrame, max_rows_per_group: int) -> DataFrame:
    """:func:`materialize` with row groups capped at ``max_rows_per_group``, so a file can be split across tasks."""
    return _store(
        frame,
        intermediate_path(frame.sparkSession),
        **{"parquet.block.row.count.limit": max_rows_per_group},
    )


def materialize_with_metric(frame: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """:func:`materialize` a DataFrame and also return an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(frame.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"]


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes: the session's setting, or else one eighth of the smallest heap (capped)."""
    heap_sizes = [spark._jvm.Runtime.getRuntime().maxMemory()]
    if not _is_local(spark):
        heap_sizes.append(spark._jsc.sc().executorMemory() * 2**20)
    return int(
        spark.conf.get(
            BROADCAST_LIMIT_SETTING,
            str(min(min(heap_sizes) // 8, MAX_DEFAULT_BROADCAST_LIMIT)),
        )
    )


def prepare_join_lookup(frame: DataFrame, row_bytes: Column) -> DataFrame:
    """Materialize the smaller side of a join and add a join hint based on its measured size.

    ``row_bytes`` is the in-memory size of a row. Up to the broadcast limit, a broadcast join avoids shuffling the large
    side. Above it, a sort-merge join shuffles both sides and adaptive query execution splits skewed partitions.
    """
    materialized_df, n_bytes = materialize_with_metric(frame, total_bytes(row_bytes))
    return materialized_df.hint(
        "broadcast" if n_bytes <= broadcast_limit(frame.sparkSession) else "merge"
    )


def total_bytes(row_bytes: Column) -> Column:
    return coalesce(F.sum(row_bytes.cast("bigint")), lit(0))


def repartition_across_cores(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the default parallelism, for tables with few but expensive rows, such as detailed geometries."""
    return frame.repartition(frame.sparkSession.sparkContext.defaultParallelism, *keys)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 8
) -> list:
    """Run independent Spark actions concurrently, so that short stages don't leave the cluster idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
