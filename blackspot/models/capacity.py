"""Cluster resource management for training. MLlib caches a few hundred bytes per row and scans them many times."""

import math
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK_SETTING = "spark.blackspot.trainingRowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000
_MIN_TASKS_SETTING = "spark.sql.files.minPartitionNum"

_large_fit_lock = threading.Lock()


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


@contextmanager
def room_to_fit(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Run fits that saturate all cores one at a time, so they don't evict each other's cached rows to disk.

    While the lock is held, file scans use enough partitions to give each task about :func:`get_rows_per_task` rows.
    Unlike a shuffle, this moves no data and preserves row order when a task is recomputed, which boosting requires.
    """
    n_cores = spark.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / (n_cores * get_rows_per_task(spark)))
    if n_waves <= 1:
        yield
        return
    with _large_fit_lock:
        previous_min_tasks = spark.conf.get(_MIN_TASKS_SETTING, None)
        spark.conf.set(
            _MIN_TASKS_SETTING, max(n_waves * n_cores, int(previous_min_tasks or 0))
        )
        try:
            yield
        finally:
            if previous_min_tasks is None:
                spark.conf.unset(_MIN_TASKS_SETTING)
            else:
                spark.conf.set(_MIN_TASKS_SETTING, previous_min_tasks)
