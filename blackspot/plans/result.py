"""The result type shared by all jobs."""

import logging
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

log = logging.getLogger("blackspot")


class JobResult(NamedTuple):
    """A job's main output and its summary metrics for monitoring."""

    table: DataFrame
    figures: dict[str, Any]


def finish_job(job_name: str, table: DataFrame, **metrics: Any) -> JobResult:
    log.info("%s finished: %s", job_name, metrics)
    return JobResult(table, metrics)
