"""Registry of named jobs, for the command line and the test suite."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tokenflow.plans import jobs

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(jobs, name)
    for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
}
