"""Running independent Spark jobs side by side from driver threads."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

R = TypeVar("R")


def concurrently(
    tasks: Mapping[str, Callable[[], R]],
    max_workers: int | None = None,
    spark: SparkSession | None = None,
) -> dict[str, R]:
    """Run independent Spark jobs from separate threads; results by name, in the order given.

    The scheduler then runs their stages side by side, so a job with few
    tasks does not leave the rest of the cluster idle.  Each task inherits the
    caller's Spark local properties and tags (job group, description,
    scheduler pool) through ``spark`` (by default the active session), so
    cancelling the caller's jobs cancels them too.  All tasks finish before
    the first error, if any, is raised.
    """
    if not tasks:
        return {}
    session = spark or SparkSession.getActiveSession()
    inherit = inheritable_thread_target(session) if session is not None else (lambda task: task)
    with ThreadPoolExecutor(max_workers=max_workers or len(tasks)) as pool:
        futures = {name: pool.submit(inherit(task)) for name, task in tasks.items()}
    return {name: future.result() for name, future in futures.items()}
