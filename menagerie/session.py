"""Spark session creation and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Job results do not depend on these settings, so an externally created session also works.
_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def open_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the jobs. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName("menagerie").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle.

    The actions inherit the caller's job group and scheduler pool. All of them finish before the first error is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
