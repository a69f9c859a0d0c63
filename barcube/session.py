"""Helpers for creating a SparkSession and running independent Spark jobs concurrently."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_RECOMMENDED_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A load reruns many small plans; cache their generated code to avoid repeating codegen and JIT compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Rows are already clustered by partition, so the writer can skip its sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


def start_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. `master` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("barcube").config(
        map={**_RECOMMENDED_CONFIG, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run steps concurrently so that one step's straggler tasks don't leave the cluster idle.

    Results are returned in input order. An exception is raised only after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(step)
            )
            for step in steps
        ]
    return [future.result() for future in futures]
