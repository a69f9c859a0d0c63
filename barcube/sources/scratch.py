"""Materialize intermediate tables in the shared directory set by `spark.checkpoint.dir`.

Materialized tables survive executor loss and give Spark accurate size statistics for join planning.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession

from barcube.functions.columns import aliased_columns
from barcube.session import is_local_mode
from barcube.sources.files import FileSystem, write_parquet

_folders_in_scope: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory."""
    path = f"{_get_checkpoint_dir(spark)}/barcube-{purpose}-{uuid.uuid4().hex}"
    scoped_paths = _folders_in_scope.get()
    if scoped_paths is not None:
        scoped_paths.append(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back, truncating the lineage."""
    return materialize_with_cleanup(rows.sparkSession, lambda: rows)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete any intermediate scratch tables it created."""
    path = new_scratch_path(spark, "scratch")
    with scratch_scope(spark):
        rows = build()
        write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and return the result with global aggregates computed in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, *aliased_columns(**aggregates))),
        observation.get,
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created in this scope, invalidating DataFrames backed by them."""
    scoped_paths: list[str] = []
    token = _folders_in_scope.set(scoped_paths)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for path in scoped_paths:
            FileSystem(spark, path).remove(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="barcube-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()
