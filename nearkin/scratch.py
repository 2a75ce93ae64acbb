"""Scratch space for intermediate results, kept on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from nearkin import metering
from nearkin.sources.folders import Folder, TemporaryFolder

_current_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="nearkin-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, deleted when its :func:`scratch_scope` or the application exits."""
    parent = _current_scope.get() or TemporaryFolder(spark, get_checkpoint_dir(spark))
    return (parent / f"{prefix}-{uuid.uuid4().hex[:12]}").path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit so that they do not accumulate in long-running jobs."""
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage.

    Unlike a checkpoint, a Parquet table supports column pruning and row counts from footer metadata, and
    gives Spark accurate size statistics for planning broadcast joins.
    """
    folder = Folder(df.sparkSession, new_scratch_path(df.sparkSession, "table"))
    metering.write_parquet(df, folder)
    return folder.read(df.schema)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps in parallel threads to use otherwise idle cores, and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
