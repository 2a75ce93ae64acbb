"""Metrics for a block of Spark code: elapsed time, shuffle volume and rows read by lookups."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from nearkin.sources.folders import Folder


@dataclass
class ResourceUsage:
    seconds: float = 0.0
    shuffles: int = 0
    shuffle_rows: int = 0
    shuffle_bytes: int = 0


_current_usage: ContextVar[ResourceUsage | None] = ContextVar("usage", default=None)
_rows_read: ContextVar[Accumulator | None] = ContextVar("rows read", default=None)


@contextmanager
def measure() -> Iterator[ResourceUsage]:
    """Time the block and accumulate shuffle metrics for every DataFrame it materializes."""
    usage = ResourceUsage()
    token = _current_usage.set(usage)
    start_time = time.perf_counter()
    try:
        yield usage
    finally:
        usage.seconds = time.perf_counter() - start_time
        _current_usage.reset(token)


@contextmanager
def count_rows_read(spark: SparkSession) -> Iterator[Accumulator]:
    """Count the rows read from keyed tables by lookups in the block, including rows that match no requested key."""
    token = _rows_read.set(spark.sparkContext.accumulator(0))
    try:
        yield _rows_read.get()
    finally:
        _rows_read.reset(token)


def rows_read() -> Accumulator | None:
    """Return the accumulator of the active :func:`count_rows_read` context, if any."""
    return _rows_read.get()


def write_parquet(df: DataFrame, folder: Folder) -> None:
    """Write ``df`` to a new folder, recording its shuffle metrics in the active :func:`measure` context, if any."""
    usage = _current_usage.get()
    if usage is None:
        df.write.parquet(folder.path)
        return
    # Unlike DataFrameWriter, a SQL INSERT exposes its executed plan and metrics.
    folder.create()
    statement = df.sparkSession.sql(
        "INSERT INTO {table} SELECT * FROM {df}", table=folder.read(df.schema), df=df
    )
    nodes = [statement._jdf.queryExecution().executedPlan().commandPhysicalPlan()]
    while nodes:
        node = nodes.pop()
        name = node.nodeName()
        if name == "Exchange":
            usage.shuffles += 1
            usage.shuffle_rows += node.metrics().apply("shuffleRecordsWritten").value()
            usage.shuffle_bytes += node.metrics().apply("shuffleBytesWritten").value()
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            children = node.children()
            nodes.extend(children.apply(i) for i in range(children.size()))
