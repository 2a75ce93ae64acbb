"""Replay recorded messages through a streaming job for backfills and load tests."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from nearkin.operators.skew import skew_safe_join
from nearkin.sources.folders import Folder
from nearkin.streaming.job import StreamJob
from nearkin.streaming.topics import open_topic


def deliver_in_stages(
    recorded_df: DataFrame, inbox: Folder, quantiles: Sequence[float] = (0.5,)
) -> Iterator[DataFrame]:
    """Copy all recorded messages into ``inbox`` in stages, split at the approximate ``quantiles`` of ``msg_seq``.

    Yields the inbox as a stream after each stage. A query that runs only at those points never reads
    a partially written stage.
    """
    split_points = (
        recorded_df.approxQuantile("msg_seq", list(quantiles), 1e-4)
        if quantiles
        else []
    )
    bounds = [
        None,
        *(int(point) for point in split_points or [0] * len(quantiles)),
        None,
    ]
    for stage, (lower, upper) in enumerate(pairwise(bounds)):
        messages = (
            recorded_df if lower is None else recorded_df.where(col("msg_seq") > lower)
        )
        delivery_dir = inbox / f"delivery-{stage}"
        if delivery_dir.needs_writing():
            delivery_dir.write(
                messages if upper is None else messages.where(col("msg_seq") <= upper)
            )
        yield open_topic(recorded_df.sparkSession, inbox.path)


def replay(
    recorded_df: DataFrame, job: StreamJob, quantiles: Sequence[float] = (0.5,)
) -> None:
    """Stream recorded messages through ``job``, restarting it from its checkpoint between stages."""
    for messages in deliver_in_stages(recorded_df, job.folder / "inbox", quantiles):
        job.catch_up(messages)


def replay_records(recorded_df: DataFrame, job: StreamJob) -> None:
    """Like :func:`replay`, but drop ``msg_seq`` and restart the job near the midpoint of each shard's offsets."""
    midpoints = recorded_df.groupBy("shard").agg(
        expr("min(shard_offset) div 2 + max(shard_offset) div 2 AS middle")
    )
    records = skew_safe_join(recorded_df.drop("msg_seq"), midpoints, "shard")
    inbox = job.folder / "inbox"
    for stage, predicate in enumerate(
        ("shard_offset <= middle", "shard_offset > middle")
    ):
        if (delivery_dir := inbox / f"delivery-{stage}").needs_writing():
            delivery_dir.write(records.where(predicate).drop("middle"))
        job.catch_up(open_topic(job.spark, f"records:{inbox.path}"))


@contextmanager
def running(job: StreamJob) -> Iterator[Callable[[DataFrame], None]]:
    """Run ``job`` with no trigger delay and yield a function that sends messages and blocks until they're processed."""
    inbox = job.folder / "inbox"
    inbox.create()
    job.batch_seconds = 0
    query = job.start(open_topic(job.spark, inbox.path))

    def send(messages: DataFrame) -> None:
        # Stage the files and move them atomically so that the stream never reads a partial delivery.
        name = f"delivery-{len(inbox.subfolders())}"
        if (staging_dir := job.folder / f"_outbox/{name}").needs_writing():
            staging_dir.write(messages)
        staging_dir.move_to(inbox / name)
        # Wait twice: the first call may return based on a file listing that started before the move.
        for _ in range(2):
            query.processAllAvailable()

    try:
        yield send
    finally:
        query.stop()
