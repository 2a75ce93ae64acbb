"""Base classes for streaming jobs, covering triggers, restarts, deduplication and corrupt messages.

A job keeps its state in tables rather than in Spark's state store. Messages may be arbitrarily late, so no
watermark could expire such state, and downstream jobs read the tables anyway. Each table gets one
part per batch, written at most once, which makes batch replay idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from nearkin.operators.decoding import decode_comments, decode_posts
from nearkin.scratch import run_concurrently, scratch_scope
from nearkin.sources import schemas
from nearkin.sources.folders import Folder
from nearkin.sources.part_log import PartLog
from nearkin.streaming.history import SequenceAssigner, filter_unseen_rows

BATCH_SECONDS = 10


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables under ``path``."""

    batch_seconds = BATCH_SECONDS

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.arrival_order = SequenceAssigner(self.folder / "arrivals")

    def start(self, messages: DataFrame, until_idle: bool = False) -> StreamingQuery:
        """Start the query, triggering every ``batch_seconds``. With ``until_idle``, drain the backlog and stop."""

        def run_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.process_batch(self.in_arrival_order(batch, batch_id), batch_id)

        trigger = (
            {"availableNow": True}
            if until_idle
            else {"processingTime": f"{self.batch_seconds} seconds"}
        )
        writer = messages.writeStream.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )
        return writer.trigger(**trigger).foreachBatch(run_batch).start()

    def catch_up(self, messages: DataFrame) -> StreamingQuery:
        """Process all messages that arrived since the last run and return the terminated query."""
        query = self.start(messages, until_idle=True)
        query.awaitTermination()
        return query

    def in_arrival_order(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch with a ``msg_seq`` column, assigning one if the source does not provide it."""
        return (
            batch
            if "msg_seq" in batch.columns
            else self.arrival_order.number(batch, batch_id)
        )

    @abstractmethod
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Spark replays the last batch after a failure."""

    def table(self, name: str, schema: str) -> PartLog:
        return PartLog(self.folder / name, schema)

    def label(self, batch_id: int) -> str:
        """Return the idempotency key for writing a batch to a store outside the job's folder."""
        stream_id = (self.folder / "checkpoint").read_note("metadata")["id"]
        return f"batch {batch_id} of stream {stream_id}"


class MessageJob(StreamJob):
    """A job that deduplicates and decodes messages, quarantines corrupt ones and handles valid ones."""

    decoded_columns: str

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.received = self.table(
            "received", f"{schemas.ENVELOPE}, status string, {self.decoded_columns}"
        )
        self.quarantine = self.table("quarantine", schemas.ENVELOPE)

    @abstractmethod
    def decode(self, messages: DataFrame) -> DataFrame:
        """Add ``status`` and the ``decoded_columns``."""

    def handle(self, messages: DataFrame, batch_id: int) -> None:
        """Process a batch's new, valid messages, which are already stored. Must be idempotent; a no-op by default."""

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        decoded_df = self.decode(
            filter_unseen_rows(batch, self.received, batch_id, ["msg_seq"]).distinct()
        )
        decoded_df = decoded_df.withColumn(
            "payload", expr("if(status = 'corrupt', payload, NULL)")
        )
        received_df = self.received.write(batch_id, decoded_df)
        run_concurrently(
            self.spark,
            lambda: self.handle(received_df.where("status = 'ok'"), batch_id),
            lambda: self.quarantine.write(
                batch_id, received_df.where("status = 'corrupt'").select(*batch.columns)
            ),
        )


class PostJob(MessageJob):
    """Consumes the post topic. By default it only validates messages and stores the decoded posts."""

    decoded_columns = "post_index bigint, tokens array<string>"

    def decode(self, messages: DataFrame) -> DataFrame:
        return decode_posts(messages)


class CommentJob(MessageJob):
    """Consumes the comment topic. Deleted comments are stored but not passed to :meth:`handle`."""

    decoded_columns = "link_id string, body string"

    def decode(self, messages: DataFrame) -> DataFrame:
        return decode_comments(messages)
