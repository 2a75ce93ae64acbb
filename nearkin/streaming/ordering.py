"""Persistent total ordering for a topic that is only ordered within each shard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from nearkin.streaming.history import POSITION_COLUMNS
from nearkin.streaming.job import StreamJob


class OrderedMessages(StreamJob):
    """Writes a topic's deduplicated messages to ``messages``, each with its payload and ``arrival_no``.

    Messages are ordered by the batch that first delivered them, then by ``shard_time``, shard and offset. All other
    jobs process the messages of such a topic in the same order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.messages = self.table(
            "messages",
            "shard int, shard_offset bigint, sent_at timestamp, shard_time timestamp, batch_no bigint, "
            "arrival_no bigint, payload string",
        )

    def in_arrival_order(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Assign ``msg_seq``, ignoring any value provided by the source."""
        if "shard" not in batch.columns:
            raise ValueError("lines of text have no shards to merge")
        return super().in_arrival_order(batch.drop("msg_seq"), batch_id)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        payloads = batch.groupBy(*POSITION_COLUMNS).agg(
            F.max(struct("sent_at", "payload")).payload.alias("payload")
        )
        new_df = self.arrival_order.numbers.part(batch_id).join(
            payloads, POSITION_COLUMNS
        )
        sequence_exprs = f"{batch_id}L AS batch_no", "msg_seq AS arrival_no"
        output_df = new_df.selectExpr(
            "shard", "shard_offset", "sent_at", "shard_time", *sequence_exprs, "payload"
        )
        self.messages.write(batch_id, output_df.sortWithinPartitions("arrival_no"))
