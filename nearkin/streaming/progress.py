"""Consumer progress metrics per topic and shard."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

from nearkin.streaming.history import SequenceAssigner, filter_unseen_rows
from nearkin.streaming.job import BATCH_SECONDS, StreamJob
from nearkin.streaming.windows import window_start


def combine_topics(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Union topics of any schema into one stream, with a struct column per topic that is null for other topics."""
    return _union(
        messages.select(struct("*").alias(name)) for name, messages in topics.items()
    )


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


class ShardProgress(StreamJob):
    """Counts deliveries, messages and offsets per shard of :func:`combine_topics`, without parsing payloads."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        key_schema = "topic string, shard int, window_start timestamp"
        self.deliveries = self.table(
            "deliveries",
            f"{key_schema}, msg_seq bigint, shard_offset bigint, deliveries bigint",
        )
        self.increments = self.table(
            "progress",
            f"{key_schema}, deliveries bigint, messages bigint, offsets bigint, lowest bigint, highest bigint",
        )

    def in_arrival_order(self, batch: DataFrame, batch_id: int) -> DataFrame:
        def assign_sequence(topic: str) -> DataFrame:
            messages = batch.where(batch[topic].isNotNull()).select(f"{topic}.*")
            if "msg_seq" not in messages.columns:
                messages = SequenceAssigner(self.folder / "arrivals" / topic).number(
                    messages, batch_id
                )
            return messages.withColumn("topic", lit(topic))

        return _union(map(assign_sequence, batch.columns))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        counts_df = batch.groupBy(
            "topic", "shard", window_start(BATCH_SECONDS), "msg_seq", "shard_offset"
        ).count()
        deliveries_df = self.deliveries.write(
            batch_id, counts_df.withColumnRenamed("count", "deliveries")
        )
        new_messages = filter_unseen_rows(
            deliveries_df, self.deliveries, batch_id, ["msg_seq", "topic"]
        )
        new_offsets = filter_unseen_rows(
            deliveries_df, self.deliveries, batch_id, ["shard_offset", "topic", "shard"]
        )
        events = (
            deliveries_df,
            new_messages.selectExpr("topic", "shard", "window_start", "1L AS message"),
            new_offsets.selectExpr(
                "topic", "shard", "shard_offset AS new_offset"
            ).distinct(),
        )
        increments = (
            _union(events)
            .groupBy("topic", "shard", "window_start")
            .agg(
                F.sum("deliveries").alias("deliveries"),
                count("message").alias("messages"),
                count("new_offset").alias("offsets"),
                F.min("new_offset").alias("lowest"),
                F.max("new_offset").alias("highest"),
            )
        )
        self.increments.write(batch_id, increments)

    def report(self) -> DataFrame:
        """Return deliveries, distinct messages, offset range, missing offsets and peak load per topic and shard."""
        aggregations = [
            F.sum(name).alias(name) for name in ("deliveries", "messages", "offsets")
        ]
        aggregations += [
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        ]
        window_totals = (
            self.increments.read()
            .groupBy("topic", "shard", "window_start")
            .agg(*aggregations)
        )
        peak_messages = expr(
            "max(if(window_start IS NULL, 0, messages)) AS peak_messages"
        )
        return (
            window_totals.groupBy("topic", "shard")
            .agg(*aggregations, peak_messages)
            .selectExpr(
                "topic",
                "shard",
                "deliveries",
                "messages",
                "lowest AS first_offset",
                "highest AS last_offset",
                "highest - lowest + 1 - offsets AS missing_offsets",
                "peak_messages",
            )
        )
