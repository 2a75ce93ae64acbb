"""Deduplication across micro-batches and assignment of sequence numbers in arrival order."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, monotonically_increasing_id

from nearkin.operators.numbering import add_row_numbers
from nearkin.scratch import materialize
from nearkin.sources.folders import Folder
from nearkin.sources.part_log import PartLog

# Maximum number of ranges in a predicate pushed down to the history scan.
MAX_RANGES = 32

# Number of offsets within a shard that a single task sorts.
OFFSETS_PER_BLOCK = 1 << 16

POSITION_COLUMNS = ["shard_offset", "shard"]
_ENVELOPE_COLUMNS = ["msg_seq", "shard", "shard_offset", "sent_at", "payload"]


def build_range_filter(df: DataFrame, column: str, bucket_width: int = 1) -> Column:
    """Build a predicate that covers all values of an integer column and can be pushed down to Parquet.

    Values more than ``bucket_width`` apart get separate ranges, so an outlier does not pull in everything in between.
    """
    while True:
        ranges = (
            df.groupBy(expr(f"{column} div {bucket_width}"))
            .agg(F.min(column), F.max(column))
            .take(MAX_RANGES + 1)
        )
        if len(ranges) <= MAX_RANGES:
            predicates = (
                col(column).between(low, high)
                for _, low, high in ranges
                if low is not None
            )
            return reduce(operator.or_, predicates, lit(False))
        bucket_width *= MAX_RANGES // 2


def filter_unseen_rows(
    df: DataFrame, log: PartLog, batch_id: int, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key was not logged by an earlier batch.

    The first key column must be a stream position. The log scan is limited to the batch's ranges of that column.
    """
    if batch_id == 0:
        return df
    seen_df = log.read(batch_id).where(build_range_filter(df, key_cols[0], 1024))
    return df.join(seen_df.select(*key_cols), list(key_cols), "left_anti").select(
        *df.columns
    )


class SequenceAssigner:
    """Assigns a zero-based ``msg_seq`` for sources that lack one, ordered by batch and then within each batch.

    A replayed batch gets the same sequence numbers, and a redelivered message keeps its original one.
    """

    def __init__(self, folder: Folder) -> None:
        position_schema = "msg_seq bigint, shard int, shard_offset bigint"
        self.numbers = PartLog(
            folder / "numbers",
            f"{position_schema}, sent_at timestamp, shard_time timestamp",
        )
        self.marks = PartLog(
            folder / "marks",
            "shard int, last_offset bigint, last_seq bigint, last_time timestamp",
        )

    def number(self, batch: DataFrame, batch_id: int) -> DataFrame:
        watermarks = (
            self.marks.part(batch_id - 1) if batch_id else self.marks.read(before=0)
        )
        start = watermarks.selectExpr("coalesce(max(last_seq) + 1, 0)").first()[0]
        if "file" in batch.columns:
            messages = assigned_df = self._lines(batch, start)
        else:
            messages, assigned_df = self._records(batch, batch_id, watermarks, start)
        by_shard = watermarks.union(
            assigned_df.select("shard", "shard_offset", "msg_seq", "sent_at")
        ).groupBy("shard")
        self.marks.write(
            batch_id,
            by_shard.agg(*(F.max(name).alias(name) for name in watermarks.columns[1:])),
        )
        return messages.select(*_ENVELOPE_COLUMNS)

    @staticmethod
    def _lines(batch: DataFrame, start: int) -> DataFrame:
        """Number text lines. Spark reads each file once, so every line is a new message regardless of content."""
        lines = materialize(batch.withColumn("line", monotonically_increasing_id()))
        numbered_df = add_row_numbers(lines, ["file", "line"], "msg_seq", start)
        return numbered_df.selectExpr(
            "*", "0 AS shard", "msg_seq AS shard_offset", "timestamp(NULL) AS sent_at"
        )

    def _records(
        self, batch: DataFrame, batch_id: int, watermarks: DataFrame, start: int
    ) -> tuple[DataFrame, DataFrame]:
        """Number records keyed by shard and offset, merging shards by send time and preserving their offset order."""
        possible_duplicates = batch.join(watermarks, "shard").where(
            "shard_offset <= last_offset"
        )
        seen_df = self.numbers.read(batch_id).where(
            build_range_filter(possible_duplicates, "shard_offset", 1024)
        )
        positions_df = batch.groupBy(*POSITION_COLUMNS).agg(
            F.max("sent_at").alias("sent_at")
        )
        new_df = _with_shard_watermark(
            materialize(positions_df.join(seen_df, POSITION_COLUMNS, "left_anti")),
            watermarks,
        )
        numbered_df = add_row_numbers(
            new_df, ["shard_time", "shard", "shard_offset"], "msg_seq", start
        )
        assigned_df = self.numbers.write(batch_id, numbered_df.select(*seen_df.columns))
        return (
            batch.join(
                assigned_df.union(seen_df).select(*POSITION_COLUMNS, "msg_seq"),
                POSITION_COLUMNS,
            ),
            assigned_df,
        )


def _with_shard_watermark(messages: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add ``shard_time``, the running maximum of ``sent_at`` per shard, which is monotonic despite late or null times.

    A backlog may be skewed toward one shard, so the maximum is computed within offset blocks and then across blocks.
    """
    blocked_df = messages.withColumn(
        "block", expr(f"shard_offset div {OFFSETS_PER_BLOCK}")
    )
    preceding_blocks = (
        Window.partitionBy("shard")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_max_df = (
        blocked_df.groupBy("shard", "block")
        .agg(F.max("sent_at").alias("latest"))
        .join(watermarks, "shard", "left")
    )
    block_start_df = block_max_df.select(
        "shard",
        "block",
        greatest(F.max("latest").over(preceding_blocks), "last_time").alias("start"),
    )
    running_max = F.max("sent_at").over(
        Window.partitionBy("shard", "block").orderBy("shard_offset")
    )
    return blocked_df.join(block_start_df, ["shard", "block"]).select(
        *messages.columns, greatest(running_max, "start").alias("shard_time")
    )
