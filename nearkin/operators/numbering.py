"""Consecutive row numbers in a given order, without a single-partition window over the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
)

from nearkin.scratch import materialize

# Relative error of the approximate quantile used as the cutoff for the first N rows, as a fraction of all rows.
_QUANTILE_RELATIVE_ERROR = 1e-4


def add_row_numbers(
    df: DataFrame, order_by: list[str], output_column: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``start``, ordered by ``order_by``, which must be a unique key.

    Rows are range-partitioned and numbered per partition, then offset by the row count of the preceding partitions.
    Only the offsets, one row per partition, go through a single task and are broadcast.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_at": monotonically_increasing_id()}
        )
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("_range")) - col("rows")
    offsets = (
        indexed_df.groupBy("_range")
        .agg(F.count("*").alias("rows"), F.min("_at").alias("first"))
        .select("_range", (preceding_rows - col("first")).alias("_offset"))
    )
    row_number = col("_at") + col("_offset") + start
    return indexed_df.join(broadcast(offsets), "_range").select(
        *df.columns, row_number.alias(output_column)
    )


def take_first_posts(posts: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` posts with the lowest integer ids, numbered from 1 in ``line_no``.

    ``orderBy().limit()`` would move them all to a single partition. Pre-filtering on a quantile that is
    guaranteed to lie above the last of them keeps most of a large table out of the sort.
    """
    if count < 0:
        raise ValueError("the number of posts must not be negative")
    quantile = (count + 1) / max(1, posts.count()) + 2 * _QUANTILE_RELATIVE_ERROR
    if quantile < 1:
        cutoff_id = posts.agg(
            percentile_approx("id", quantile, round(1 / _QUANTILE_RELATIVE_ERROR))
        ).first()[0]
        posts = posts.where(col("id") <= cutoff_id)
    return add_row_numbers(posts, ["id"], "line_no", start=1).where(
        col("line_no") <= count
    )
