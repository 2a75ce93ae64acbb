"""Jobs that prepare raw posts for search and export them as a feed."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from nearkin.operators.numbering import take_first_posts
from nearkin.operators.preparation import prepare_titles, build_stable_index_map
from nearkin.scratch import materialize
from nearkin.settings import START_INDEX
from nearkin.sources import schemas
from nearkin.sources.feed import write_feed
from nearkin.sources.folders import Folder
from nearkin.sources.months import Month, prepared_posts_table, raw_posts_table
from nearkin.sources.tables import read_posts

log = logging.getLogger(__name__)


class PreparedMonth(NamedTuple):
    posts: DataFrame
    rows_read: int


def file_by_month(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write raw posts partitioned by year and month."""
    raw_table = raw_posts_table(spark, output)
    raw_table.write(Folder(spark, source).read(schemas.SUBMISSIONS))
    return raw_table.read(*raw_table.months())


def prepare_month(
    spark: SparkSession,
    source: str,
    year: int,
    month: int,
    output: str,
    stop_words: Collection[str],
    start_index: int = 0,
) -> PreparedMonth:
    """Tokenize the posts in one monthly partition and assign their post indexes.

    Fails if ``output`` already exists. Pass an empty string as ``output`` to skip the write.
    """
    if output:
        Folder(spark, output).require_absent()
    raw_df = raw_posts_table(spark, source).read((year, month))
    rows_read = raw_df.count()
    log.info("read %d raw rows of %d-%02d", rows_read, year, month)
    posts = prepare_titles(raw_df, stop_words, start_index)
    return PreparedMonth(
        Folder(spark, output).write(posts) if output else materialize(posts), rows_read
    )


def prepare_months(
    spark: SparkSession,
    source: str,
    output: str,
    stop_words: Collection[str],
    months: Sequence[Month] | None = None,
) -> DataFrame:
    """Prepare the given months (all by default) into one table with post indexes that increase across months.

    A restart skips completed months and reprocesses an incomplete one. Backfilling a month older than a
    completed one is rejected, since its post indexes would be out of order.
    """
    prepared_table = prepared_posts_table(spark, output)
    next_index = _get_next_post_index(
        prepared_table.read(*prepared_table.finished_months())
    )
    for month in sorted(
        raw_posts_table(spark, source).months() if months is None else months
    ):
        partition_dir = prepared_table.folder(month)
        if partition_dir.needs_writing():
            prepared_table.require_in_order(month)
            posts, _ = prepare_month(
                spark, source, *month, partition_dir.path, stop_words, next_index
            )
            next_index = max(next_index, _get_next_post_index(posts))
    return prepared_table.read(*prepared_table.finished_months())


def map_post_indexes(
    spark: SparkSession, source: str, output: str, start_index: int = START_INDEX
) -> DataFrame:
    """Write a deterministic mapping from each post id in a raw posts table to a contiguous post index."""
    return Folder(spark, output).write(
        build_stable_index_map(
            Folder(spark, source).read(schemas.SUBMISSIONS), start_index
        )
    )


def export_feed(
    spark: SparkSession, source: str, output: str, first: int | None = None
) -> DataFrame:
    """Export tokenized posts as JSON Lines, optionally limited to the ``first`` N in post index order."""
    Folder(spark, output).require_absent()
    posts = read_posts(spark, source)
    export_df = posts if first is None else take_first_posts(posts, first)
    write_feed(export_df if first is None else export_df.orderBy("line_no"), output)
    return export_df


def _get_next_post_index(posts: DataFrame) -> int:
    return posts.selectExpr("coalesce(max(post_index) + 1, 0)").first()[0]
