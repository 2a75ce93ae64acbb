"""Restartable end-to-end pipeline covering preparation, indexing and stream matching."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from nearkin.jobs.preparation import prepare_months
from nearkin.operators.lsh import MinHasher
from nearkin.settings import DEFAULT_SETTING, LshSetting
from nearkin.sources.feed import write_feed
from nearkin.sources.folders import Folder
from nearkin.sources.months import Month, prepared_posts_table
from nearkin.sources.search_index import SearchIndex
from nearkin.streaming.matching import FrozenIndexMatcher
from nearkin.streaming.topics import open_topic


def match_months(
    spark: SparkSession,
    source: str,
    indexed: Month,
    streamed: Month,
    output: str,
    stop_words: Collection[str],
    k: int = DEFAULT_SETTING.k,
    r: int = DEFAULT_SETTING.r,
) -> DataFrame:
    """Prepare two months of raw posts, index one, stream the other and report each post's best match.

    Each stage persists its result under ``output``, and a restart skips completed stages.
    """
    hasher = MinHasher.of(LshSetting(k, r))
    output_dir = Folder(spark, output)
    prepared_table = prepared_posts_table(spark, (output_dir / "prepared").path)
    prepare_months(
        spark, source, prepared_table.root.path, stop_words, [indexed, streamed]
    )
    indexed_df = prepared_table.read(indexed)
    streamed_df = prepared_table.read(streamed)

    archive_df = indexed_df.selectExpr("post_index AS id", "filtered AS tokens")
    index = SearchIndex.open_or_build(archive_df, (output_dir / "index").path, hasher)

    # A post present in both months reuses its indexed id and is sent as an update, which prevents a self-match.
    feed_df = streamed_df.join(
        indexed_df.selectExpr("post_id", "post_index AS old_index"), "post_id", "left"
    ).selectExpr(
        "post_id", "coalesce(old_index, post_index) AS id", "filtered AS tokens"
    )
    feed_dir = output_dir / "feed"
    if feed_dir.needs_writing():
        write_feed(feed_df, feed_dir.path)

    matcher = FrozenIndexMatcher(spark, (output_dir / "search").path, index)
    matcher.catch_up(open_topic(spark, f"lines:{feed_dir.path}"))
    return (
        matcher.log.read()
        .join(feed_df.selectExpr("id AS post_index", "post_id"), "post_index")
        .join(
            indexed_df.selectExpr("post_index AS match_index", "post_id AS match_id"),
            "match_index",
            "left",
        )
        .select("post_id", "match_id", "sim")
    )
