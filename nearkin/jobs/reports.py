"""Read-only reports over the stored output of the streaming jobs. None of them consumes a topic.

``output`` is a job's output directory. Only committed batches are read, so reports are safe while the job is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from nearkin.sources.folders import Folder
from nearkin.sources.search_index import SearchIndex
from nearkin.streaming.matching import MatchLog, match_history
from nearkin.streaming.progress import ShardProgress
from nearkin.streaming.recommendations import Recommendations
from nearkin.streaming.windows import WordCounts, stored_match_rates


def lookup_matches(
    spark: SparkSession, output: str, post: int | None = None, posts: str | None = None
) -> DataFrame:
    """Look up a post's processing status and match history in online search.

    Pass either ``post``, a single post index, or ``posts``, the path of a table with a ``post_index`` column.
    """
    if (post is None) == (posts is None):
        raise ValueError("name either one post or a table of posts")
    log_df = MatchLog(spark, _require_existing_path(spark, output)).log.read()
    if post is None:
        return match_history(log_df, Folder(spark, posts).read("post_index bigint"))
    lookup_df = spark.range(1).select(lit(post).cast("bigint").alias("post_index"))
    return match_history(log_df.where(col("post_index") == post), lookup_df)


def report_recommendations(
    spark: SparkSession, output: str, index: str, count: int = 5
) -> DataFrame:
    """Report the current nearest neighbours of each indexed post, as maintained by recommend-posts."""
    return Recommendations(
        spark,
        _require_existing_path(spark, output),
        SearchIndex.open(spark, index),
        count,
    ).current()


def report_totals(spark: SparkSession, output: str) -> DataFrame:
    """Report online search message counts per shard: duplicate, corrupt, empty, processed and matched."""
    return MatchLog(spark, _require_existing_path(spark, output)).totals()


def report_word_counts(spark: SparkSession, output: str) -> DataFrame:
    """Aggregate the word counts stored by count-words, per window and word."""
    return WordCounts(spark, _require_existing_path(spark, output)).counts()


def report_match_rates(spark: SparkSession, output: str) -> DataFrame:
    """Sum the processed and matched posts that watch-match-rate has stored, per window."""
    return stored_match_rates(Folder(spark, _require_existing_path(spark, output)))


def report_shards(spark: SparkSession, output: str) -> DataFrame:
    """Sum the progress that watch-shards has stored, per topic and shard."""
    return ShardProgress(spark, _require_existing_path(spark, output)).report()


def _require_existing_path(spark: SparkSession, output: str) -> str:
    if not Folder(spark, output).exists():
        raise FileNotFoundError(f"no job has stored anything in {output}")
    return output
