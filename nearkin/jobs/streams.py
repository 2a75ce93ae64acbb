"""Entry points for the streaming jobs.

``topic`` is ``kafka://<servers>/<topic>``, ``lines:<folder>``, ``records:<folder>`` or a directory of Parquet messages.
Each job stores its checkpoint and tables under ``output`` and resumes from there. It triggers a micro-batch every ten
seconds until it is stopped or, with ``until_idle``, until all available messages are processed.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from nearkin.operators.lsh import MinHasher
from nearkin.settings import (
    NEAR_DUPLICATE_THRESHOLD,
    DEFAULT_SETTING,
    START_INDEX,
    LshSetting,
)
from nearkin.sources.idf_store import load_idf_model
from nearkin.sources.search_index import SearchIndex
from nearkin.sources.tables import get_or_create_hash_family
from nearkin.sources.token_store import TokenStore
from nearkin.streaming.ingest import CommentIngest, IdfWeights, TokenUpserts
from nearkin.streaming.job import PostJob
from nearkin.streaming.matching import (
    CommentMatcher,
    FrozenIndexMatcher,
    GrowingIndexMatcher,
    PublishedTableMatcher,
)
from nearkin.streaming.ordering import OrderedMessages
from nearkin.streaming.progress import ShardProgress, combine_topics
from nearkin.streaming.recommendations import Recommendations
from nearkin.streaming.topics import open_topic
from nearkin.streaming.windows import MatchRates, RecentPairs, WordCounts


def decode_posts(
    spark: SparkSession, topic: str, output: str, until_idle: bool = False
) -> StreamingQuery:
    """Validate the post topic, storing decoded posts and quarantining corrupt messages."""
    return PostJob(spark, output).start(open_topic(spark, topic), until_idle)


def order_messages(
    spark: SparkSession, topic: str, output: str, until_idle: bool = False
) -> StreamingQuery:
    """Deduplicate a topic's messages and store them with stable sequence numbers, merging shards by send time."""
    return OrderedMessages(spark, output).start(open_topic(spark, topic), until_idle)


def match_posts(
    spark: SparkSession,
    topic: str,
    index: str,
    output: str,
    store: str | None = None,
    until_idle: bool = False,
) -> StreamingQuery:
    """Log each incoming post's best match in a frozen index, and optionally upsert the post into a token store.

    The index may be rebuilt while the job runs. Each batch queries the latest version, which is recorded in the log.
    """
    token_store = TokenStore.open(spark, store) if store else None
    job = FrozenIndexMatcher(spark, output, SearchIndex.open(spark, index), token_store)
    return job.start(open_topic(spark, topic), until_idle)


def match_published(
    spark: SparkSession,
    topic: str,
    bands: str,
    store: str,
    output: str,
    k: int = DEFAULT_SETTING.k,
    r: int = DEFAULT_SETTING.r,
    hash_family: str | None = None,
    until_idle: bool = False,
) -> StreamingQuery:
    """Log each incoming post's best match in a published band table, which must use the same hash configuration."""
    hasher = MinHasher(
        LshSetting(k, r), get_or_create_hash_family(spark, hash_family, k)
    )
    job = PublishedTableMatcher(
        spark, output, bands, TokenStore.open(spark, store), hasher
    )
    return job.start(open_topic(spark, topic), until_idle)


def recommend_posts(
    spark: SparkSession,
    topic: str,
    index: str,
    output: str,
    count: int = 5,
    threshold: float = NEAR_DUPLICATE_THRESHOLD,
    until_idle: bool = False,
) -> StreamingQuery:
    """Store each indexed post's nearest neighbours, and keep them and the index in sync with the topic."""
    job = Recommendations(
        spark, output, SearchIndex.open(spark, index), count, threshold
    )
    return job.start(open_topic(spark, topic), until_idle)


def grow_index(
    spark: SparkSession, topic: str, index: str, output: str, until_idle: bool = False
) -> StreamingQuery:
    """Log each incoming post's best match, then add the post to the index."""
    job = GrowingIndexMatcher(spark, output, SearchIndex.open(spark, index))
    return job.start(open_topic(spark, topic), until_idle)


def upsert_tokens(
    spark: SparkSession, topic: str, store: str, output: str, until_idle: bool = False
) -> StreamingQuery:
    """Upsert incoming posts into a token store."""
    return TokenUpserts(spark, output, TokenStore.open(spark, store)).start(
        open_topic(spark, topic), until_idle
    )


def weigh_words(
    spark: SparkSession, topic: str, model: str, output: str, until_idle: bool = False
) -> StreamingQuery:
    """Weight the words of incoming posts with a saved inverse document frequency (IDF) model."""
    return IdfWeights(spark, output, load_idf_model(spark, model)).start(
        open_topic(spark, topic), until_idle
    )


def count_words(
    spark: SparkSession,
    topic: str,
    output: str,
    seconds: int = 30,
    slide: int = 10,
    until_idle: bool = False,
) -> StreamingQuery:
    """Count the words of incoming posts over sliding windows."""
    return WordCounts(spark, output, seconds, slide).start(
        open_topic(spark, topic), until_idle
    )


def watch_match_rate(
    spark: SparkSession, topic: str, index: str, output: str, until_idle: bool = False
) -> StreamingQuery:
    """Match incoming posts, and count processed and matched posts per ten-second window."""
    return MatchRates(spark, output, SearchIndex.open(spark, index)).start(
        open_topic(spark, topic), until_idle
    )


def watch_bursts(
    spark: SparkSession,
    topic: str,
    output: str,
    seconds: int = 30,
    threshold: float = NEAR_DUPLICATE_THRESHOLD,
    until_idle: bool = False,
) -> StreamingQuery:
    """Log pairs of similar posts sent within ``seconds`` of each other."""
    return RecentPairs(spark, output, seconds, threshold).start(
        open_topic(spark, topic), until_idle
    )


def ingest_comments(
    spark: SparkSession,
    topic: str,
    output: str,
    start_index: int = START_INDEX,
    until_idle: bool = False,
) -> StreamingQuery:
    """Assign indexes to incoming comments and store their token hashes."""
    return CommentIngest(spark, output, start_index).start(
        open_topic(spark, topic), until_idle
    )


def match_comments(
    spark: SparkSession,
    topic: str,
    output: str,
    k: int = DEFAULT_SETTING.k,
    r: int = DEFAULT_SETTING.r,
    until_idle: bool = False,
) -> StreamingQuery:
    """Log each incoming comment's best match among earlier comments."""
    return CommentMatcher(spark, output, MinHasher.of(LshSetting(k, r))).start(
        open_topic(spark, topic), until_idle
    )


def watch_shards(
    spark: SparkSession,
    posts: str,
    comments: str,
    output: str,
    until_idle: bool = False,
) -> StreamingQuery:
    """Track delivery counts, offsets and peak load for each shard of the post and comment topics."""
    topics = combine_topics(
        {"posts": open_topic(spark, posts), "comments": open_topic(spark, comments)}
    )
    return ShardProgress(spark, output).start(topics, until_idle)
