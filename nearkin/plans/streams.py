"""Queries that replay a recorded topic through a streaming job and return the job's stored output.

Unless noted otherwise, each replay stops the job halfway and resumes it from its checkpoint.
"""

from __future__ import annotations

from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from nearkin.jobs import reports, upkeep
from nearkin.jobs.end_to_end import match_months
from nearkin.jobs.indexing import (
    compact_index,
    fit_idf,
    publish_bands,
    republish_index,
    save_bands,
)
from nearkin.operators.lsh import MinHasher
from nearkin.operators.numbering import take_first_posts
from nearkin.operators.skew import skew_safe_join
from nearkin.plans import inputs
from nearkin.plans.inputs import (
    ARCHIVE_SQL,
    ARRIVALS_SQL,
    archive_index,
    archive_store,
    scored_pairs_sql,
)
from nearkin.scratch import run_concurrently, new_scratch_path
from nearkin.settings import NEAR_DUPLICATE_THRESHOLD, NEAR_DUPLICATE_SETTING
from nearkin.sources.folders import Folder
from nearkin.sources.idf_store import load_idf_model
from nearkin.sources.tables import read_table, table_path
from nearkin.streaming.ingest import CommentIngest, IdfWeights, TokenUpserts
from nearkin.streaming.job import CommentJob, MessageJob, PostJob
from nearkin.streaming.matching import (
    CommentMatcher,
    FrozenIndexMatcher,
    GrowingIndexMatcher,
    PublishedTableMatcher,
)
from nearkin.streaming.ordering import OrderedMessages
from nearkin.streaming.progress import ShardProgress, combine_topics
from nearkin.streaming.recommendations import Recommendations
from nearkin.streaming.replay import deliver_in_stages, replay, replay_records, running
from nearkin.streaming.windows import (
    MatchRates,
    RecentPairs,
    WordCounts,
    stored_match_rates,
)

Job = TypeVar("Job", bound=MessageJob)


def _run_replay_job(
    spark: SparkSession, data_dir: str, job_class: type[Job], *job_args: object
) -> Job:
    job = job_class(spark, new_scratch_path(spark, "stream"), *job_args)
    replay(
        read_table(
            spark,
            data_dir,
            "comment_feed" if isinstance(job, CommentJob) else "post_feed",
        ),
        job,
    )
    return job


def stream_decode_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message in the post topic and set its status to 'ok', 'empty' or 'corrupt'."""
    return (
        _run_replay_job(spark, data_dir, PostJob)
        .received.read()
        .select("msg_seq", "status", "post_index", "tokens")
    )


STREAM_DECODE_POSTS_SQL = f"""
    WITH {ARRIVALS_SQL}
    SELECT msg_seq, CASE WHEN tokens IS NULL THEN 'corrupt' WHEN len(tokens) = 0 THEN 'empty' ELSE 'ok' END AS status,
           post_index, tokens
    FROM decoded
"""


def stream_quarantined_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post topic's corrupt messages, which are quarantined for the producer to fix."""
    return (
        _run_replay_job(spark, data_dir, PostJob)
        .quarantine.read()
        .select("msg_seq", "shard", "shard_offset", "payload")
    )


STREAM_QUARANTINED_POSTS_SQL = f"""
    WITH {ARRIVALS_SQL}
    SELECT DISTINCT msg_seq, shard, shard_offset, payload FROM post_feed JOIN decoded USING (msg_seq)
    WHERE tokens IS NULL
"""


def stream_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main online search: find each incoming post's best match in the static archive index."""
    index = archive_index(spark, data_dir, inputs.read_stored_hasher(spark, data_dir))
    return (
        _run_replay_job(spark, data_dir, FrozenIndexMatcher, index, index.store)
        .log.read()
        .drop("index_version")
    )


def stream_live_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match log of an online search whose index is rebuilt mid-stream, without a restart.

    The rebuilt index includes the first half of the incoming posts.
    """
    index, store, incoming_posts = run_concurrently(
        spark,
        *(
            partial(loader, spark, data_dir)
            for loader in (archive_index, archive_store, inputs.new_posts)
        ),
    )
    midpoint_seq = (
        take_first_posts(incoming_posts.select("id"), incoming_posts.count() // 2)
        .agg(F.max("id"))
        .first()[0]
    )
    in_first_half = coalesce(col("msg_seq") <= lit(midpoint_seq), lit(False))
    messages = read_table(spark, data_dir, "post_feed")
    job = FrozenIndexMatcher(spark, new_scratch_path(spark, "stream"), index, store)
    with running(job) as send:
        send(messages.where(in_first_half))
        republish_index(spark, store.folder.parent.path, index.path)
        send(messages.where(~in_first_half))
    return job.log.read().select(
        "msg_seq", "post_index", "index_version", "match_index", "sim"
    )


def audit_index_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the post topic into the archive index's token store only, then report which posts need reindexing."""
    index = archive_index(spark, data_dir)
    _run_replay_job(spark, data_dir, TokenUpserts, index.store)
    return upkeep.audit_index(spark, index.path)


def stream_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each post message a stable sequence number based only on its shard, offset and event time."""
    job = OrderedMessages(spark, new_scratch_path(spark, "stream"))
    replay_records(read_table(spark, data_dir, "post_feed"), job)
    return job.messages.read().drop("payload")


def stream_growing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each incoming post's best match in an index that is updated with every incoming post."""
    return _run_replay_job(
        spark, data_dir, GrowingIndexMatcher, archive_index(spark, data_dir)
    ).log.read()


def stream_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts processed and matched by online search per 10-second event-time window."""
    return stored_match_rates(
        _run_replay_job(
            spark, data_dir, MatchRates, archive_index(spark, data_dir)
        ).folder
    )


def stream_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the online search job's stored batches into delivery counts by shard and outcome."""
    job = _run_replay_job(
        spark, data_dir, FrozenIndexMatcher, archive_index(spark, data_dir)
    )
    return reports.report_totals(spark, job.folder.path)


def lookup_post_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archived or streamed post appears in the match log, along with its match history."""
    job = _run_replay_job(
        spark, data_dir, FrozenIndexMatcher, archive_index(spark, data_dir)
    )
    post_ids_folder = Folder(spark, new_scratch_path(spark, "indexes"))
    post_ids_folder.write(
        job.processed_indexes()
        .select("post_index")
        .union(inputs.archive(spark, data_dir).select("id"))
    )
    return reports.lookup_matches(spark, job.folder.path, posts=post_ids_folder.path)


def stream_published_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and publish the archive's buckets, then return each incoming post's bucket hits and best match."""
    lists_path = new_scratch_path(spark, "band-lists")
    bands_path = new_scratch_path(spark, "band-table")
    save_bands(
        spark,
        table_path(data_dir, "post_tokens"),
        lists_path,
        hash_family=table_path(data_dir, "hash_family"),
    )
    _, store = run_concurrently(
        spark,
        lambda: publish_bands(spark, lists_path, bands_path),
        lambda: archive_store(spark, data_dir),
    )
    hasher = inputs.read_stored_hasher(spark, data_dir)
    return (
        _run_replay_job(
            spark, data_dir, PublishedTableMatcher, bands_path, store, hasher
        )
        .log.read()
        .drop("index_version")
    )


def stream_compact_and_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact an incremental index halfway through the replay and return the match log with per-post update counts."""
    index = archive_index(spark, data_dir)
    job_path = new_scratch_path(spark, "stream")
    deliveries = deliver_in_stages(
        read_table(spark, data_dir, "post_feed"), Folder(spark, job_path) / "inbox"
    )
    GrowingIndexMatcher(spark, job_path, index).catch_up(next(deliveries))
    resumed_job = GrowingIndexMatcher(spark, job_path, compact_index(spark, index.path))
    resumed_job.catch_up(next(deliveries))
    match_log = resumed_job.log.read()
    update_counts = resumed_job.index.store.current().selectExpr(
        "id AS post_index", "updates"
    )
    return skew_safe_join(match_log, update_counts, "post_index").select(
        *match_log.columns, "updates"
    )


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's five most similar posts, precomputed for the archive and updated from the post topic."""
    index = archive_index(spark, data_dir, MinHasher.of(NEAR_DUPLICATE_SETTING))
    return _run_replay_job(spark, data_dir, Recommendations, index).current()


def stream_token_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every incoming post into the archive's token store and return its final state."""
    store = _run_replay_job(
        spark, data_dir, TokenUpserts, archive_store(spark, data_dir)
    ).store
    return store.current().toDF("post_index", "tokens", "last_seq", "updates")


STREAM_TOKEN_UPSERT_SQL = f"""
    WITH {ARCHIVE_SQL}, {ARRIVALS_SQL},
    versions AS (SELECT post_index, tokens, msg_seq FROM arrivals UNION ALL SELECT id, tokens, NULL FROM stored)
    SELECT post_index, first(tokens ORDER BY msg_seq DESC NULLS LAST) AS tokens, max(msg_seq) AS last_seq,
           count(msg_seq) AS updates
    FROM versions GROUP BY post_index
"""


def stream_idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each incoming post using a saved IDF model fitted on the archive."""
    model_path = new_scratch_path(spark, "idf")
    fit_idf(spark, table_path(data_dir, "post_tokens"), model_path)
    return _run_replay_job(
        spark, data_dir, IdfWeights, load_idf_model(spark, model_path)
    ).weights.read()


STREAM_IDF_WEIGHTS_SQL = f"""
    WITH {ARCHIVE_SQL}, {ARRIVALS_SQL},
    held AS (SELECT unnest(list_distinct(tokens)) AS token FROM stored),
    model AS (SELECT token, count(*) AS df FROM held GROUP BY token),
    words AS (SELECT msg_seq, unnest(tokens) AS token, post_index FROM arrivals),
    terms AS (SELECT *, count(*) AS tf FROM words GROUP BY ALL)
    SELECT terms.*, tf * ln(((SELECT count(*) FROM stored) + 1) / (coalesce(df, 0) + 1)) AS weight
    FROM terms LEFT JOIN model USING (token)
"""


def stream_window_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in incoming posts over 30-second windows that slide every 10 seconds."""
    return _run_replay_job(spark, data_dir, WordCounts).counts()


STREAM_WINDOW_WORD_COUNTS_SQL = f"""
    WITH {ARRIVALS_SQL},
    words AS (SELECT sent_at, unnest(tokens) AS token FROM arrivals WHERE sent_at IS NOT NULL)
    SELECT make_timestamp((floor(epoch_us(sent_at) / 1e7)::BIGINT - back) * 10000000) AS window_start, token,
           count(*) AS occurrences
    FROM words, range(3) steps(back) GROUP BY ALL
"""


def stream_recent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of near-duplicates by finding all similar post pairs sent within 30 seconds of each other."""
    return _run_replay_job(spark, data_dir, RecentPairs).pairs.read()


STREAM_RECENT_PAIRS_SQL = f"""
    WITH {ARRIVALS_SQL}, {scored_pairs_sql("arrivals", "arrivals")}
    SELECT id_a AS seq_a, id_b AS seq_b, a.post_index AS index_a, b.post_index AS index_b, sim
    FROM scored JOIN arrivals a ON a.id = id_a JOIN arrivals b ON b.id = id_b
    WHERE id_a < id_b AND index_a != index_b AND sim >= {NEAR_DUPLICATE_THRESHOLD}
      AND abs(epoch_us(a.sent_at) - epoch_us(b.sent_at)) <= 30000000
"""


def stream_comment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the comment topic, numbering each comment and storing its token hashes."""
    return _run_replay_job(spark, data_dir, CommentIngest).hashes.read()


def stream_comment_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each incoming comment to the most similar earlier comment across all threads."""
    return _run_replay_job(spark, data_dir, CommentMatcher, MinHasher.of()).log.read()


def stream_shard_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery and message counts, consumed and missing offsets, and peak load per shard of both topics."""
    job = ShardProgress(spark, new_scratch_path(spark, "stream"))
    feed_names = "post_feed", "comment_feed"
    deliveries = (
        deliver_in_stages(read_table(spark, data_dir, name), job.folder / name)
        for name in feed_names
    )
    for posts, comments in zip(*deliveries, strict=True):
        job.catch_up(combine_topics({"posts": posts, "comments": comments}))
    return job.report()


STREAM_SHARD_PROGRESS_SQL = """
    WITH deliveries AS (SELECT 'posts' AS topic, * FROM post_feed UNION ALL SELECT 'comments', * FROM comment_feed),
    peaks AS (
        SELECT topic, shard, max(n) AS peak FROM (
            SELECT topic, shard, count(DISTINCT msg_seq) AS n FROM deliveries WHERE sent_at IS NOT NULL
            GROUP BY topic, shard, floor(epoch_us(sent_at) / 1e7)
        ) GROUP BY ALL
    )
    SELECT topic, shard, count(*) AS deliveries, count(DISTINCT msg_seq) AS messages,
           min(shard_offset) AS first_offset, max(shard_offset) AS last_offset,
           last_offset - first_offset + 1 - count(DISTINCT shard_offset) AS missing_offsets,
           coalesce(max(peak), 0) AS peak_messages
    FROM deliveries LEFT JOIN peaks USING (topic, shard) GROUP BY topic, shard
"""


def raw_titles_to_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on raw posts: index December 2014 and stream January 2015 against it."""
    source_path = inputs.write_monthly_partitions(spark, data_dir)
    output_path = new_scratch_path(spark, "end-to-end")
    return match_months(
        spark,
        source_path,
        (2014, 12),
        (2015, 1),
        output_path,
        inputs.stop_words(spark, data_dir),
    )
