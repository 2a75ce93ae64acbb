"""Tests for streaming jobs across batch boundaries, failures and restarts. All messages are synthetic."""

import json
import random
from datetime import datetime, timedelta, timezone

import pytest

from nearkin import LshSetting, cli
from nearkin.jobs import reports, streams
from nearkin.operators.lsh import MinHasher
from nearkin.sources import schemas
from nearkin.sources.search_index import SearchIndex
from nearkin.sources.token_store import TokenStore
from nearkin.streaming.job import PostJob
from nearkin.streaming.progress import ShardProgress, combine_topics
from nearkin.streaming.topics import open_topic
from tests.brute_force import assert_rows_equal
from tests.frames import snapshot_mtimes, table

START_TIME = datetime(2015, 2, 8, tzinfo=timezone.utc)
ARCHIVE = {0: "quick brown fox", 1: "fox brown quick", 2: "spark streams posts"}

# With one hash per band, small sets that share any token are almost certain to become candidates.
EXHAUSTIVE_HASHER = MinHasher.of(LshSetting(120, 1))


def make_post_message(seq, index, text, offset_seconds=0):
    return (
        seq,
        seq % 2,
        seq,
        START_TIME + timedelta(seconds=offset_seconds),
        json.dumps({"index": index, "text": text.split()}),
    )


@pytest.fixture
def send(spark, tmp_path):
    """Provide a function that appends messages to a topic and returns the topic as a streaming DataFrame."""

    def publish_messages(messages):
        table(spark, messages, schemas.ENVELOPE).coalesce(1).write.mode(
            "append"
        ).parquet(str(tmp_path / "topic"))
        return open_topic(spark, str(tmp_path / "topic"))

    return publish_messages


def test_match_posts_upserts_token_store_without_modifying_index(
    spark, posts, send, tmp_path
):
    index_path, store_path, output_path = (
        str(tmp_path / name) for name in ("index", "store", "job")
    )
    SearchIndex.build(posts(ARCHIVE), index_path, MinHasher.of())
    TokenStore.load(posts(ARCHIVE), store_path)
    mtimes = snapshot_mtimes(tmp_path / "index")
    for message in (
        make_post_message(1, 2, "something else"),
        make_post_message(2, 7, "spark streams posts"),
    ):
        send([message])
        streams.match_posts(
            spark,
            str(tmp_path / "topic"),
            index_path,
            output_path,
            store_path,
            until_idle=True,
        ).awaitTermination()
    assert_rows_equal(
        spark.read.parquet(f"{output_path}/matches").select(
            "post_index", "match_index"
        ),
        [(2, None), (7, 2)],
    )
    assert TokenStore.open(spark, store_path).fetch_range(2, 1).first().tokens == [
        "something",
        "else",
    ]
    assert snapshot_mtimes(tmp_path / "index") == mtimes


def random_text(rng):
    return " ".join(
        rng.sample("abcde", rng.randint(1, 3))
        + [f"own{rng.random()}"] * rng.randint(0, 1)
    )


def test_corrupt_messages_are_quarantined_once(spark, send, tmp_path):
    job = PostJob(spark, tmp_path / "job")
    corrupt_message = (2, 3, 44, None, "{bad")
    job.catch_up(send([make_post_message(1, 7, "a a"), corrupt_message]))
    job.catch_up(send([corrupt_message, make_post_message(0, 8, "")]))
    assert_rows_equal(job.quarantine.read(), [corrupt_message])
    decoded_df = job.received.read().select("msg_seq", "status", "tokens")
    assert_rows_equal(
        decoded_df, [(0, "empty", []), (1, "ok", ["a", "a"]), (2, "corrupt", None)]
    )


@pytest.mark.parametrize(
    "command, prepare, result, rows",
    [
        ("decode-posts", None, "received", 2),
        ("order-messages", None, "messages", 2),
        ("grow-index", ("build-index", "--index"), "matches", 2),
        ("watch-match-rate", ("build-index", "--index"), "rates", 1),
        ("upsert-tokens", ("load-tokens", "--store"), "../saved/version=1/tokens", 3),
        ("weigh-words", ("fit-idf", "--model"), "weights", 4),
        ("count-words", None, "counts", 6),
        ("watch-bursts", None, "pairs", 1),
        ("ingest-comments", None, "hashes", 2),
        ("match-comments", None, "matches", 2),
        ("watch-shards", None, "deliveries", 4),
    ],
)
def test_streaming_jobs_run_from_cli(
    spark, send, tmp_path, command, prepare, result, rows
):
    post_and_comment = {"text": ["a", "b"], "link_id": "p", "body": "a b"}
    send(
        [
            (seq, 0, seq, START_TIME, json.dumps(post_and_comment | {"index": seq}))
            for seq in (1, 2)
        ]
    )
    topic_path = str(tmp_path / "topic")
    archive_path = str(tmp_path / "archive")
    options = (
        ["--posts", topic_path, "--comments", topic_path]
        if command == "watch-shards"
        else ["--topic", topic_path]
    )
    if prepare:
        table(spark, [(0, "p", ["a"])], schemas.POST_TOKENS).write.parquet(archive_path)
        artifact_options = [prepare[1], str(tmp_path / "saved")]
        cli.main([prepare[0], "--source", archive_path, *artifact_options])
        options += artifact_options
    cli.main([command, *options, "--output", str(tmp_path / "job"), "--until-idle"])
    assert spark.read.parquet(str(tmp_path / "job" / result)).count() == rows


def test_job_runs_until_stopped(spark, send, tmp_path):
    job = PostJob(spark, tmp_path / "job")
    query = job.start(send([make_post_message(1, 7, "a")]))
    try:
        while not query.lastProgress:
            assert not query.awaitTermination(1)
        assert query.isActive and job.received.read().count() == 1
    finally:
        query.stop()


def select_window_counts(counts_df):
    return counts_df.selectExpr(
        f"unix_seconds(window_start) - {int(START_TIME.timestamp())}",
        "token",
        "occurrences",
    )


def test_shard_progress_detects_duplicates_across_batches(spark, send, tmp_path):
    job = ShardProgress(spark, tmp_path / "job")
    job.catch_up(
        combine_topics(
            {
                "posts": send(
                    [make_post_message(8, 1, "a"), make_post_message(2, 1, "a", 10)]
                )
            }
        )
    )
    job.catch_up(
        combine_topics(
            {
                "posts": send(
                    [
                        make_post_message(8, 1, "a"),
                        make_post_message(8, 1, "a"),
                        make_post_message(4, 1, "a", 9),
                    ]
                )
            }
        )
    )
    assert_rows_equal(
        reports.report_shards(spark, job.folder.path), [("posts", 0, 5, 3, 2, 8, 4, 2)]
    )


def test_searching_published_bands_requires_matching_hash_family(
    spark, posts, send, tmp_path
):
    archive_path, saved_path, published_path, store_path, family_path = (
        str(tmp_path / name) for name in ("posts", "lists", "bands", "store", "f")
    )
    rows = [
        (index, "p", text.split())
        for index, text in (ARCHIVE | {3: "quick brown fox"}).items()
    ]
    table(spark, rows, schemas.POST_TOKENS).write.parquet(archive_path)
    table(
        spark, [(n, 7**n % 10**15, n) for n in range(400)], schemas.HASH_FAMILY
    ).write.parquet(family_path)
    cli.main(
        [
            "save-bands",
            "--source",
            archive_path,
            "--output",
            saved_path,
            "--hash-family",
            family_path,
        ]
    )
    cli.main(["publish-bands", "--source", saved_path, "--output", published_path])
    # Post 0 is in the published bands but not the token store; post 9 is only in the token store.
    TokenStore.load(
        posts({1: "fox brown quick", 3: "quick brown fox", 9: "unlisted post"}),
        store_path,
    )
    mtimes = snapshot_mtimes(tmp_path / "bands")

    send(
        [
            make_post_message(1, 1, "quick brown fox"),
            make_post_message(2, 50, "unlisted post"),
        ]
    )
    command = [
        "match-published",
        "--topic",
        str(tmp_path / "topic"),
        "--bands",
        published_path,
        "--store",
        store_path,
    ]
    command += ["--output", str(tmp_path / "job"), "--until-idle"]
    with pytest.raises(ValueError, match="other hash functions"):
        cli.main(command)
    cli.main([*command, "--hash-family", family_path])
    matches_df = spark.read.parquet(f"{tmp_path}/job/matches").drop("part")
    assert_rows_equal(matches_df, [(1, 1, 80, 3, 1.0, 1), (2, 50, 0, None, None, 1)])
    assert snapshot_mtimes(tmp_path / "bands") == mtimes
