"""Test how much data online search reads and how it handles table updates. All posts are synthetic."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from nearkin import LshSetting, cli
from nearkin.jobs import upkeep
from nearkin.metering import count_rows_read, measure
from nearkin.operators import crowds
from nearkin.operators.lsh import MinHasher
from nearkin.scratch import run_concurrently, materialize
from nearkin.sources import keyed_table, schemas
from nearkin.sources.folders import Folder
from nearkin.sources.keyed_table import GROUP_ROWS, KeyedTable, lookup_keys
from nearkin.sources.match_table import MatchTable
from nearkin.sources.part_log import PartLog
from nearkin.sources.search_index import SearchIndex
from nearkin.sources.token_store import TokenStore
from nearkin.streaming.ordering import OrderedMessages
from nearkin.streaming.topics import open_topic
from tests import brute_force as brute
from tests.brute_force import assert_rows_equal
from tests.frames import snapshot_mtimes, table
from tests.test_streaming import EXHAUSTIVE_HASHER, make_post_message, random_text

HASHER = MinHasher.of(LshSetting(12, 3))
VERSION_SCHEMA = "id bigint, tokens array<string>, msg_seq bigint"


def make_posts_with_duplicates(spark, start, end):
    """Generate posts where every third post has the same tokens and the rest share none."""
    tokens_expr = (
        "if(id % 3 = 0, array('stock', 'title'), array('a' || id, 'b' || id)) AS tokens"
    )
    return spark.range(start, end).selectExpr("id", tokens_expr, "id AS msg_seq")


def test_lookup_matches_join_and_reads_one_row_group_per_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FEWEST_SHARD_ROWS", 5000)
    rng = random.Random(0)
    keys = (
        [rng.getrandbits(64) - 2**63 for _ in range(20_000)]
        + [-(2**63), 2**63 - 1]
        + [7] * 500
    )
    folder = Folder(spark, tmp_path / "odd name%20")
    KeyedTable.write(
        folder, table(spark, enumerate(keys), "value bigint, key bigint"), len(keys)
    )
    tables = dict.fromkeys((0, 5), KeyedTable(folder))
    requested_keys = {*keys[:10], *keys[-502:], 0, 8}
    keys_df = table(
        spark, [(key, 5) for key in requested_keys] * 2, "key bigint, span int"
    )
    expected = [
        (value, key, 5) for value, key in enumerate(keys) if key in requested_keys
    ]
    with count_rows_read(spark) as rows_read:
        assert_rows_equal(lookup_keys(tables, keys_df), expected)
    assert (
        len(expected) < rows_read.value <= 500 + GROUP_ROWS * (len(requested_keys) + 1)
    )
    assert lookup_keys(tables, keys_df.drop("span")).count() == 2 * len(expected)
    monkeypatch.setattr(keyed_table, "_can_open", lambda _: False)
    assert_rows_equal(lookup_keys(tables, keys_df), expected)


def test_batch_reads_and_shuffles_do_not_scale_with_index_size(spark, tmp_path):
    batch_df = materialize(make_posts_with_duplicates(spark, 0, 10))

    def measure_search(index_size):
        index = SearchIndex.build(
            make_posts_with_duplicates(spark, 0, index_size),
            tmp_path / str(index_size),
            HASHER,
        )
        with count_rows_read(spark) as rows_read, measure() as metrics:
            matches_df = materialize(
                index.best_matches(batch_df).select("id", "match_id")
            )
        assert_rows_equal(
            matches_df,
            [(post_id, post_id if post_id % 3 else 0) for post_id in range(10)],
        )
        return rows_read.value, metrics.shuffle_rows

    small, large = run_concurrently(
        spark, lambda: measure_search(3000), lambda: measure_search(30_000)
    )
    assert 0 < large[0] < 1.5 * small[0] and large[1] < 1.5 * small[1] < 3000


def test_index_append_reads_do_not_scale_with_history_or_duplicates(spark, tmp_path):
    def measure_rows_read(history_size):
        path = tmp_path / str(history_size)
        SearchIndex.build(make_posts_with_duplicates(spark, 0, 30), path, HASHER).add(
            "history", make_posts_with_duplicates(spark, 30, history_size)
        )
        incoming_df = make_posts_with_duplicates(spark, 25, 35).selectExpr(
            "id + 100 AS id", "tokens", "id + 100000 AS msg_seq"
        )
        with count_rows_read(spark) as rows_read, SearchIndex.open(spark, path).adding(
            "batch", incoming_df
        ) as update:
            candidate_ids = {
                row.id for row in update.offers_with_holders()[1].collect()
            }
        assert candidate_ids == {0, 3, 30, 33, 25, 26, 28, 29, 31, 32, 34}
        return rows_read.value

    small, large = run_concurrently(
        spark, lambda: measure_rows_read(3000), lambda: measure_rows_read(30_000)
    )
    assert 0 < large < 1.5 * small


def test_merged_index_parts_with_hot_buckets_return_all_candidates(
    spark, posts, tmp_path, monkeypatch
):
    monkeypatch.setattr(PartLog.__init__, "__defaults__", (2,))
    rng = random.Random(5)
    token_lists = {post_id: random_text(rng).split() for post_id in range(10)}
    index = SearchIndex.build(posts(token_lists), tmp_path, EXHAUSTIVE_HASHER)
    for part in range(1, 5):
        versions = [
            (rng.randrange(30), random_text(rng).split(), 100 * part + n)
            for n in range(12)
        ]
        index.add(f"part {part}", table(spark, versions, VERSION_SCHEMA))
        token_lists |= {post_id: tokens for post_id, tokens, _ in versions}
    for threshold_name in ("FLOOD_SETS", "CROWD_SETS"):
        monkeypatch.setattr(crowds, threshold_name, 6)
    cli.main(["merge-parts", "--folder", str(tmp_path)])
    postings = index.postings.open()
    assert [span.path.split("/")[-1] for span in postings.spans] == [
        "part=0",
        "1-4",
    ] and postings.tables("crowds")
    scores = brute.TokenSetStore(token_lists).scores(["a", "b"])
    assert_rows_equal(
        index.candidates(posts({0: "a b"})).select("id_b", "sim"), scores.items()
    )


def test_upsert_does_not_shuffle_bulk_loaded_rows(spark, tmp_path):
    store = TokenStore.load(
        make_posts_with_duplicates(spark, 0, 20_000).drop("msg_seq"), tmp_path
    )
    store.upsert(
        "news", table(spark, [(1, ["changed"], 5), (-1, ["new"], 6)], VERSION_SCHEMA)
    )
    with measure() as metrics:
        current_df = materialize(store.current())
    assert current_df.count() == 20_001 and metrics.shuffle_rows <= 3
    with count_rows_read(spark) as rows_read:
        fetched_df = store.fetch(materialize(spark.range(-2, 3, 1, 1).where("id != 0")))
    assert_rows_equal(
        fetched_df,
        [(-1, ["new"], 6, 1), (1, ["changed"], 5, 1), (2, ["a2", "b2"], None, 0)],
    )
    assert rows_read.value <= 4 * GROUP_ROWS


def test_purge_resumes_after_failure_and_is_idempotent(
    spark, posts, tmp_path, monkeypatch
):
    index_path, matches_path, store_path, ids_path = (
        str(tmp_path / name) for name in ("index", "matches", "store", "ids")
    )
    posts_df = posts(
        {
            1: "a b c",
            2: "a b c",
            3: "a b c",
            4: "a b c d",
            5: "x y",
            6: "x y",
            7: "alone",
        }
    )
    run_concurrently(
        spark,
        lambda: SearchIndex.build(posts_df, index_path, EXHAUSTIVE_HASHER),
        lambda: TokenStore.load(posts_df, store_path),
    )
    cli.main(["match-index", "--index", index_path, "--matches", matches_path])
    table(
        spark, [(1,), (2,), (2,), (5,), (99,), (None,)], "post_index int"
    ).write.parquet(ids_path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(MatchTable, "publish", lambda *_: 1 / 0)
        upkeep.purge_posts(spark, ids_path, index_path, matches_path, store_path)
    assert MatchTable.open(spark, matches_path).read().count() == 7

    expected = [(3, 4, 0.75), (4, 3, 0.75), (6, None, None), (7, None, None)]
    assert_rows_equal(
        upkeep.purge_posts(spark, ids_path, index_path, matches_path, store_path),
        expected,
    )
    purged_index = SearchIndex.open(spark, index_path)
    mtimes = snapshot_mtimes(tmp_path)
    set_dfs = purged_index.sketches(), purged_index.built.tables("sets")[0].read()
    token_dfs = (
        purged_index.store.log.read(),
        TokenStore.open(spark, store_path).log.read(),
    )
    for remaining_ids_df in (
        *(df.selectExpr("explode(leaders)") for df in set_dfs),
        *(df.select("id") for df in token_dfs),
    ):
        assert_rows_equal(remaining_ids_df, [row[:1] for row in expected])
    cli.main(
        [
            "purge-posts",
            "--posts",
            ids_path,
            "--index",
            index_path,
            "--matches",
            matches_path,
            "--store",
            store_path,
        ]
    )
    assert snapshot_mtimes(tmp_path) == mtimes


def test_audit_reports_stale_unindexed_and_missing_posts(spark, posts, tmp_path):
    index_path = str(tmp_path / "index")
    store_path = str(tmp_path / "store")
    index = SearchIndex.build(
        posts({1: "a b", 2: "c d", 3: "lost", 4: "", 5: ""}), index_path, HASHER
    )
    TokenStore.load(
        posts({1: "b a a", 2: "e f", 4: "filled", 5: None, 6: "new"}), store_path
    )
    mtimes = snapshot_mtimes(tmp_path)
    expected = [(1, "current", 0), (2, "stale", 4), (3, "empty", 4), (5, "empty", None)]
    assert_rows_equal(
        upkeep.audit_index(spark, index_path, store_path),
        [*expected, (4, "unindexed", None), (6, "unindexed", None)],
    )
    assert snapshot_mtimes(tmp_path) == mtimes
    index.store.upsert("tokens alone", table(spark, [(1, ["x"], 1)], VERSION_SCHEMA))
    with pytest.raises(ValueError, match="compact it first"):
        index.add("with bands", posts({7: "y"}))


def test_sequence_numbers_and_shard_timestamps_survive_restart(spark, tmp_path):
    def send(records):
        rows = [
            (
                shard,
                offset,
                *make_post_message(0, 0, "", second)[3:4],
                f"{shard}:{offset}",
            )
            for shard, offset, second in records
        ]
        table(spark, rows, schemas.RECORD).write.mode("append").parquet(
            str(tmp_path / "topic")
        )
        return open_topic(spark, f"records:{tmp_path}/topic")

    class FailingJob(OrderedMessages):
        def process_batch(self, batch, batch_id):
            raise RuntimeError("stopped after the messages were numbered")

    with pytest.raises(StreamingQueryException):
        FailingJob(spark, tmp_path / "job").catch_up(
            send([(0, 1, 50), (1, 1, 10), (1, 1, 20)])
        )
    job = OrderedMessages(spark, tmp_path / "job")
    job.catch_up(send([(0, 1, 99), (0, 5, 0), (1, 2, 30)]))
    stored_df = job.messages.read().selectExpr(
        "arrival_no", "batch_no", "payload", "second(shard_time)"
    )
    assert_rows_equal(
        stored_df,
        [(0, 0, "1:1", 20), (1, 0, "0:1", 50), (2, 1, "1:2", 30), (3, 1, "0:5", 50)],
    )
