"""Tests for the memory, broadcast and shuffle footprint of searches. All posts and comments are synthetic."""

import gc
import random
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nearkin import LshSetting, metering
from nearkin.operators import collisions, crowds, evaluation, exact, matching, threads
from nearkin.operators.lsh import MinHasher, compute_band_keys, compute_signatures
from nearkin.operators.probe import sketch_sets
from nearkin.operators.skew import semi_join
from nearkin.scratch import materialize
from nearkin.sources import keyed_table
from nearkin.sources.search_index import SearchIndex
from tests.brute_force import assert_rows_equal


@pytest.fixture
def broadcasts(monkeypatch):
    """Capture the column names of every broadcast exchange in the plans that a test materializes."""
    broadcast_columns = []
    original_write = metering.write_parquet

    def record_broadcasts(df, folder):
        arrow_table = df.toArrow()
        nodes = [df._jdf.queryExecution().executedPlan()]
        while nodes:
            node = nodes.pop()
            if node.nodeName() == "AdaptiveSparkPlan":
                nodes.append(node.executedPlan())
            elif node.nodeName().endswith("QueryStage"):
                nodes.append(node.plan())
            elif node.nodeName() == "BroadcastExchange":
                broadcast_columns.append(set(node.schema().fieldNames()))
            nodes += [node.children().apply(i) for i in range(node.children().size())]
        original_write(df.sparkSession.createDataFrame(arrow_table, df.schema), folder)

    monkeypatch.setattr(metering, "write_parquet", record_broadcasts)
    return broadcast_columns


def make_unique_posts(spark, count):
    return spark.range(count).selectExpr("id", "array('a' || id, 'b' || id) AS tokens")


def make_templated_posts(spark, start_id, count):
    tokens_expr = "split('dear reader you have won the grand prize of this fine year no' || id, ' ') AS tokens"
    return spark.range(start_id, start_id + count).selectExpr("id", tokens_expr)


def make_single_shard_metadata(folder, sorted_table):
    """Write ``sorted_table`` as a single-shard keyed table and return the metadata its readers need."""
    (folder / "shard=0").mkdir()
    (folder / "_layout.json").touch()
    pq.write_table(sorted_table, folder / "shard=0/part.parquet", row_group_size=4)
    return {
        "places": {0: (folder.as_uri(), 1)},
        "schema": sorted_table.schema,
        "rows_read": None,
    }


def test_lookup_frees_parquet_footers_without_garbage_collection(tmp_path):
    def count_footers():
        return sum(type(obj) is pq.FileMetaData for obj in gc.get_objects())

    table = pa.table({"value": list(range(100, 200)), "key": list(range(100))})
    metadata = make_single_shard_metadata(tmp_path, table)
    gc.collect()
    gc.disable()
    try:
        initial_count = count_footers()
        actual = pa.Table.from_batches(
            keyed_table._read_keys(table.select(["key"]).to_batches(10), **metadata)
        )
        assert count_footers() == initial_count
    finally:
        gc.enable()
    assert actual.drop_columns("span") == table


def test_hot_key_entries_are_not_broadcast(spark, broadcasts):
    sets = materialize(
        spark.range(0, 20, 1, 1).selectExpr("id AS rep", "array(-1L, id) AS tail")
    )
    entries = sets.selectExpr(
        "explode(array_append(sequence(rep * 500 + 1, rep * 500 + 500), 0L)) AS key",
        "tail",
    )
    assert_rows_equal(
        materialize(crowds._find_splits(entries)).drop("node"), [(0, [-1], 20)]
    )
    assert not any("tail" in columns for columns in broadcasts)


def test_commenter_history_is_not_broadcast(spark, posts, broadcasts, monkeypatch):
    monkeypatch.setattr(threads, "SPARE_NEIGHBOURS", 0)
    titles = posts({0: "a b c d", 1: "a b c d e", 2: "a b c d e f"})
    comments = spark.range(3).selectExpr("id div 2 AS author_id", "id % 2 AS link_id")
    assert_rows_equal(
        materialize(threads.recommend_unseen(comments, titles, 0.6, 1)),
        [(0, 2, 1, 5 / 6), (1, 1, 1, 0.8)],
    )
    assert not any(
        "author_id" in columns and {"rep", "rep_a", "rep_b"} & columns
        for columns in broadcasts
    )


@pytest.mark.parametrize("keys_per_read", [1, 7, 1000])
def test_read_collisions_yields_each_join_pair_once_for_any_batch_size(
    tmp_path, monkeypatch, keys_per_read
):
    def join_pairs(left, right):
        return sorted(
            (key, a, str(b))
            for key, a in left
            for right_key, b in right
            if key == right_key and a != b
        )

    def as_table(rows):
        return pa.table(list(zip(*rows, strict=True)), names=["key", "member"])

    monkeypatch.setattr(keyed_table, "KEYS_PER_READ", keys_per_read)
    rng = random.Random(0)
    singletons = [(key, 9) for key in range(100, 200)]
    probe_rows, stored_rows = (
        sorted({(rng.randrange(60), rng.randrange(4)) for _ in range(90)}) + singletons
        for _ in range(2)
    )
    probe_rows = [(-1, 0), *probe_rows]
    stored_rows = [(-1, None), *stored_rows]
    batches = keyed_table._read_collisions(
        as_table(probe_rows).to_batches(1),
        **make_single_shard_metadata(tmp_path, as_table(stored_rows)),
    )
    actual = [tuple(row.values()) for row in pa.Table.from_batches(batches).to_pylist()]
    assert join_pairs(
        *([row[:2] for row in actual if row[2] == span] for span in (None, 0))
    ) == join_pairs(probe_rows, stored_rows)
    assert sum(row[0] >= 100 for row in actual) <= 2 * (
        1 + len(singletons) // keys_per_read
    )


def test_index_self_search_shuffles_each_key_once(spark, tmp_path):
    index = SearchIndex.build(make_unique_posts(spark, 1000), tmp_path, MinHasher.of())
    with metering.measure() as usage:
        matches = materialize(index.best_matches(make_unique_posts(spark, 1000)))
    assert_rows_equal(matches, [(key, key, 1.0) for key in range(1000)])
    assert usage.shuffle_rows < 1.5 * 1000 * index.hasher.setting.bands


def test_relaxed_search_does_not_shuffle_singleton_keys_under_skew(spark, monkeypatch):
    monkeypatch.setattr(collisions, "RANGE_ENTRIES", 100_000)
    setting = LshSetting(900, 6)
    texts = make_unique_posts(spark, 4000).union(make_templated_posts(spark, -300, 300))
    with metering.measure() as usage:
        matches = materialize(matching.match_with_relaxed_settings(texts, [setting]))
    assert_rows_equal(
        matches.dropna(),
        [(key, 1, -300 + (key == -300), 12 / 14) for key in range(-300, 0)],
    )
    assert matches.count() == 4300 and usage.shuffle_rows < 4000 * setting.bands


def test_hot_keys_are_found_without_counting_singleton_keys(spark):
    keys = spark.range(50_000).selectExpr("if(id < 500, 0L, id) AS key", "id AS rep")
    with metering.measure() as usage:
        hot_keys = crowds.find_hot_keys(keys)
    assert [row.key for row in hot_keys.collect()] == [
        0
    ] and usage.shuffle_rows < 50_000 / 2


def test_best_matches_does_not_shuffle_singleton_keys_under_skew(spark, monkeypatch):
    monkeypatch.setattr(collisions, "RANGE_ENTRIES", 100_000)
    hasher = MinHasher.of(LshSetting(900, 6))
    index = materialize(
        sketch_sets(
            make_unique_posts(spark, 4000).union(
                make_templated_posts(spark, -300, 300)
            ),
            hasher,
        )
    )
    queries = (
        make_unique_posts(spark, 4100)
        .where("id >= 3999")
        .union(make_templated_posts(spark, 0, 2))
    )
    with metering.measure() as usage:
        matches = materialize(matching.best_matches(queries, index, hasher))
    assert_rows_equal(
        matches.dropna(), [(3999, 3999, 1.0), (0, -300, 12 / 14), (1, -300, 12 / 14)]
    )
    assert matches.count() == 103 and usage.shuffle_rows < 4000 * hasher.setting.bands


def test_candidates_for_few_narrow_bands_are_counted_without_enumerating_pairs(
    posts, monkeypatch
):
    rng, setting = random.Random(3), LshSetting(10, 2)
    texts = {key: rng.sample("abcdefghij", rng.randint(1, 5)) for key in range(150)}
    signatures = dict(compute_signatures(posts(texts), MinHasher.of(setting)).collect())
    bands = {
        key: {(start, *values[start : start + 2]) for start in range(0, 10, 2)}
        for key, values in signatures.items()
    }
    pairs = [
        ({*texts[a]}, {*texts[b]})
        for a, b in combinations(texts, 2)
        if bands[a] & bands[b]
    ]
    monkeypatch.setattr(
        evaluation,
        "sharing_pairs",
        lambda *_: pytest.fail("the candidates were listed"),
    )
    [row] = evaluation.precision_by_setting(posts(texts), [setting]).collect()
    assert row.candidates == len(pairs)
    assert row.passing == sum(
        len(a & b) / len(a | b) >= setting.threshold for a, b in pairs
    )


def test_unrelated_sets_sharing_a_token_do_not_trigger_hot_key_splitting(
    posts, monkeypatch
):
    monkeypatch.setattr(crowds, "FLOOD_SETS", 16)
    rng = random.Random(2)
    texts = {
        key: [f"w{word}" for word in rng.sample(range(150), 20)] for key in range(400)
    }
    texts[400] = texts[7][1:]
    monkeypatch.setattr(
        crowds.HotKeyTree,
        "of",
        lambda _: pytest.fail("unrelated posts were taken for a flood"),
    )
    graph = exact.build_top_k_graph(posts(texts), 0.6, 1)
    assert (
        crowds.find_hot_keys(exact._build_prefix_keys(graph.left.sets, 0.6)) is not None
    )
    assert_rows_equal(graph.links.select("rep_a", "rep_b", "sim"), [(7, 400, 0.95)])
