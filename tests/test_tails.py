"""Tests for nearest-neighbour search within each token's posting list. All posts are synthetic."""

import random

import pyarrow as pa
import pytest

from nearkin import metering
from nearkin.operators import exact, nearest, tails
from nearkin.operators.graph import explode_neighbours
from nearkin.operators.vocabulary import group_across
from nearkin.scratch import materialize
from tests.brute_force import assert_rows_equal
from tests.test_floods import make_near_duplicates, exact_neighbours

ROW_SCHEMA = pa.schema(
    {
        "tile": pa.int64(),
        "rep": pa.string(),
        "set_size": pa.int32(),
        "tail": pa.list_(pa.int64()),
    }
)


@pytest.mark.parametrize("step_rows", [50, tails.STEP_ROWS])
@pytest.mark.parametrize(
    "words, longest, count", [(1, 0, 2), (6, 5, 1), (12, 3, 3), (30, 4, 1), (40, 30, 6)]
)
@pytest.mark.parametrize("askers, holders", [(0, 5), (5, 0), (3, 2), (200, 1500)])
def test_top_k_overlaps_match_brute_force(
    monkeypatch, step_rows, words, longest, count, askers, holders
):
    monkeypatch.setattr(tails, "STEP_ROWS", step_rows)
    rng = random.Random(words)

    def make_row(row_id):
        tail = sorted(rng.sample(range(words), rng.randint(0, longest)))
        return {
            "tile": rng.randrange(2),
            "rep": f"p{row_id}",
            "set_size": len(tail) + rng.randint(1, 4),
            "tail": tail,
        }

    def brute_force_top_k(query):
        overlaps = [
            (1 + len({*query["tail"]} & {*row["tail"]}), row)
            for row in corpus
            if row["tile"] == query["tile"]
        ]
        ranked = sorted(
            (-n / (query["set_size"] + row["set_size"] - n), row["rep"], n)
            for n, row in overlaps
        )
        return [(query["rep"], *match[1:]) for match in ranked[:count]]

    queries, corpus = (
        [make_row(row_id) for row_id in range(num_rows)]
        for num_rows in (askers, holders)
    )
    top_k = tails.find_top_k_overlaps(
        pa.Table.from_pylist(queries, ROW_SCHEMA),
        pa.Table.from_pylist(corpus, ROW_SCHEMA),
        count,
        9,
    )
    top_k_rows = top_k.flatten().select(["rep", "held.rep", "held.overlap"]).to_pylist()
    matches = [
        (rep, *match)
        for rep, *columns in map(dict.values, top_k_rows)
        for match in zip(*columns, strict=True)
    ]
    assert matches == [match for query in queries for match in brute_force_top_k(query)]


def test_max_keyed_set_size_allows_only_a_few_long_sets():
    short_set_counts = [(8, 0, 1000), (8, 1, 1000)]
    assert nearest._max_keyed_set_size(short_set_counts) == nearest.SHORT_SET_TOKENS
    assert (
        nearest._max_keyed_set_size([*short_set_counts, (100, 0, 2), (300, 1, 1)])
        == 300
    )
    assert (
        nearest._max_keyed_set_size(
            [*short_set_counts, (100, 0, 2), (300, 0, 1), (300, 1, 50)]
        )
        == 299
    )
    assert nearest._max_keyed_set_size([(8, 1, 10**9), (10**5, 1, 1)]) < 10**5


def test_frequent_tokens_do_not_inflate_shuffle_rows(posts):
    rng = random.Random(5)
    texts = {
        key: [f"w{word}" for word in rng.sample(range(90), 10)] for key in range(1500)
    }
    queries, corpus = (
        {key: texts[key] for key in keys} for keys in (range(300), range(300, 1500))
    )
    with metering.measure() as usage:
        neighbours_df = materialize(
            explode_neighbours(
                nearest.find_nearest_neighbours(posts(queries), posts(corpus), 2)
            )
        )
    assert_rows_equal(
        neighbours_df.select("id", "match_id", "sim"),
        exact_neighbours(queries, corpus, 2),
    )
    assert usage.shuffle_rows < 6 * sum(map(len, texts.values()))


def test_hot_key_graph_links_only_queries_with_hot_keys(posts):
    unrelated_posts = {key: [f"a{key}", f"b{key}"] for key in range(1000, 1050)}
    left, right = group_across(
        posts(make_near_duplicates(400, seed=1) | unrelated_posts),
        posts(make_near_duplicates(400) | unrelated_posts),
    )
    linked_ids = {
        row.rep_a
        for row in exact.build_hot_key_graph(left, right, 0.6, 2)
        .links.select("rep_a")
        .collect()
    }
    assert linked_ids and linked_ids <= set(range(400))


def test_top_k_overlaps_prunes_candidates_below_similarity_lower_bound():
    def make_table(*rows):
        return pa.Table.from_pylist(
            [dict(zip(ROW_SCHEMA.names, (0, *row), strict=True)) for row in rows],
            ROW_SCHEMA,
        )

    queries = make_table(("told", 3, [1]), ("untold", 3, [1])).append_column(
        "sure_union", pa.array([4, None], pa.int32())
    )
    corpus = make_table(("a", 2, []), ("b", 3, []), ("c", 7, [1]), ("d", 8, [1]))
    top_k = tails.find_top_k_overlaps(queries, corpus, 4, 9).flatten()
    assert top_k["held.rep"].to_pylist() == [["a", "c"], ["a", "c", "d", "b"]]


def test_duplicates_and_ties_are_ranked_per_post_in_skewed_corpus(posts):
    rng = random.Random(7)
    texts = {
        key: rng.sample("abcdefghijkl", rng.randint(1, 4)) for key in range(1000, 1700)
    }
    queries = {key: texts.pop(key) for key in range(1000, 1100)} | make_near_duplicates(
        20, seed=1
    )
    corpus = texts | make_near_duplicates(400)
    neighbours_df = explode_neighbours(
        nearest.find_nearest_neighbours(posts(queries), posts(corpus), 9)
    )
    assert_rows_equal(
        neighbours_df.select("id", "match_id", "sim"),
        exact_neighbours(queries, corpus, 9),
    )
