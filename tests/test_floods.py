"""Tests for large near-duplicate clusters: synthetic copies of a title, each with one word replaced by a rare token."""

import random
from functools import partial

import pytest

from nearkin.operators import block_max, crowds, exact, nearest, probe, skew
from nearkin.operators.components import cluster_posts
from nearkin.operators.graph import with_best_earlier_match, explode_neighbours
from nearkin.operators.lsh import MinHasher
from nearkin.operators.matching import best_matches
from nearkin.scratch import run_concurrently, materialize
from nearkin.sources.search_index import SearchIndex
from tests import brute_force as brute
from tests.brute_force import assert_rows_equal


def make_near_duplicates(count, num_words=10, seed=0):
    rng, texts = random.Random(seed), {}
    for key in range(count):
        texts[key] = [f"fixed{i}" for i in range(num_words)]
        texts[key][rng.randrange(num_words)] = f"swapped{rng.randrange(count // 4)}"
    return texts


def make_templated_texts(count, seed=0):
    """Generate texts from a template of 14 fixed words and four slots, each with twelve possible values."""
    rng = random.Random(seed)
    fixed = [f"fixed{i}" for i in range(14)]
    return {
        key: fixed + [f"slot{slot}={rng.randrange(12)}" for slot in range(4)]
        for key in range(count)
    }


def exact_neighbours(queries, corpus, k, own=False):
    store = brute.TokenSetStore(corpus)
    rankings = {
        key: brute.rank_matches(store.scores(tokens, key if own else None))
        for key, tokens in queries.items()
    }
    return [(key, *match) for key, ranking in rankings.items() for match in ranking[:k]]


def test_near_duplicate_neighbours_clusters_and_earlier_matches_equal_brute_force(
    posts,
):
    texts = make_near_duplicates(500) | {
        key: [*tokens, "longer"]
        for key, tokens in enumerate(make_near_duplicates(200, seed=1).values(), -200)
    }
    graph = exact.build_top_k_graph(posts(texts), 0.6, 3).stored("sim")
    actual = explode_neighbours(graph.top_neighbours(3)).select("id", "match_id", "sim")
    assert_rows_equal(actual, exact_neighbours(texts, texts, 3, own=True))
    assert_rows_equal(
        cluster_posts(graph).select("group_id", "group_size").distinct(), [(-200, 700)]
    )

    store, earlier_matches = brute.TokenSetStore(), []
    for key in sorted(texts):
        scores = {
            other: sim for other, sim in store.scores(texts[key]).items() if sim >= 0.6
        }
        earlier_matches.append((key, *brute.best_match(scores)))
        store.put(key, texts[key])
    assert_rows_equal(
        with_best_earlier_match(graph.left.members, graph.directed("sim")).select(
            "id", "match_id", "sim"
        ),
        earlier_matches,
    )


def test_scored_links_scale_roughly_linearly_with_near_duplicates(spark, posts):
    def count_probe_links(count):
        queries, index = (
            materialize(
                probe.sketch_sets(
                    posts(make_near_duplicates(count, seed=seed)), MinHasher.of()
                )
            )
            for seed in (0, 1)
        )
        return probe.probe_for_best(queries, index, 40).links.count()

    def count_top_k_links(count):
        return exact.build_top_k_graph(
            posts(make_near_duplicates(count)), 0.6, 5
        ).links.count()

    counts = run_concurrently(
        spark,
        lambda: count_probe_links(1000),
        lambda: count_probe_links(2000),
        lambda: count_top_k_links(1000),
        lambda: count_top_k_links(2000),
    )
    assert (
        counts[1] <= 2.5 * counts[0]
        and counts[3] <= 2.5 * counts[2]
        and max(counts) < 2000 * 100
    )


def test_links_scale_linearly_for_multi_slot_template(spark, posts):
    def build_graph(corpus):
        return exact.build_top_k_graph(posts(corpus), 0.6, 5).stored("sim")

    corpora = [make_templated_texts(count) for count in (500, 1000)]
    graphs = run_concurrently(
        spark, *(partial(build_graph, corpus) for corpus in corpora)
    )
    small_count, large_count = (graph.links.count() for graph in graphs)
    assert large_count <= 2.5 * small_count and large_count < 1000 * 30
    actual = explode_neighbours(graphs[1].top_neighbours(5)).select(
        "id", "match_id", "sim"
    )
    assert_rows_equal(actual, exact_neighbours(corpora[1], corpora[1], 5, own=True))


def test_small_batch_candidates_stay_bounded_as_indexed_near_duplicates_grow(
    spark, posts, tmp_path
):
    hasher = MinHasher.of()
    sketches = materialize(
        probe.sketch_sets(posts(make_near_duplicates(100, seed=1)), hasher)
    )

    def count_candidates(count):
        index = SearchIndex.build(
            posts(make_near_duplicates(count)), tmp_path / str(count), hasher
        )
        return index.built.offers(sketches).count()

    small_count, large_count = run_concurrently(
        spark, lambda: count_candidates(2000), lambda: count_candidates(8000)
    )
    assert large_count <= 1.5 * small_count and large_count < 100 * 100


def test_hot_key_handling_preserves_best_matches(posts):
    corpora = [
        dict(
            enumerate(
                [
                    *make_near_duplicates(n, seed=n).values(),
                    *make_templated_texts(n, n).values(),
                ]
            )
        )
        for n in (800, 900)
    ]
    hasher = MinHasher.of()
    queries = posts(corpora[0])
    index, sketches = (
        materialize(probe.sketch_sets(df, hasher))
        for df in (posts(corpora[1]), queries)
    )
    assert (
        crowds.find_hot_keys(
            index.selectExpr("explode(band_hashes) AS key", "set_key AS rep")
        )
        is not None
    )
    baseline = probe.probe_index(sketches, index, 40).selectExpr(
        "rep_a AS rep", "struct(-sim, leaders_b[0] AS id, sim) AS best"
    )
    expected = probe.sketch_members(queries).join(
        baseline.groupBy("rep").agg({"best": "min"}).toDF("rep", "best"), "rep"
    )
    actual = best_matches(queries, index, hasher).select("id", "match_id", "sim")
    assert_rows_equal(actual, expected.select("id", "best.id", "best.sim").collect())


@pytest.mark.parametrize(
    ("words", "long_holder"), [(20, []), (8, [f"more{n}" for n in range(30)])]
)
def test_exact_nearest_neighbours_avoid_scoring_all_near_duplicates(
    posts, monkeypatch, words, long_holder
):
    queries = make_near_duplicates(400, words, seed=1)
    corpus = make_near_duplicates(400, words)
    corpus[400] = queries[400] = corpus[0] + long_holder
    queries[401] = ["fixed1", "fixed2", "unheard"]
    candidate_dfs = []
    monkeypatch.setattr(
        nearest,
        "_links",
        lambda hits, score=nearest._links: candidate_dfs.append(hits) or score(hits),
    )
    actual = explode_neighbours(
        nearest.find_nearest_neighbours(posts(queries), posts(corpus), 3)
    )
    assert_rows_equal(
        actual.select("id", "match_id", "sim"), exact_neighbours(queries, corpus, 3)
    )
    assert candidate_dfs[0].select("rep_a").distinct().count() <= 2


def test_long_queries_avoid_scoring_full_posting_lists_of_common_words(
    posts, monkeypatch
):
    rng = random.Random(4)

    def sample_words(count):
        sampled = set()
        while len(sampled) < count:
            sampled.add(f"w{int(5000 ** rng.random())}")
        return sorted(sampled)

    queries = {key: sample_words(100) for key in range(40)} | {40: sample_words(5)}
    corpus = {
        key: sample_words(90 if key % 300 == 0 else rng.randint(3, 12))
        for key in range(6000)
    }
    candidate_dfs, score = [], block_max._scored
    monkeypatch.setattr(
        block_max,
        "_scored",
        lambda df, *args: candidate_dfs.append(df) or score(df, *args),
    )
    actual = explode_neighbours(
        nearest.find_nearest_neighbours(posts(queries), posts(corpus), 3)
    )
    assert_rows_equal(
        actual.select("id", "match_id", "sim"), exact_neighbours(queries, corpus, 3)
    )
    postings = brute.TokenSetStore(corpus).by_token
    assert (
        sum(df.count() for df in candidate_dfs)
        < sum(len(postings[word]) for text in queries.values() for word in text) / 8
    )


@pytest.mark.parametrize("broadcast_rows", [skew.BROADCAST_ROWS, 1000])
def test_probe_avoids_index_shuffle_and_prunes_tokens_from_bucket_scan(
    posts, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    texts = {key: f"a{key} b{key} c{key}" for key in range(300)}
    index = materialize(probe.sketch_sets(posts(texts), MinHasher.of()).repartition(64))
    sketches = materialize(index.where("leaders[0] < 100"))
    plans = []

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(probe, "materialize", record_plan)
    assert record_plan(probe.probe_index(sketches, index, 40)).count() == 100
    scan_plan, fetch_plan = plans
    assert "tokens" not in scan_plan and "SortMergeJoin" not in scan_plan + fetch_plan
    assert (
        scan_plan.count("Exchange hashpartitioning")
        == scan_plan.count("Exchange hashpartitioning(rep_a")
        == 1
    )
