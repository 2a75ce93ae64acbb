import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from nearkin.llm import cover_tree, vector_search
from nearkin.llm.vector_search import quantize, find_top_inner_products
from tests.frames import table
from tests.llm.made_up import with_clashing_columns

LONG_MAX = 2**63 - 1


def reference_top_k(queries, data, k, skip_own_id=True):
    rows = []
    for query_id, query in queries.items():
        candidates = {
            vec_id: vector
            for vec_id, vector in data.items()
            if vec_id != query_id or not skip_own_id
        }
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector, strict=False))
            for vec_id, vector in candidates.items()
        }
        ranking = sorted(
            (-max(-LONG_MAX, min(score, LONG_MAX)), vec_id)
            for vec_id, score in scores.items()
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranking[:k], 1)
        ]
    return sorted(rows)


def make_vectors_df(spark, rows):
    return table(spark, list(rows), "vec_id bigint, vector array<bigint>")


def make_clustered_vectors(count, width, seed):
    rng = np.random.default_rng(seed)
    return rng.integers(-900, 900, (25, width))[
        rng.integers(0, 25, count)
    ] + rng.integers(-20, 20, (count, width))


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = cover_tree.build(np.arange(3000), make_clustered_vectors(3000, 6, 1))
    assert (
        sorted(tree.ids) == list(range(3000))
        and tree.point_count[tree.child_count == 0].max() <= 8
    )
    for node in np.flatnonzero(tree.child_count):
        children = tree.first_child[node] + np.arange(tree.child_count[node])
        members = tree.points[tree.first_point[node] :][: tree.point_count[node]]
        centres = tree.points[tree.centre[children]]
        centre_distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(children), 1)
        ]
        assert tree.centre[children[0]] == tree.centre[node] and tree.point_count[
            children
        ].sum() == len(members)
        assert np.linalg.norm(members - centres[0], axis=1).max() == pytest.approx(
            tree.radius[node]
        )
        assert tree.radius[children].max() < min(
            centre_distances.min(), tree.radius[node]
        )


def test_search_prunes_most_pairs_on_clustered_data():
    data = make_clustered_vectors(6000, 6, 2)
    queries = make_clustered_vectors(400, 6, 3)
    search = cover_tree.TopKSearch(
        cover_tree.build(np.arange(400), queries), 5, skip_own_id=False
    )
    search.meet(cover_tree.build(np.arange(6000), data))
    assert np.array_equal(
        search.scores, -np.sort(-search.queries.points @ data.T)[:, :5]
    )
    assert search.pairs_scored < 0.25 * 400 * 6000


@pytest.mark.parametrize(
    ("kind", "skip_own_id"), [("clustered", True), ("ties", True), ("uniform", False)]
)
def test_search_matches_brute_force_across_blocks(
    spark, monkeypatch, kind, skip_own_id
):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 70)
    rng = np.random.default_rng(4)
    points = {
        "clustered": make_clustered_vectors(900, 8, 5),
        "ties": rng.integers(-1, 2, (900, 3)),
        "uniform": rng.integers(-99, 99, (900, 40)),
    }[kind]
    points[::3] = points[0]
    data = dict(zip(rng.permutation(5000)[:900].tolist(), points.tolist(), strict=True))
    queries = dict(list(data.items())[::5])
    result_df = find_top_inner_products(
        make_vectors_df(spark, queries.items()),
        make_vectors_df(spark, data.items()),
        7,
        skip_own_id,
    )
    assert sorted(result_df.collect()) == reference_top_k(queries, data, 7, skip_own_id)


def test_most_clustered_block_pairs_are_pruned_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 40)
    stored_dfs = []
    original_stored = vector_search.stored
    monkeypatch.setattr(
        vector_search,
        "stored",
        lambda df: stored_dfs.append(original_stored(df)) or stored_dfs[-1],
    )
    data = dict(enumerate(make_clustered_vectors(2000, 6, 6).tolist()))
    queries = dict(list(data.items())[::3])
    result_df = find_top_inner_products(
        make_vectors_df(spark, queries.items()), make_vectors_df(spark, data.items()), 5
    )
    assert sorted(result_df.collect()) == reference_top_k(queries, data, 5)
    block_pairs = [
        row for df in stored_dfs if "lane" in df.columns for row in df.collect()
    ]
    assert (
        len(block_pairs)
        < len({row.query_block for row in block_pairs}) * (2000 / 40) / 4
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    valid_vectors = {
        -1: [2**31 + 1, 3],
        0: [],
        1: [5],
        2: [2**31 - 1, 1, 9],
        3: [0, 0],
        4: [2**62, 0],
        5: [-(2**62)],
    }
    rows = [
        *valid_vectors.items(),
        (1, [5]),
        (2, [-4]),
        (6, None),
        (7, [1, None]),
        (None, [9]),
    ]
    df = with_clashing_columns(make_vectors_df(spark, rows))
    assert sorted(find_top_inner_products(df, df, 10).collect()) == reference_top_k(
        valid_vectors, valid_vectors, 10
    )
    assert (
        find_top_inner_products(df.limit(0), df, 3).isEmpty()
        and find_top_inner_products(df, df.limit(0), 3).isEmpty()
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_input(spark):
    rows = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [1.0, -math.inf]]
    embeddings_df = table(spark, [(row,) for row in rows], "embedding array<float>")
    quantized_df = embeddings_df.select(quantize(col("embedding"), 256))
    assert [row[0] for row in quantized_df.collect()] == [[128, -1], [], *[None] * 4]
