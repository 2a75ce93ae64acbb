"""Test similarity joins on heavily overlapping token sets, with parameters the named queries do not use."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from nearkin import LshSetting
from nearkin.operators import exact, nearest
from nearkin.operators.exact import build_exact_cross_graph, exact_graph
from nearkin.operators.graph import explode_neighbours
from nearkin.operators.lsh import MinHasher, find_similar_pairs
from nearkin.operators.weighted import bag_overlap_pairs, cosine_pairs
from tests import brute_force as brute
from tests.brute_force import assert_rows_equal


def make_dense_token_lists(count, seed):
    rng = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(16)]
    return {
        post_id: rng.choices(
            vocabulary, range(1, 17), k=rng.choice([1, 2, 3, 5, 8, 14, 25])
        )
        + [f"{seed}-{post_id}"] * (post_id % 3)
        for post_id in range(count)
    }


TOKEN_LISTS = make_dense_token_lists(120, 1)
TOKEN_SETS = brute.token_sets(TOKEN_LISTS.items())


@pytest.fixture(autouse=True)
def all_kinds_of_keys(monkeypatch):
    """Override the thresholds so the small test data covers short and long sets, and rare and frequent tokens."""
    monkeypatch.setattr(exact, "RARE_TOKEN_POSTS", 16)
    monkeypatch.setattr(exact, "SHORT_SET_TOKENS", 9)
    monkeypatch.setattr(nearest, "SHORT_SET_TOKENS", 9)


@pytest.mark.parametrize("threshold", [0, 0.2, 0.5, 2 / 3, 0.9, 1])
def test_exact_pairs(posts, threshold):
    expected = [
        (*pair, sim) for pair, sim in brute.similar_pairs(TOKEN_SETS, threshold).items()
    ]
    assert_rows_equal(exact_graph(posts(TOKEN_LISTS), threshold).pairs("sim"), expected)


@pytest.mark.parametrize("threshold", [0, 0.4, 0.75])
def test_exact_pairs_across_collections(posts, threshold):
    queries = make_dense_token_lists(40, 2)
    scored_pairs = [
        (a, b, brute.jaccard(queries[a], TOKEN_LISTS[b]))
        for a in queries
        for b in TOKEN_LISTS
    ]
    pairs_df = build_exact_cross_graph(
        posts(queries), posts(TOKEN_LISTS), threshold
    ).pairs("sim")
    assert_rows_equal(pairs_df, [row for row in scored_pairs if row[2] >= threshold])


@pytest.mark.parametrize(
    "count, own, hot_key_sets", [(1, None, 1000), (4, "id", 1000), (2, "id", 2)]
)
def test_nearest_neighbours(posts, monkeypatch, count, own, hot_key_sets):
    monkeypatch.setattr(nearest, "HOT_KEY_SETS", hot_key_sets)
    monkeypatch.setattr(nearest, "UNFOLDED_TAIL_TOKENS", 4)
    queries = make_dense_token_lists(60, 3) | {60: ["unheard"]}
    store = brute.TokenSetStore(TOKEN_SETS)
    expected = [
        (post_id, rank, *neighbour)
        for post_id, tokens in queries.items()
        for rank, neighbour in enumerate(
            brute.rank_matches(store.scores(tokens, post_id if own else None))[:count],
            start=1,
        )
    ]
    neighbours_df = explode_neighbours(
        nearest.find_nearest_neighbours(posts(queries), posts(TOKEN_LISTS), count, own)
    )
    assert_rows_equal(neighbours_df.select("id", "place", "match_id", "sim"), expected)


@pytest.mark.parametrize("threshold", [0.25, 0.5])
def test_bag_overlap_pairs(posts, threshold):
    scored_pairs = [
        (a, b, brute.bag_overlap(TOKEN_LISTS[a], TOKEN_LISTS[b]))
        for a, b in combinations(TOKEN_LISTS, 2)
    ]
    assert_rows_equal(
        bag_overlap_pairs(posts(TOKEN_LISTS), threshold),
        [row for row in scored_pairs if row[2] >= threshold],
    )


@pytest.mark.parametrize("threshold", [0.31, 0.83])
def test_cosine_pairs(posts, threshold):
    corpus = {
        post_id: [*tokens, "everywhere"] for post_id, tokens in TOKEN_LISTS.items()
    } | dict.fromkeys((200, 201), ["everywhere"])
    doc_freq = Counter(token for tokens in corpus.values() for token in set(tokens))
    idf = {
        token: math.log((len(corpus) + 1) / (doc_freq[token] + 1)) for token in doc_freq
    }
    vectors = {
        post_id: Counter({token: bag.count(token) * idf[token] for token in bag})
        for post_id, bag in TOKEN_LISTS.items()
    }

    def cosine(a, b):
        return (
            sum(a[token] * b[token] for token in a)
            / math.hypot(*a.values())
            / math.hypot(*b.values())
        )

    scored_pairs = [
        (a, b, cosine(vectors[a], vectors[b])) for a, b in combinations(vectors, 2)
    ]
    assert_rows_equal(
        cosine_pairs(posts(corpus), threshold),
        [row for row in scored_pairs if row[2] >= threshold],
    )


def test_lsh_search_ignores_token_order_duplicates_and_partitioning(posts):
    hasher = MinHasher.of(LshSetting(20, 4))
    baseline_pairs = find_similar_pairs(posts(TOKEN_LISTS), hasher, 0.5).collect()
    assert {tuple(row) for row in baseline_pairs} < {
        (*pair, sim) for pair, sim in brute.similar_pairs(TOKEN_SETS, 0.5).items()
    }
    reordered_df = posts(
        {post_id: tokens[::-1] * 2 for post_id, tokens in TOKEN_LISTS.items()}
    ).repartition(3)
    assert_rows_equal(find_similar_pairs(reordered_df, hasher, 0.5), baseline_pairs)


def test_long_texts_are_not_truncated(posts):
    shared_prefix = [f"s{n}" for n in range(3000)]
    token_lists = {
        post_id: shared_prefix + [f"{tag}{n}" for n in range(3000 + post_id)]
        for post_id, tag in enumerate("aab")
    }
    assert_rows_equal(
        exact_graph(posts(token_lists), 0.6).pairs("sim"), [(0, 1, 6000 / 6001)]
    )
    assert_rows_equal(
        find_similar_pairs(posts(token_lists), MinHasher.of()), [(0, 1, 6000 / 6001)]
    )


@pytest.mark.parametrize(
    "join, threshold",
    [
        (exact_graph, -0.1),
        (exact_graph, 2),
        (bag_overlap_pairs, 0.6),
        (cosine_pairs, 0),
    ],
)
def test_out_of_range_thresholds_are_rejected(posts, join, threshold):
    with pytest.raises(ValueError):
        join(posts({}), threshold)
