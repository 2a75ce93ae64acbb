"""Tests for the shuffle volume and materialized data of end-to-end searches. All posts are synthetic."""

import random

import pytest

from nearkin import LshSetting, metering
from nearkin.operators import classify, collisions, evaluation, lsh, matching
from nearkin.scratch import materialize
from tests.brute_force import assert_rows_equal
from tests.test_floods import exact_neighbours


def make_common_word_posts(keys):
    """Generate posts of 10 words sampled from a 90-word vocabulary, except the first post, which has 70 words."""
    texts = {
        key: [f"w{word}" for word in random.Random(key).sample(range(90), 10)]
        for key in keys
    }
    return texts | {keys[0]: [f"w{word}" for word in range(70)]}


@pytest.fixture
def stored_columns(monkeypatch):
    """Record the columns of all materialized tables, and lower RANGE_ENTRIES so the test data is treated as large."""
    column_names = set()
    original_write = metering.write_parquet
    monkeypatch.setattr(
        metering,
        "write_parquet",
        lambda df, folder: column_names.update(df.columns)
        or original_write(df, folder),
    )
    monkeypatch.setattr(collisions, "RANGE_ENTRIES", 1000)
    return column_names


def make_posts_with_one_near_duplicate():
    return {key: f"a{key} b{key}" for key in range(2, 200)} | {
        0: "a b c d e f g h i",
        1: "a b c d e f g h i j",
    }


def test_exact_fallback_shuffles_bounded_rows_per_token(posts):
    queries = make_common_word_posts(range(300))
    corpus = make_common_word_posts(range(300, 1500))
    unmatched_df = posts(queries).selectExpr(
        "id", "bigint(NULL) AS match_id", "double(NULL) AS sim"
    )
    with metering.measure() as usage:
        matches_df = materialize(
            matching.with_exact_fallback(unmatched_df, posts(queries), posts(corpus))
        )
    assert_rows_equal(
        matches_df, [(*match, "scan") for match in exact_neighbours(queries, corpus, 1)]
    )
    assert usage.shuffle_rows < 5 * 10 * 1500


def test_lsh_search_materializes_only_shared_bucket_hashes(posts, stored_columns):
    assert_rows_equal(
        lsh.find_similar_pairs(
            posts(make_posts_with_one_near_duplicate()),
            lsh.MinHasher.of(LshSetting(100, 5)),
        ),
        [(0, 1, 0.9)],
    )
    assert "bucket" in stored_columns and "band_hashes" not in stored_columns


def test_parameter_sweep_materializes_only_shared_bucket_hashes(posts, stored_columns):
    report_df = evaluation.precision_by_setting(
        posts(make_posts_with_one_near_duplicate()),
        [LshSetting(100, 5), LshSetting(80, 4)],
    )
    assert_rows_equal(
        report_df.select("k", "candidates", "passing"), [(100, 1, 1), (80, 1, 1)]
    )
    assert "bucket" in stored_columns and "band_hashes" not in stored_columns


def test_knn_vote_with_large_k_shuffles_bounded_rows_per_token(posts):
    test_posts, train_posts = (
        make_common_word_posts([f"p{n}" for n in keys])
        for keys in (range(300), range(300, 1500))
    )
    labelled_df = posts(train_posts, "string").selectExpr("*", "id AS label")
    with metering.measure() as usage:
        votes_df = materialize(
            classify.compute_neighbour_votes(
                labelled_df, posts(test_posts, "string"), [1, 15]
            )
        )
    nearest = exact_neighbours(test_posts, train_posts, 1)
    assert_rows_equal(
        votes_df, [(key, k, match_id) for key, match_id, _ in nearest for k in (1, 15)]
    )
    assert usage.shuffle_rows < 6 * 10 * 1500
