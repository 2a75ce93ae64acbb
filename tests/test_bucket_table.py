"""Tests for persisted index buckets, which store truncated hashes. All posts are synthetic."""

import random

import pytest

from nearkin import LshSetting
from nearkin.operators import packing
from nearkin.operators.lsh import MinHasher, compute_signatures
from nearkin.sources import keyed_table
from nearkin.sources.search_index import SearchIndex
from tests.brute_force import assert_rows_equal
from tests.test_footprint import make_unique_posts


def test_persisted_bucket_entry_takes_under_ten_bytes(spark, tmp_path):
    index = SearchIndex.build(
        make_unique_posts(spark, 10_000), tmp_path, MinHasher.of()
    )
    total_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("**/buckets/*/*.parquet")
    )
    assert 0 < total_bytes < 10 * 10_000 * index.hasher.setting.bands


@pytest.mark.parametrize("can_open", [True, False])
def test_candidates_are_exact_despite_truncated_hash_collisions(
    posts, tmp_path, monkeypatch, can_open
):
    monkeypatch.setattr(packing, "PRINT_BITS", 7)
    monkeypatch.setattr(packing, "MEMBER_BITS", 5)
    monkeypatch.setattr(keyed_table, "_can_open", lambda _: can_open)
    rng = random.Random(1)
    hasher = MinHasher.of(LshSetting(12, 3))
    texts = {
        key: rng.sample([*"abcdefgh", "", "a b"], rng.randint(1, 5))
        for key in range(120)
    }
    signatures = compute_signatures(posts(texts), hasher).collect()
    bands = {
        key: {(start, *values[start : start + 3]) for start in range(0, 12, 3)}
        for key, values in signatures
    }
    index = SearchIndex.build(posts(texts).where("id < 90"), tmp_path, hasher)
    expected = [
        (a, b, len(bands[a] & bands[b]))
        for a in range(80, 120)
        for b in range(90)
        if bands[a] & bands[b]
    ]
    assert_rows_equal(
        index.candidates(posts(texts).where("id >= 80")).drop("sim"), expected
    )
