"""Tests for the shuffle cost of reading bands from a compacted index. All posts are synthetic."""

from nearkin import metering
from nearkin.operators.lsh import MinHasher
from nearkin.scratch import materialize
from nearkin.sources.search_index import SearchIndex
from tests.brute_force import assert_rows_equal
from tests.frames import table
from tests.test_footprint import make_unique_posts


def test_compacted_index_reads_band_hashes_without_shuffling_them(spark, tmp_path):
    index = SearchIndex.build(make_unique_posts(spark, 2000), tmp_path, MinHasher.of())
    updates = [(1, ["old"], 4), (1, ["new"], 5), (2, ["b3", "a3"], 6), (4, [], 7)]
    index.add(
        "news", table(spark, updates, "id bigint, tokens array<string>, msg_seq bigint")
    )
    bands_before = materialize(index.post_bands())
    compacted = index.compact()
    with metering.measure() as usage:
        bands = materialize(compacted.post_bands())
    assert (
        bands.count() == bands_before.count() == 1999 * 40
        and bands.exceptAll(bands_before).isEmpty()
    )
    first_band = bands.where("id < 5 AND band = 0").select("id", "msg_seq", "set_size")
    assert_rows_equal(first_band, [(0, None, 2), (1, 5, 1), (2, 6, 2), (3, None, 2)])
    assert usage.shuffle_bytes < 2 * 2000 * 40
