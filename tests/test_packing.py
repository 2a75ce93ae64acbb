"""Test bulk searches that shuffle compact fingerprints instead of bucket entries. All posts are synthetic."""

from nearkin import metering
from nearkin.operators import crowds, matching, packing, skew
from nearkin.operators.groups import serialize_tokens, deserialize_tokens
from nearkin.operators.lsh import MinHasher
from nearkin.operators.probe import distinct_sets
from nearkin.scratch import materialize
from tests.brute_force import assert_rows_equal
from tests.frames import table
from tests.test_footprint import make_templated_posts, make_unique_posts


def test_bulk_matching_shuffles_fewer_bytes_than_full_bucket_entries(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 20_000)
    index_df = materialize(
        distinct_sets(
            make_unique_posts(spark, 20_000).union(
                make_templated_posts(spark, -300, 300)
            )
        )
    )
    incoming_df = (
        make_unique_posts(spark, 21_000)
        .where("id >= 19999")
        .union(make_templated_posts(spark, 0, 2))
    )
    hasher = MinHasher.of()
    with metering.measure() as metrics:
        matches_df = materialize(matching.best_matches(incoming_df, index_df, hasher))
    assert_rows_equal(
        matches_df.dropna(),
        [(19_999, 19_999, 1.0), (0, -300, 12 / 14), (1, -300, 12 / 14)],
    )
    assert (
        matches_df.count() == 1003
        and metrics.shuffle_bytes < 14 * 21_300 * hasher.setting.bands
    )


def test_duplicate_fingerprints_are_found_within_and_across_tasks(spark):
    hot_df = spark.range(0, 500, 1, 2).selectExpr("0 AS shard", "7168 + id AS mark")
    unique_df = spark.range(0, 300, 1, 3).selectExpr(
        "1 + int(id % 2)", "shiftleft(id div 2, 50)"
    )
    colliding_df = spark.range(0, 1, 1, 1).selectExpr("2", "shiftleft(9L, 50) + 5")
    expected = [(0, 7168 + n) for n in range(500)] + [(2, 9 << 50), (2, (9 << 50) + 5)]
    assert_rows_equal(
        packing.find_repeated_marks(
            hot_df.union(unique_df).union(colliding_df), 3, 2, ignored_bits=10
        ),
        expected,
    )


def test_hot_key_detection_shuffles_under_two_bytes_per_row(spark):
    keys_df = spark.range(600_000).selectExpr(
        "if(id < 500, -5L, xxhash64(id)) AS key", "id AS rep"
    )
    with metering.measure() as metrics:
        hot_keys_df = crowds.find_hot_keys(keys_df, 600_000)
    assert_rows_equal(hot_keys_df.select("key", "sets"), [(-5, 500)])
    assert metrics.shuffle_bytes < 2 * 600_000


def test_token_serialization_round_trips(spark):
    token_lists = [
        ["a", "b"],
        ["a b"],
        [""],
        ["", "a", ""],
        [" "],
        [],
        [None],
        ["a", None],
        None,
        ["é\t", "\n"],
    ]
    serialized_df = materialize(
        serialize_tokens(
            table(spark, enumerate(token_lists), "id bigint, tokens array<string>")
        )
    )
    assert dict(deserialize_tokens(serialized_df).collect()) == dict(
        enumerate(token_lists)
    )
    assert_rows_equal(
        serialized_df.where("id = 0").select("tokens", "line"), [(None, "a b")]
    )
