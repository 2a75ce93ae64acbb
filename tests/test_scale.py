"""Test large-table and cluster behaviour by lowering size thresholds and simulating shuffle output loss."""

import random
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import combinations
from threading import Event

import pytest
from pyspark.sql.functions import spark_partition_id

from nearkin.operators import (
    collisions,
    components,
    exact,
    probe,
    skew,
)
from nearkin.operators.lsh import MinHasher, find_similar_pairs
from nearkin.plans import (
    banding,
    community,
    features,
    pairs,
    saved_buckets,
    search,
    streams,
)
from nearkin.scratch import materialize
from tests.brute_force import assert_rows_equal, normalize_rows
from tests.frames import get_executed_plan, table

QUERIES = [
    streams.refresh_recommendations,
    search.merge_month_into_pairs,
    streams.stream_published_search,
    streams.stream_recent_pairs,
    streams.stream_growing_index,
    streams.stream_comment_matches,
    streams.stream_arrival_order,
    pairs.widening_search,
    search.match_with_exact_fallback,
    search.index_probe_candidates,
    pairs.similar_post_groups,
    pairs.tf_idf_cosine_pairs,
    banding.lsh_scored_candidates,
    banding.lsh_shared_buckets,
    banding.one_partner_per_post,
    saved_buckets.saved_bucket_pairs,
    saved_buckets.saved_bucket_groups,
    features.hashed_tf_idf,
    community.recommend_posts_to_commenters,
    community.copied_comments_in_thread,
    community.earliest_similar_post,
    community.similar_forums,
    pairs.top_k_similar_posts,
]


@contextmanager
def session_conf(spark, conf):
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in conf:
            spark.conf.unset(key)


@contextmanager
def losing_shuffle_output(spark, losses=12, every_seconds=2.5):
    """Simulate executor loss by repeatedly unregistering all shuffle output until stages are retried.

    Spark retains only recent job statuses, so check for retries right after dropping the output.
    """
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    finished = Event()

    def drop_shuffle_output():
        loss_count = 0
        while not finished.wait(every_seconds):
            if loss_count >= losses and count_retried_stages(spark):
                return True
            tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
            loss_count += 1
        return count_retried_stages(spark) > 0

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield
        finally:
            finished.set()
    assert future.result()


def count_retried_stages(spark):
    status = spark.sparkContext.statusTracker()
    jobs = filter(None, map(status.getJobInfo, status.getJobIdsForGroup()))
    stages = filter(
        None,
        (status.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    return sum(stage.currentAttemptId > 0 for stage in stages)


def test_salted_self_join_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "TILE_ROWS", 20)
    entries_df = spark.range(600).selectExpr("id", "if(id < 200, -1, id div 2) AS key")
    rows = (
        skew.salted_self_join(entries_df, ["key"], "id")
        .select("id_a", "id_b", spark_partition_id())
        .collect()
    )
    assert sorted(row[:2] for row in rows) == [
        *combinations(range(200), 2),
        *((n, n + 1) for n in range(200, 600, 2)),
    ]
    assert max(normalize_rows(row[2:] for row in rows).values()) < len(rows) / 5


def make_shared_buckets(spark, bucket_members):
    """Return bucket entries for ``{(band, bucket): reps}`` and each pair's shared bucket count and band bitmask."""
    flags_by_pair = defaultdict(list)
    for (band, _), reps in bucket_members.items():
        for pair in combinations(sorted(reps), 2):
            flags_by_pair[pair].append(1 << band % 9)
    entries_df = table(
        spark,
        [(rep, *key) for key in bucket_members for rep in bucket_members[key]],
        "rep int, band int, bucket int",
    )
    return entries_df, [
        (*pair, len(flags), sum(set(flags))) for pair, flags in flags_by_pair.items()
    ]


def test_skew_safe_join_splits_skewed_partition(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    facts_df = spark.range(0, 30000, 1, 8).selectExpr(
        "xxhash64(id) AS payload", "if(id % 3 = 0, 0, id) AS key"
    )
    with session_conf(spark, conf):
        assert "skew=true" in get_executed_plan(
            skew.skew_safe_join(facts_df, facts_df.groupBy("key").count(), "key")
        )


def test_find_colliding_entries_keeps_only_shared_buckets(spark, monkeypatch):
    monkeypatch.setattr(collisions, "RANGE_ENTRIES", 50)
    rows = [(f"p{n}", [-(2**63), (n // 2 + 1) << 50, -n - 1]) for n in range(101)]
    entries_df = collisions.find_colliding_entries(
        table(spark, rows, "rep string, band_hashes array<bigint>"), 3
    )
    assert_rows_equal(
        entries_df,
        [
            (rep, band, hashes[band])
            for rep, hashes in rows
            for band in range(1 + (rep != "p100"))
        ],
    )


def make_spam_texts(count, prefix):
    return {
        post_id: f"dear reader you have won the grand prize {prefix}{post_id}"
        for post_id in range(count)
    }


def test_duplicate_and_templated_posts_collapse_to_one_edge_per_group(posts):
    duplicates = dict.fromkeys(range(1000, 2000), "first post")
    edges_df = exact.exact_graph(
        posts(make_spam_texts(1000, "no") | duplicates), 0.6
    ).links
    assert_rows_equal(
        edges_df.select("rep_a", "rep_b", "copies_a", "sim"),
        [(0, 0, 1000, 0.8), (1000, 1000, 1000, 1.0)],
    )


def test_templated_posts_are_matched_without_generating_all_pairs(posts):
    hasher = MinHasher.of()
    incoming_df, index_df = (
        materialize(probe.sketch_sets(posts(make_spam_texts(2000, prefix)), hasher))
        for prefix in ("new", "old")
    )
    candidates = probe.probe_for_best(incoming_df, index_df, hasher.setting.bands)
    assert candidates.links.count() < 2000 * 2000 / 20


def test_lsh_search_avoids_cross_joins_and_row_wise_udfs(posts):
    plan = get_executed_plan(
        find_similar_pairs(
            posts(make_spam_texts(30, "no") | {30: "a b", 31: "a b"}), MinHasher.of()
        )
    )
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )
    assert plan.count("array_intersect") == 1
