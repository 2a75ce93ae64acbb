"""Queries for each stage of LSH banding, using the hashed posts and the stored hash functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearkin.operators import buckets, lsh
from nearkin.operators.groups import group_equal_sets
from nearkin.plans.inputs import (
    candidates_sql,
    hashed_posts,
    signatures_sql,
    read_stored_hasher,
)
from nearkin.scratch import new_scratch_path
from nearkin.settings import DEFAULT_SETTING, LshSetting
from nearkin.sources.folders import Folder
from nearkin.sources.signature_index import SignatureIndex

STRICT_SETTING = LshSetting(400, 20)


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 400-value MinHash signature of each post."""
    signatures = lsh.compute_signatures(
        hashed_posts(spark, data_dir), read_stored_hasher(spark, data_dir)
    )
    return signatures.selectExpr(
        "id AS post_index", "cast(signature AS array<bigint>) AS signature"
    )


MINHASH_SIGNATURES_SQL = f"""
    WITH {signatures_sql(DEFAULT_SETTING.k)}
    SELECT id AS post_index, list(value ORDER BY i) AS signature FROM signatures GROUP BY id
"""


def lsh_band_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MinHash values and bucket key for each of a post's 40 bands."""
    hasher = read_stored_hasher(spark, data_dir)
    band_keys = lsh.compute_band_keys(
        lsh.compute_signatures(hashed_posts(spark, data_dir), hasher), hasher.setting
    )
    return band_keys.withColumnRenamed("id", "post_index")


def lsh_shared_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the buckets with two or more posts as id lists, and return each bucket with all its members."""
    bucket_entries = lsh.assign_post_buckets(
        group_equal_sets(hashed_posts(spark, data_dir)),
        read_stored_hasher(spark, data_dir),
    )
    saved_buckets = Folder(spark, new_scratch_path(spark, "buckets")).write(
        buckets.shared_lists(bucket_entries)
    )
    return buckets.whole_buckets(saved_buckets).withColumnRenamed(
        "first_id", "first_index"
    )


LSH_SHARED_BUCKETS_SQL = f"""
    WITH {candidates_sql()}
    SELECT band, min(id) AS first_index, count(*) AS bucket_size, list(id ORDER BY id) AS members
    FROM bands GROUP BY band, band_values HAVING count(*) > 1
"""


def lsh_scored_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every LSH candidate pair with its number of shared bands and exact similarity."""
    graph = lsh.candidate_graph(
        group_equal_sets(hashed_posts(spark, data_dir)),
        read_stored_hasher(spark, data_dir),
    )
    return graph.pairs("shared_bands", "sim").toDF(
        "index_a", "index_b", "shared_bands", "sim"
    )


LSH_SCORED_CANDIDATES_SQL = f"""
    WITH {candidates_sql()}
    SELECT id_a AS index_a, id_b AS index_b, shared_bands, sim FROM candidates WHERE id_a < id_b
"""


def one_partner_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the low-cost mode of batch search: score each post only against its candidate with the next higher index."""
    next_candidates = lsh.find_next_candidates(
        hashed_posts(spark, data_dir), read_stored_hasher(spark, data_dir)
    )
    return next_candidates.toDF("index_a", "index_b", "sim")


ONE_PARTNER_PER_POST_SQL = f"""
    WITH {candidates_sql()}
    SELECT id_a AS index_a, min(id_b) AS index_b, arg_min(sim, id_b) AS sim
    FROM candidates WHERE id_a < id_b GROUP BY id_a
"""


def best_candidate_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of LSH candidates and the most similar candidate for each post."""
    best_candidates = lsh.find_best_candidates(
        hashed_posts(spark, data_dir), read_stored_hasher(spark, data_dir)
    )
    return best_candidates.toDF("post_index", "n_candidates", "match_index", "sim")


BEST_CANDIDATE_PER_POST_SQL = f"""
    WITH {candidates_sql()}
    SELECT id AS post_index, count(id_b) AS n_candidates,
           first(id_b ORDER BY sim DESC, id_b) AS match_index, max(sim) AS sim
    FROM posts LEFT JOIN candidates ON id = id_a GROUP BY id
"""


def reband_saved_signatures(
    spark: SparkSession, data_dir: str, setting: LshSetting = STRICT_SETTING
) -> DataFrame:
    """Count each post's candidates before and after rebanding a saved index's signatures into wider bands."""
    base_path = new_scratch_path(spark, "signatures")
    old_index = SignatureIndex.build(
        hashed_posts(spark, data_dir),
        f"{base_path}/old",
        read_stored_hasher(spark, data_dir),
    )
    new_index = old_index.reband(f"{base_path}/new", setting)
    old_counts = old_index.candidate_counts()
    new_counts = new_index.candidate_counts()
    return old_counts.toDF("post_index", "old_candidates").join(
        new_counts.toDF("post_index", "new_candidates"), "post_index"
    )


REBAND_SAVED_SIGNATURES_SQL = f"""
    WITH {candidates_sql([DEFAULT_SETTING, STRICT_SETTING])}
    SELECT id AS post_index, count(*) FILTER (r = {DEFAULT_SETTING.r}) AS old_candidates,
           count(*) FILTER (r = {STRICT_SETTING.r}) AS new_candidates
    FROM posts LEFT JOIN candidates ON id = id_a GROUP BY id
"""
