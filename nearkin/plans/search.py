"""Queries that build a search index and match new posts against the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearkin.functions.text import DELETED_MARKER
from nearkin.jobs import indexing, search, upkeep
from nearkin.operators import matching
from nearkin.operators.evaluation import evaluate_match_quality
from nearkin.operators.graph import extract_best_match, explode_neighbours
from nearkin.operators.lsh import MinHasher
from nearkin.operators.nearest import find_nearest_neighbours
from nearkin.operators.probe import distinct_sets
from nearkin.plans import inputs
from nearkin.plans.inputs import (
    ARCHIVE_SQL,
    ARRIVALS_SQL,
    archive,
    archive_index,
    new_posts,
    scored_pairs_sql,
    stop_words,
)
from nearkin.scratch import run_concurrently, materialize, new_scratch_path
from nearkin.settings import (
    NEAR_DUPLICATE_THRESHOLD,
    NEAR_DUPLICATE_SETTING,
    DEFAULT_SETTING,
)
from nearkin.sources.folders import Folder
from nearkin.sources.search_index import SearchIndex
from nearkin.sources.tables import table_path

_MATCHES_SQL = f"""{ARCHIVE_SQL}, {ARRIVALS_SQL}, {scored_pairs_sql("arrivals", "posts")},
    matches AS (
        SELECT msg_seq, post_index, id_b AS match_index, sim
        FROM scored JOIN arrivals ON id = id_a WHERE id_b != post_index
    )"""


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, save and reload the archive index, then return each post's bucket in every band."""
    index_path = new_scratch_path(spark, "index")
    posts_path = table_path(data_dir, "post_tokens")
    hash_family_path = table_path(data_dir, "hash_family")
    indexing.build_index(spark, posts_path, index_path, hash_family=hash_family_path)
    bands = SearchIndex.open(spark, index_path, DEFAULT_SETTING).post_bands()
    return bands.selectExpr("id AS post_index", "band", "band_hash")


def compact_growing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all new posts to the archive index, compact it to each post's latest version and return its bands."""
    index, posts = run_concurrently(
        spark,
        lambda: archive_index(spark, data_dir),
        lambda: new_posts(spark, data_dir),
    )
    index.add(
        "recorded post feed",
        posts.selectExpr("post_index AS id", "tokens", "id AS msg_seq"),
    )
    bands = indexing.compact_index(spark, index.path).post_bands()
    return bands.selectExpr(
        "id AS post_index",
        "band",
        "band_hash",
        "msg_seq AS last_seq",
        "bigint(set_size) AS set_size",
    )


def index_probe_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new post's LSH candidates from the saved index, excluding self-matches."""
    index, queries = run_concurrently(
        spark,
        lambda: archive_index(spark, data_dir),
        lambda: new_posts(spark, data_dir),
    )
    pairs = index.candidates(queries).join(
        queries.selectExpr("id AS id_a", "post_index"), "id_a"
    )
    return pairs.where("id_b != post_index").selectExpr(
        "id_a AS msg_seq",
        "post_index",
        "id_b AS candidate_index",
        "shared_bands AS bands_hit",
    )


def exact_cross_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all (new post, archive post) pairs with a similarity of at least 0.6, excluding self-matches."""
    feed_path = table_path(data_dir, "post_feed")
    posts_path = table_path(data_dir, "post_tokens")
    return search.feed_pairs(
        spark, feed_path, posts_path, new_scratch_path(spark, "pairs")
    )


EXACT_CROSS_PAIRS_SQL = (
    f"WITH {_MATCHES_SQL} SELECT * FROM matches WHERE sim >= {NEAR_DUPLICATE_THRESHOLD}"
)


def exact_nearest_posts(
    spark: SparkSession, data_dir: str, top_k: int = 5
) -> DataFrame:
    """Return each new post's ``top_k`` nearest neighbours in the archive, with no similarity threshold."""
    ranked = find_nearest_neighbours(
        new_posts(spark, data_dir), archive(spark, data_dir), top_k, own="post_index"
    )
    return explode_neighbours(ranked).selectExpr(
        "id AS msg_seq", "place", "post_index", "match_id AS match_index", "sim"
    )


EXACT_NEAREST_POSTS_SQL = f"""
    WITH {_MATCHES_SQL}
    SELECT msg_seq, (row_number() OVER (PARTITION BY msg_seq ORDER BY sim DESC, match_index))::INT AS place,
           post_index, match_index, sim
    FROM matches QUALIFY place <= 5
"""


def match_with_exact_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each new post with LSH, falling back to exact search when it has no candidates."""
    queries = new_posts(spark, data_dir)
    corpus = archive(spark, data_dir)
    matches = _find_lsh_matches(queries, corpus)
    return _select_match_columns(
        matching.with_exact_fallback(matches, queries, corpus, own="post_index")
    )


def match_with_popular_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each new post with LSH, falling back to the most frequently matched post when it has no candidates."""
    matches = _find_lsh_matches(new_posts(spark, data_dir), archive(spark, data_dir))
    return _select_match_columns(
        matching.with_popular_fallback(matches, own="post_index")
    )


def online_match_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often LSH finds a new post's true best match, binned by that match's similarity in steps of 0.1."""
    queries = new_posts(spark, data_dir)
    corpus = archive(spark, data_dir)
    lsh_matches, exact_neighbours = run_concurrently(
        spark,
        lambda: _find_lsh_matches(queries, corpus),
        lambda: find_nearest_neighbours(queries, corpus, 1, "post_index"),
    )
    return evaluate_match_quality(lsh_matches, extract_best_match(exact_neighbours))


def merge_month_into_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge each month into the table of similar title pairs and return the result."""
    source_path = table_path(data_dir, "submissions")
    output_path = new_scratch_path(spark, "monthly-pairs")
    return indexing.merge_months(
        spark, source_path, output_path, stop_words(spark, data_dir)
    )


def purge_deleted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge deleted posts from the saved tables and return each remaining post's match before and after."""
    posts = materialize(inputs.read_titles(spark, data_dir, "selftext"))
    index_path, matches_path, deleted_path = (
        new_scratch_path(spark, name) for name in ("index", "matches", "deleted")
    )
    SearchIndex.build(
        posts.select("id", "tokens"), index_path, MinHasher.of(NEAR_DUPLICATE_SETTING)
    )
    before_df = materialize(
        upkeep.match_index(spark, index_path, matches_path).selectExpr(
            "id", "match_id AS old_match_id"
        )
    )
    Folder(spark, deleted_path).write(
        posts.where(posts.selftext == DELETED_MARKER).select("id")
    )
    after_df = upkeep.purge_posts(spark, deleted_path, index_path, matches_path)
    return after_df.join(before_df, "id").selectExpr(
        "id AS post_id", "old_match_id", "match_id", "sim"
    )


def _find_lsh_matches(queries: DataFrame, corpus: DataFrame) -> DataFrame:
    return matching.best_matches(
        queries, materialize(distinct_sets(corpus)), MinHasher.of(), own="post_index"
    )


def _select_match_columns(matches: DataFrame) -> DataFrame:
    return matches.selectExpr(
        "id AS msg_seq", "post_index", "found_by", "match_id AS match_index", "sim"
    )
