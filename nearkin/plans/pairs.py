"""Queries that find similar pairs, nearest neighbours and clusters within one dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nearkin.functions.text import to_token_set, tokenize
from nearkin.jobs import search
from nearkin.operators import lsh, weighted
from nearkin.operators.components import cluster_posts
from nearkin.operators.exact import build_top_k_graph
from nearkin.operators.graph import explode_neighbours
from nearkin.operators.groups import group_by_tokens, with_token_sets
from nearkin.operators.lsh import MinHasher
from nearkin.operators.matching import match_with_relaxed_settings
from nearkin.operators.skew import repartition_across_cores
from nearkin.plans.inputs import ARCHIVE_SQL, archive, scored_pairs_sql, stop_words
from nearkin.scratch import materialize, new_scratch_path
from nearkin.settings import NEAR_DUPLICATE_THRESHOLD, LshSetting, make_lsh_settings
from nearkin.sources.tables import read_table, table_path

DOCUMENT_SETTING = LshSetting(100, 5)

# Ordered from strictest to most relaxed, with similarity thresholds of about 0.86, 0.65 and 0.43.
RELAXED_SETTINGS = make_lsh_settings((400, 20), (256, 8), (900, 6))

_SCORED_SQL = f"{ARCHIVE_SQL}, {scored_pairs_sql('posts', 'posts')}"


def lsh_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main batch search: find similar archive posts by scoring MinHash LSH candidates exactly."""
    return search.lsh_pairs(
        spark, table_path(data_dir, "post_tokens"), new_scratch_path(spark, "pairs")
    )


def exact_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of archive posts with a similarity of at least 0.6, with no false negatives."""
    return search.exact_pairs(
        spark, table_path(data_dir, "post_tokens"), new_scratch_path(spark, "pairs")
    )


EXACT_SIMILAR_PAIRS_SQL = f"""
    WITH {_SCORED_SQL}
    SELECT id_a AS index_a, id_b AS index_b, sim FROM scored WHERE id_a < id_b AND sim >= {NEAR_DUPLICATE_THRESHOLD}
"""


def signature_only_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find similar archive posts by estimating similarity from their signatures, without fetching tokens."""
    pairs = lsh.estimate_similar_pairs(
        archive(spark, data_dir), MinHasher.of(), threshold
    )
    return pairs.toDF("index_a", "index_b", "estimate")


def bag_overlap_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.375
) -> DataFrame:
    """Find all pairs of archive posts that are similar by bag overlap, which counts repeated tokens."""
    return weighted.bag_overlap_pairs(archive(spark, data_dir), threshold).toDF(
        "index_a", "index_b", "bag_overlap"
    )


BAG_OVERLAP_PAIRS_SQL = f"""
    WITH {ARCHIVE_SQL},
    words AS (SELECT id, len(tokens) AS n, unnest(tokens) AS token FROM posts),
    terms AS (SELECT *, count(*) AS tf FROM words GROUP BY ALL)
    SELECT a.id AS index_a, b.id AS index_b, sum(least(a.tf, b.tf)) / (a.n + b.n) AS bag_overlap
    FROM terms a JOIN terms b USING (token) WHERE a.id < b.id
    GROUP BY a.id, b.id, a.n, b.n HAVING bag_overlap >= 0.375
"""


def tf_idf_cosine_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find all pairs of archive posts that are similar by TF-IDF cosine, which gives rare tokens more weight."""
    return weighted.cosine_pairs(archive(spark, data_dir), threshold).toDF(
        "index_a", "index_b", "cosine"
    )


TF_IDF_COSINE_PAIRS_SQL = f"""
    WITH {ARCHIVE_SQL},
    terms AS (SELECT *, count(*) AS tf FROM (SELECT id, unnest(tokens) AS token FROM posts) GROUP BY ALL),
    counted AS (SELECT *, count(*) OVER (PARTITION BY token) AS df, (SELECT count(*) FROM stored) AS n FROM terms),
    weights AS (SELECT id, token, tf * ln((n + 1) / (df + 1)) AS weight FROM counted WHERE df < n),
    unit AS (SELECT id, token, weight / sqrt(sum(weight * weight) OVER (PARTITION BY id)) AS x FROM weights)
    SELECT a.id AS index_a, b.id AS index_b, sum(a.x * b.x) AS cosine
    FROM unit a JOIN unit b USING (token) WHERE a.id < b.id GROUP BY ALL HAVING cosine >= 0.8
"""


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar long documents in any language by comparing their full raw text."""
    tokens = to_token_set(tokenize("text", stop_words(spark, data_dir))).alias("tokens")
    raw_documents = repartition_across_cores(read_table(spark, data_dir, "documents"))
    documents = materialize(raw_documents.select(col("doc_id").alias("id"), tokens))
    return lsh.find_similar_pairs(documents, MinHasher.of(DOCUMENT_SETTING))


def equal_token_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each archive post to the group of posts with an identical token set."""
    members = group_by_tokens(with_token_sets(archive(spark, data_dir))).members
    return members.selectExpr(
        "id AS post_index",
        "rep AS first_index",
        "copies AS group_size",
        "bigint(set_size) AS set_size",
    )


EQUAL_TOKEN_SETS_SQL = f"""
    WITH {ARCHIVE_SQL}
    SELECT id AS post_index, min(id) OVER twins AS first_index, count(*) OVER twins AS group_size,
           len(list_distinct(tokens)) AS set_size
    FROM posts WINDOW twins AS (PARTITION BY list_sort(list_distinct(tokens)))
"""


def top_k_similar_posts(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return up to ``count`` nearest neighbours of each archive post, with a similarity of at least 0.6."""
    neighbours = explode_neighbours(
        build_top_k_graph(
            archive(spark, data_dir), NEAR_DUPLICATE_THRESHOLD, count
        ).top_neighbours(count)
    )
    return neighbours.selectExpr(
        "id AS post_index", "match_id AS match_index", "place", "sim"
    )


TOP_K_SIMILAR_POSTS_SQL = f"""
    WITH {_SCORED_SQL}
    SELECT id_a AS post_index, id_b AS match_index,
           (row_number() OVER (PARTITION BY id_a ORDER BY sim DESC, id_b))::INT AS place, sim
    FROM scored WHERE id_a != id_b AND sim >= {NEAR_DUPLICATE_THRESHOLD} QUALIFY place <= 5
"""


def widening_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a neighbour for each archive post, retrying unmatched posts with progressively relaxed LSH settings."""
    matches = match_with_relaxed_settings(archive(spark, data_dir), RELAXED_SETTINGS)
    return matches.toDF("post_index", "round_no", "match_index", "sim")


def similar_post_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archive posts into the connected components of their similarity graph."""
    clusters = cluster_posts(
        build_top_k_graph(archive(spark, data_dir), NEAR_DUPLICATE_THRESHOLD, 1)
    )
    return clusters.toDF("post_index", "group_index", "group_size")


SIMILAR_POST_GROUPS_SQL = f"""
    WITH RECURSIVE {_SCORED_SQL},
    links AS (SELECT id_a, id_b FROM scored WHERE sim >= {NEAR_DUPLICATE_THRESHOLD}),
    reached(id, other) AS (SELECT id, id FROM posts UNION SELECT id, id_b FROM reached JOIN links ON other = id_a)
    SELECT id AS post_index, min(other) AS group_index, count(*) AS group_size FROM reached GROUP BY id
"""
