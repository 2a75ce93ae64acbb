"""Repost detection based on the similarity and creation order of posts and comments.

Inputs have ``created_at``. Using ``(created_at, id)`` as the search id makes the lowest id the earliest post.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, struct, transform

from nearkin.functions.similarity import jaccard
from nearkin.functions.text import has_tokens, tokenize
from nearkin.operators.components import find_roots
from nearkin.operators.exact import build_top_k_graph
from nearkin.operators.graph import with_best_earlier_match
from nearkin.operators.lsh import MinHasher, find_similar_pairs
from nearkin.operators.preparation import get_latest_submissions, drop_deleted
from nearkin.operators.skew import skew_safe_join, add_column_suffix
from nearkin.scratch import materialize


def find_earliest_sources(posts: DataFrame, threshold: float) -> DataFrame:
    """Return each post's earliest similar predecessor as ``(id, source_id, sim, same_author)``. Needs ``author_id``."""
    graph = build_top_k_graph(
        _with_time_ordered_id(posts, inside=["author_id"]), threshold, 1
    )
    source = expr("min(struct(rep_b AS post, sim)) AS source")
    earliest_sources = (
        graph.directed("sim").groupBy(col("rep_a").alias("rep")).agg(source)
    )
    reposts = skew_safe_join(graph.left.members, earliest_sources, "rep").where(
        "source.post < id"
    )
    return reposts.selectExpr(
        "id.id",
        "source.post.id AS source_id",
        "source.sim",
        "id.author_id = source.post.author_id AS same_author",
    )


def find_closest_sources(
    posts: DataFrame, threshold: float, scope: Collection[str] = ()
) -> DataFrame:
    """Return ``(id, *scope, source_id, sim)`` for the most similar earlier post in scope. Ties go to the earliest."""
    graph = build_top_k_graph(
        _with_time_ordered_id(posts, beside=scope), threshold, 1, list(scope)
    )
    matched = with_best_earlier_match(graph.left.members, graph.directed("sim")).where(
        "match_id IS NOT NULL"
    )
    return matched.selectExpr("id.id", *scope, "match_id.id AS source_id", "sim")


def trace_repost_chains(posts: DataFrame, threshold: float) -> DataFrame:
    """Follow closest sources back to the original post and return ``(id, parent_id, root_id, hops, root_sim)``."""
    parents = materialize(
        find_closest_sources(posts, threshold).selectExpr(
            "id", "source_id AS parent_id"
        )
    )
    valid_posts = posts.where(
        col("created_at").isNotNull() & has_tokens("tokens")
    ).select("id", "tokens")
    roots = (
        find_roots(parents)
        .join(valid_posts.toDF("root", "root_tokens"), "root")
        .join(parents, "id")
    )
    return valid_posts.join(roots, "id", "left").select(
        "id",
        "parent_id",
        coalesce("root", "id").alias("root_id"),
        expr("coalesce(hops, 0) AS hops"),
        jaccard("tokens", coalesce("root_tokens", "tokens")).alias("root_sim"),
    )


def find_copied_bodies(
    submissions: DataFrame,
    stop_words: Collection[str],
    hasher: MinHasher,
    threshold: float,
) -> DataFrame:
    """Return ``(id_a, id_b, body_sim, title_sim)`` for posts with similar bodies, regardless of their titles."""
    latest = drop_deleted(
        get_latest_submissions(submissions, "title", "selftext"), "selftext"
    ).where("selftext != ''")
    tokenized_texts = transform(
        array("selftext", "title"), lambda text: tokenize(text, stop_words)
    )
    posts = materialize(
        latest.select(col("post_id").alias("id"), tokenized_texts.alias("texts"))
    )
    titles = posts.selectExpr("id", "texts[1] AS title")
    pairs = find_similar_pairs(
        posts.selectExpr("id", "texts[0] AS tokens"), hasher, threshold
    )
    pairs_with_titles = pairs.join(add_column_suffix(titles, "_a"), "id_a").join(
        add_column_suffix(titles, "_b"), "id_b"
    )
    title_sim = jaccard("title_a", "title_b").alias("title_sim")
    return pairs_with_titles.select(
        "id_a", "id_b", col("sim").alias("body_sim"), title_sim
    )


def _with_time_ordered_id(
    posts: DataFrame, inside: Collection[str] = (), beside: Collection[str] = ()
) -> DataFrame:
    timestamped_posts = posts.where("created_at IS NOT NULL")
    return timestamped_posts.select(
        struct("created_at", "id", *inside).alias("id"), "tokens", *beside
    )
