"""Operators that relate comments to their posts. Expect skew: one pinned thread may hold a large share of all comments."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from nearkin.functions.similarity import bag_overlap, jaccard
from nearkin.functions.text import DELETED_MARKER, split_words, tokenize
from nearkin.operators.block_max import select_top_k_links
from nearkin.operators.exact import find_all_group_links, build_top_k_graph
from nearkin.operators.numbering import add_row_numbers
from nearkin.operators.preparation import drop_deleted
from nearkin.operators.reposts import find_closest_sources
from nearkin.operators.skew import skew_safe_join, salted_inner_join, semi_join
from nearkin.scratch import materialize

# Extra neighbours to fetch per group beyond the requested count, since an author may have seen some of them.
SPARE_NEIGHBOURS = 5

# Comments are aggregated to one row per thread before the join, and distinct authors are counted in two stages.
_THREAD_SUMMARY = """
    WITH comments AS (
        SELECT DISTINCT comment_id, link_id, author_id, body <=> :deleted AS deleted
        FROM IDENTIFIER(:comments) WHERE link_id IS NOT NULL
    ), threads AS (
        SELECT link_id AS post_id, count(*) AS n_comments, count_if(deleted) AS n_deleted,
               count(DISTINCT author_id) AS n_commenters
        FROM comments GROUP BY link_id
    ), posts AS (
        SELECT post_id, true AS has_post, max_by(title, fetched_at) AS title FROM IDENTIFIER(:posts) GROUP BY post_id
    )
    SELECT post_id, coalesce(has_post, false) AS has_post, title, coalesce(n_comments, 0) AS n_comments,
           coalesce(n_deleted, 0) AS n_deleted, coalesce(n_commenters, 0) AS n_commenters
    FROM posts FULL JOIN threads USING (post_id)
"""


def summarize_threads(
    spark: SparkSession, posts_view: str, comments_view: str
) -> DataFrame:
    """Return the latest title and the comment and commenter counts for each post id in either view."""
    return spark.sql(
        _THREAD_SUMMARY,
        args={
            "posts": posts_view,
            "comments": comments_view,
            "deleted": DELETED_MARKER,
        },
    )


def score_against_titles(
    comments: DataFrame, titles: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Score each comment against its post's ``(id, tokens)`` and return ``(comment_id, link_id, sim, bag_overlap)``."""
    deduplicated = (
        drop_deleted(comments, "body")
        .select("comment_id", "link_id", "body")
        .distinct()
    )
    bodies = deduplicated.select(
        "comment_id", "link_id", tokenize("body", stop_words).alias("body")
    )
    joined = skew_safe_join(
        bodies, titles.selectExpr("id AS link_id", "tokens AS title"), "link_id"
    )
    scores = jaccard("body", "title").alias("sim"), bag_overlap("body", "title").alias(
        "bag_overlap"
    )
    return joined.select("comment_id", "link_id", *scores)


def find_copied_comments(comments: DataFrame, threshold: float) -> DataFrame:
    """Return ``(id, link_id, source_id, sim)`` for comments that are similar to an earlier one in the same thread.

    The thread id only scopes the tokens and is never a shuffle key on its own, so large threads do not cause skew.
    """
    valid_comments = (
        drop_deleted(comments, "body")
        .select("comment_id", "link_id", "created_at", "body")
        .dropna()
        .distinct()
    )
    posts = valid_comments.select(
        col("comment_id").alias("id"),
        "link_id",
        "created_at",
        split_words("body").alias("tokens"),
    )
    return find_closest_sources(materialize(posts), threshold, ["link_id"])


def recommend_unseen(
    comments: DataFrame, posts: DataFrame, threshold: float, count: int
) -> DataFrame:
    """Return ``(author_id, id, place, sim)`` for the unseen posts most similar to those an author commented on.

    Authors are matched to groups, whose members are numbered consecutively. The lowest ``count`` unseen members
    lie within ``count`` positions after the group's start or after a seen member, so only those are fetched.

    Each group keeps only its top neighbours, with a full search as fallback when an author has seen too many of them.
    The materialized author and link tables are far larger than their files suggest, so sort-merge joins are forced.
    """
    num_neighbours = count + SPARE_NEIGHBOURS
    graph = build_top_k_graph(posts, threshold, num_neighbours)
    links = materialize(select_top_k_links(graph.directed("sim"), num_neighbours))
    members = add_row_numbers(
        materialize(graph.left.members.select("rep", "id")), ["rep", "id"], "position"
    )
    interactions = comments.selectExpr("author_id", "link_id AS id").dropna().distinct()
    seen = materialize(interactions.join(members, "id").drop("id"))

    seen_groups = seen.selectExpr("author_id", "rep AS rep_a").distinct()
    truncated_links = semi_join(
        links, links.where(col("rank") == num_neighbours).select("rep_a").hint("merge")
    )
    author_neighbours = skew_safe_join(
        seen_groups, truncated_links.hint("merge"), "rep_a"
    )
    seen_neighbours = semi_join(
        author_neighbours, seen_groups.toDF("author_id", "rep_b").hint("merge")
    )
    needs_fallback = materialize(
        seen_neighbours.groupBy("author_id", "rep_a")
        .count()
        .where(col("count") > SPARE_NEIGHBOURS)
    )
    candidate_links = salted_inner_join(seen_groups, links.drop("rank"), ["rep_a"])
    if not needs_fallback.isEmpty():
        fallback_groups = materialize(
            needs_fallback.selectExpr("rep_a AS rep").distinct()
        )
        all_links = materialize(
            find_all_group_links(graph.left, fallback_groups, threshold)
        )
        candidate_links = candidate_links.unionByName(
            salted_inner_join(needs_fallback.drop("count"), all_links, ["rep_a"])
        )
    candidate_groups = materialize(
        candidate_links.groupBy("author_id", col("rep_b").alias("rep"), "copies_b")
        .agg(F.max("sim").alias("sim"))
        .join(members.where("id = rep").hint("merge"), "rep")
        .selectExpr(
            "author_id",
            "rep",
            "sim",
            "position - 1 AS position",
            "position + copies_b AS end",
        )
    )
    start_positions = candidate_groups.unionByName(
        candidate_groups.drop("position").join(seen.hint("merge"), ["author_id", "rep"])
    )
    candidate_positions = start_positions.withColumn(
        "position", expr(f"explode(sequence(position + 1, position + {count}))")
    )
    unseen = (
        candidate_positions.where("position < end")
        .select("author_id", "position", "sim")
        .distinct()
        .join(seen.hint("merge"), ["author_id", "position"], "left_anti")
        .join(members, "position")
    )
    rank = row_number().over(Window.partitionBy("author_id").orderBy(desc("sim"), "id"))
    return unseen.select("author_id", "id", rank.alias("place"), "sim").where(
        col("place") <= count
    )
