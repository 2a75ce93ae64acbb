"""Forum-level similarity metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    sort_array,
    when,
)

from nearkin.functions.hashing import token_hash
from nearkin.operators.graph import SimilarityGraph, join_sets_to_pairs, pair_count
from nearkin.operators.groups import collect_lowest_ids
from nearkin.operators.skew import (
    salted_inner_join,
    salted_self_join,
    get_parallelism,
    add_column_suffix,
)
from nearkin.scratch import materialize


def count_pairs_by_forum(graph: SimilarityGraph) -> DataFrame:
    """For each pair of forums, count the linked post pairs and those with similarity 1, and average their similarity.

    Members must have a ``forum`` column. Each group is aggregated to a count per forum, and the counts are multiplied.
    """
    forum_counts = materialize(
        graph.left.members.groupBy("rep", "forum").agg(count("*").alias("posts"))
    )
    links_with_counts = materialize(
        graph.links.select("rep_a", "rep_b", "sim").join(
            add_column_suffix(forum_counts, "_a"), "rep_a"
        )
    )
    forum_links = salted_inner_join(
        links_with_counts, add_column_suffix(forum_counts, "_b"), ["rep_b"]
    ).where("rep_a != rep_b OR forum_a <= forum_b")
    same_group_and_forum = expr("rep_a = rep_b AND forum_a = forum_b")
    weighted = forum_links.withColumn(
        "n",
        when(same_group_and_forum, pair_count("posts_a")).otherwise(
            expr("posts_a * posts_b")
        ),
    )
    forum_cols = least("forum_a", "forum_b").alias("forum_a"), greatest(
        "forum_a", "forum_b"
    ).alias("forum_b")
    return (
        weighted.where("n > 0")
        .groupBy(*forum_cols)
        .agg(
            expr("sum(n) AS pairs"),
            expr("sum(if(sim = 1, n, 0)) AS equal_pairs"),
            expr("sum(n * sim) / sum(n) AS mean_sim"),
        )
    )


def vocabulary_similarity(posts: DataFrame, sketch_size: int = 1000) -> DataFrame:
    """Estimate the Jaccard similarity of title vocabularies for every forum pair, as ``(forum_a, forum_b, estimate)``.

    Each forum gets a bottom-k sketch of its ``sketch_size`` lowest token hashes. The lowest hashes of two merged
    sketches are a random sample of the union of both vocabularies, and the estimate is the fraction present in
    both (Broder 1997). It is exact when the union has at most ``sketch_size`` tokens.
    """
    forum_tokens = posts.select(
        col("forum").alias("rep"), explode("tokens").alias("token")
    ).dropna()
    sketches = materialize(
        collect_lowest_ids(
            forum_tokens.select("rep", token_hash("token").alias("id")).distinct(),
            "rep",
            sketch_size,
        )
    )

    # The output has a row for every forum pair. Run the salted self-join on names only, then join in the sketches.
    pairs = salted_self_join(
        sketches.selectExpr("rep", "explode(array(0)) AS site"), ["site"], "rep"
    )
    sketch_pairs = join_sets_to_pairs(
        pairs.repartition(get_parallelism(posts.sparkSession), "rep_a"),
        sketches,
        sketches,
    )
    merged_sketches = sketch_pairs.withColumn(
        "draw",
        F.slice(sort_array(array_union("leaders_a", "leaders_b")), 1, sketch_size),
    )
    return merged_sketches.selectExpr(
        "rep_a AS forum_a",
        "rep_b AS forum_b",
        "size(array_intersect(draw, array_intersect(leaders_a, leaders_b))) / size(draw) AS estimate",
    )
