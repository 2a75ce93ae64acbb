"""Exact similarity joins with weighted measures: bag (multiset) overlap and TF-IDF cosine similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr, size, sort_array

from nearkin.functions.text import has_tokens, number_token_occurrences, to_token_list
from nearkin.operators import exact
from nearkin.operators.graph import SimilarityGraph, join_sets_to_pairs, self_pairs
from nearkin.operators.groups import group_by_tokens
from nearkin.operators.skew import (
    salted_inner_join,
    salted_self_join,
    repartition_across_cores,
    add_column_suffix,
)
from nearkin.operators.tfidf import IdfModel
from nearkin.operators.vocabulary import token_code
from nearkin.scratch import materialize

# Tolerance that stops floating-point rounding in the candidate filters from pruning a valid pair.
_EPSILON = 1e-9


def bag_overlap_pairs(posts: DataFrame, threshold: float) -> DataFrame:
    """Return ``(id_a, id_b, bag_overlap)`` for all pairs with a bag overlap of at least ``threshold``.

    Bag overlap is at most 0.5. Numbering repeated tokens converts bags to sets, where an overlap of ``t``
    equals a Jaccard similarity of ``t / (1 - t)``.
    """
    if not 0 <= threshold <= 0.5:
        raise ValueError(f"a bag overlap lies between 0 and 0.5, unlike {threshold}")
    token_sets = materialize(
        posts.withColumn("tokens", number_token_occurrences("tokens"))
    )
    graph = exact.exact_graph(
        token_sets, max(0.0, threshold / (1 - threshold) - _EPSILON)
    )
    links = graph.links.withColumn(
        "bag_overlap", expr("overlap / (set_size_a + set_size_b)")
    )
    return (
        SimilarityGraph(graph.left, graph.left, links)
        .where(col("bag_overlap") >= threshold)
        .pairs("bag_overlap")
    )


def cosine_pairs(posts: DataFrame, threshold: float) -> DataFrame:
    """Return ``(id_a, id_b, cosine)`` for all pairs with a TF-IDF cosine similarity of at least ``threshold``.

    By the Cauchy-Schwarz inequality, the shared tokens of such a pair account for at least ``threshold^2`` of
    each vector's squared norm. This allows prefix filtering on the first and second shared tokens.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a cosine threshold is positive and at most 1, unlike {threshold}"
        )
    bags = posts.where(has_tokens("tokens")).select(
        "id", sort_array(to_token_list("tokens")).alias("tokens")
    )
    groups = group_by_tokens(bags.withColumn("set_size", size("tokens")))
    vectors = materialize(_build_unit_vectors(groups.sets, IdfModel.fit(posts)))
    candidates = _find_cosine_candidates(
        repartition_across_cores(vectors), threshold
    ).union(self_pairs(vectors))

    weights = vectors.selectExpr(
        "rep", "copies", "map_from_arrays(terms.code, terms.weight) AS weights"
    )
    products_expr = "map_values(map_zip_with(weights_a, weights_b, (code, a, b) -> coalesce(a * b, 0D)))"
    cosine_expr = f"if(rep_a = rep_b, 1D, least(1D, aggregate({products_expr}, 0D, (total, product) -> total + product)))"
    links = join_sets_to_pairs(candidates, weights, weights).withColumn(
        "cosine", expr(f"explode(array({cosine_expr}))")
    )
    return (
        SimilarityGraph(groups, groups, links)
        .where(col("cosine") >= threshold)
        .pairs("cosine")
    )


def _build_unit_vectors(bags: DataFrame, model: IdfModel) -> DataFrame:
    """Build L2-normalized TF-IDF vectors as ``terms`` arrays, sorted rarest token first.

    Each term holds the token's ``code``, its ``weight``, and ``rest``, the squared norm of the suffix starting at it.
    """
    encoded_model = IdfModel(
        model.posts, materialize(model.frequencies.withColumn("code", token_code("df")))
    )
    terms = encoded_model.weigh(bags.select("rep", "copies", "tokens")).where(
        "weight > 0"
    )
    suffix_window = Window.partitionBy("rep").orderBy(desc("code"))
    squared_norm = F.sum(col("weight") ** 2)
    full_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    terms_with_norms = terms.withColumns(
        {
            "rest": squared_norm.over(suffix_window),
            "total": squared_norm.over(full_window),
        }
    )
    normalized_term = expr(
        "struct(code, weight / sqrt(total) AS weight, rest / total AS rest)"
    )
    return terms_with_norms.groupBy("rep", "copies").agg(
        sort_array(collect_list(normalized_term)).alias("terms")
    )


def _find_cosine_candidates(vectors: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate ``(rep_a, rep_b)`` pairs by prefix filtering.

    ``reach`` is an upper bound on the squared norm of the shared tokens, assuming that the tokens in the
    join key are the rarest of them.
    """
    min_squared_norm = f"{threshold**2 - _EPSILON!r}D"
    # Minimum number of tokens a vector must share with a match, counting its highest weights first.
    min_overlap_expr = (
        "aggregate(sort_array(terms.weight, false), struct(0 AS n, 0D AS mass), "
        f"(s, w) -> if(s.mass < {min_squared_norm}, struct(s.n + 1 AS n, s.mass + w * w AS mass), s)).n AS width"
    )
    prefix_terms = (
        vectors.selectExpr("rep", "terms", "size(terms) AS length", min_overlap_expr)
        .selectExpr("*", "posexplode(terms) AS (at, first)")
        .where(f"first.rest >= {min_squared_norm}")
    )
    is_long = col("length") > exact.SHORT_SET_TOKENS
    can_meet_threshold = expr(f"reach_a * reach_b >= {min_squared_norm}")

    # For short vectors, the join key is a hash of the first two shared tokens, or of the only shared token.
    token_pairs = prefix_terms.where(~is_long).selectExpr(
        "*", "explode(sequence(at, length - 1)) AS second"
    )
    pair_keys = token_pairs.selectExpr(
        "rep",
        "xxhash64(first.code, terms[second].code) AS key",
        "pow(first.weight, 2) + if(second = at, 0D, terms[second].rest) AS reach",
    )
    short_pairs = salted_self_join(
        pair_keys.where(f"reach >= {min_squared_norm}"),
        ["key"],
        "rep",
        can_meet_threshold,
    )

    # Long vectors have too many token pairs, so join them to all other vectors on the first shared token.
    token_keys = prefix_terms.selectExpr(
        "rep", "first.code AS key", "first.rest AS reach", "length", "width"
    )
    joined = salted_inner_join(
        add_column_suffix(token_keys.where(is_long), "_a", ["key"]),
        add_column_suffix(token_keys, "_b", ["key"]),
        ["key"],
    )
    long_pairs = joined.where(
        can_meet_threshold & expr("rep_a != rep_b AND length_b >= width_a")
    )
    ordered_long_pairs = long_pairs.selectExpr(
        "least(rep_a, rep_b)", "greatest(rep_a, rep_b)"
    )
    return short_pairs.select("rep_a", "rep_b").union(ordered_long_pairs).distinct()
