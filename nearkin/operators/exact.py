"""Exact Jaccard similarity joins that return the brute-force result without comparing all pairs.

Sets that meet a threshold must share one of their rarest few tokens (prefix filtering: Bayardo, Ma and
Srikant 2007). If that token is frequent, it is combined with the second shared token into a far more
selective join key (Wang, Li and Feng 2012). A positional filter and a 64-bit bitmap filter (Sandes, Teodoro
and Melo 2017) then prune most candidate pairs before any token arrays are joined in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, greatest, lag, lit

from nearkin.operators import crowds, skew
from nearkin.operators.crowds import HotKeyTree, find_hot_keys, prune_candidates
from nearkin.operators.graph import (
    SimilarityGraph,
    join_sets_to_pairs,
    self_pairs,
    with_jaccard,
)
from nearkin.operators.groups import TokenSetGroups
from nearkin.operators.skew import (
    hint_join_by_row_count,
    salted_inner_join,
    salted_self_join,
    semi_join,
    repartition_across_cores,
    add_column_suffix,
)
from nearkin.operators.vocabulary import (
    encode_within,
    frequency_of,
    group_across,
    group_within,
)
from nearkin.scratch import materialize

# A token that occurs in at most this many posts is selective enough to be a join key on its own.
RARE_TOKEN_POSTS = 64

# Sets up to this size use two-token keys, whose number grows quadratically with set size.
SHORT_SET_TOKENS = 64

# Splitting a hot key in a HotKeyTree shuffles about length^2 tokens per set. Shuffling one token costs
# as much as this many bitmap comparisons.
FORK_COST = 16

# Floating-point tolerance, so that rounding in the filters never drops a valid pair.
_SLACK = 1e-7


def exact_graph(
    posts: DataFrame, threshold: float, scope: Sequence[str] = ()
) -> SimilarityGraph:
    """Link all posts with ``sim >= threshold`` that match on the non-null ``scope`` columns."""
    _validate_scope_threshold(threshold, scope)
    groups = group_within(posts, scope)
    return _verify_candidates(
        groups, groups, _self_join_candidates(groups.sets, threshold), threshold
    )


def build_top_k_graph(
    posts: DataFrame, threshold: float, count: int, scope: Sequence[str] = ()
) -> SimilarityGraph:
    """Build a subgraph of :func:`exact_graph` that contains each post's top ``count`` neighbours.

    It has far fewer links within dense clusters of near-duplicates. Each post's lowest-id neighbour and its
    most similar neighbour with a lower id are also kept, and connected components are preserved.
    """
    _validate_scope_threshold(threshold, scope)
    groups = group_within(posts, scope)
    prefix_keys = _build_prefix_keys(groups.sets, threshold)
    hot_keys = find_hot_keys(prefix_keys) if threshold else None
    tree_keys, tree_candidates = _search_hot_keys(
        groups.sets,
        groups.sets,
        _select_keys_to_pool(prefix_keys, hot_keys, threshold),
        threshold,
        count,
    )
    remaining_keys = (
        prefix_keys
        if tree_keys is None
        else prefix_keys.join(tree_keys, "key", "left_anti")
    )
    joined = salted_self_join(
        remaining_keys,
        ["key"],
        "rep",
        _can_reach_threshold(threshold),
        may_be_hot=hot_keys is not None or not threshold,
    )
    pairs = joined.select("rep_a", "rep_b")
    if tree_candidates is not None:
        directed_pairs = pairs.distinct().selectExpr(
            "stack(2, rep_a, rep_b, rep_b, rep_a) AS (rep_a, rep_b)"
        )
        overlap_hash = expr("xxhash64(set_size_b, array_intersect(tokens_a, tokens_b))")
        join_candidates = _verify_candidates(
            groups, groups, directed_pairs, threshold
        ).links.select("rep_a", "rep_b", "sim", overlap_hash)
        top_candidates = prune_candidates(tree_candidates.union(join_candidates), count)
        pairs = top_candidates.selectExpr(
            "least(rep_a, rep_b) AS rep_a", "greatest(rep_a, rep_b) AS rep_b"
        )
    return _verify_candidates(
        groups, groups, pairs.distinct().union(self_pairs(groups.sets)), threshold
    )


def build_hot_key_graph(
    left: TokenSetGroups, right: TokenSetGroups, threshold: float, count: int
) -> SimilarityGraph | None:
    """Find the top ``count`` links of the left groups that share a hot key with a dense cluster on the right.

    Only links with ``sim >= threshold`` are returned, and ``threshold`` must be positive.
    """
    right_keys = _build_prefix_keys(right.sets, threshold)
    hot_keys = _select_keys_to_pool(right_keys, find_hot_keys(right_keys), threshold)
    if (
        hot_keys is None
        or (dense_keys := hot_keys.where("is_flood").select("key")).isEmpty()
    ):
        return None
    query_reps = (
        semi_join(
            _build_prefix_keys(left.sets, threshold), hint_join_by_row_count(dense_keys)
        )
        .select("rep")
        .distinct()
    )
    query_sets = materialize(
        semi_join(left.sets, hint_join_by_row_count(materialize(query_reps)))
    )
    query_keys = materialize(_build_prefix_keys(query_sets, threshold))
    key_filter = hint_join_by_row_count(query_keys.select("key"))
    tree_keys, tree_candidates = _search_hot_keys(
        query_sets,
        right.sets,
        materialize(semi_join(hot_keys, key_filter)),
        threshold,
        count,
    )
    if tree_candidates is None:
        return None
    pairs = _join_on_prefix_keys(
        query_keys.join(tree_keys, "key", "left_anti"),
        semi_join(right_keys, key_filter),
        threshold,
    )
    return _verify_candidates(
        TokenSetGroups(query_sets, left.members),
        right,
        pairs.union(prune_candidates(tree_candidates, count)).distinct(),
        threshold,
    )


def find_all_group_links(
    groups: TokenSetGroups, reps: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(rep_a, copies_a, rep_b, copies_b, sim)`` links from the groups in ``reps`` to all similar groups.

    ``reps`` selects, by ``rep``, among the groups produced by :func:`build_top_k_graph`.
    """
    query_groups = TokenSetGroups(
        materialize(semi_join(groups.sets, reps)), groups.members
    )
    pairs = _join_on_prefix_keys(
        _build_prefix_keys(query_groups.sets, threshold),
        _build_prefix_keys(groups.sets, threshold),
        threshold,
    )
    return _verify_candidates(
        query_groups, groups, pairs.distinct(), threshold
    ).directed("sim")


def build_exact_graph_from_groups(
    groups: TokenSetGroups, threshold: float
) -> SimilarityGraph:
    """Run the exact self-join on existing groups of identical sets, keeping their original tokens on the links."""
    _validate_scope_threshold(threshold, ())
    return _verify_candidates(
        groups,
        groups,
        _self_join_candidates(materialize(encode_within(groups.sets)), threshold),
        threshold,
    )


def build_exact_cross_graph(
    left: DataFrame, right: DataFrame, threshold: float, scope: Sequence[str] = ()
) -> SimilarityGraph:
    """Link each left post to all right posts with ``sim >= threshold`` that match it on the ``scope`` columns."""
    _validate_scope_threshold(threshold, scope)
    left_groups, right_groups = group_across(left, right, scope)
    pairs = _join_on_prefix_keys(
        *(
            _build_prefix_keys(groups.sets, threshold)
            for groups in (left_groups, right_groups)
        ),
        threshold,
    )
    return _verify_candidates(left_groups, right_groups, pairs.distinct(), threshold)


def _validate_scope_threshold(threshold: float, scope: Sequence[str]) -> None:
    if not 0 <= threshold <= 1:
        raise ValueError(
            f"a similarity threshold lies between 0 and 1, unlike {threshold}"
        )
    if scope and threshold == 0:
        raise ValueError("a search within scopes needs a positive threshold")


def _self_join_candidates(sets: DataFrame, threshold: float) -> DataFrame:
    pairs = salted_self_join(
        _build_prefix_keys(sets, threshold),
        ["key"],
        "rep",
        _can_reach_threshold(threshold),
    )
    return pairs.select("rep_a", "rep_b").distinct().union(self_pairs(sets))


def _join_on_prefix_keys(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    pairs = salted_inner_join(
        add_column_suffix(left, "_a", ["key"]),
        add_column_suffix(right, "_b", ["key"]),
        ["key"],
    )
    return pairs.where(_can_reach_threshold(threshold)).select("rep_a", "rep_b")


def _select_keys_to_pool(
    prefix_keys: DataFrame, hot_keys: DataFrame | None, threshold: float
) -> DataFrame | None:
    """Select the hot keys where a tree search saves work: those with many similar sets, or too many sets to pair.

    In a large dataset, most hot keys hold unrelated sets with a token or two in common, which the bitmap filter
    rejects far more cheaply than a tree split. Each set is compared with one other, so the number that pass
    the filter estimates the number of candidates per set.
    """
    if hot_keys is None:
        return None
    members = prefix_keys.join(hint_join_by_row_count(hot_keys), "key").withColumn(
        "lot", F.hash("key", "rep")
    )
    salted_window = Window.partitionBy(
        "key", expr(f"pmod(lot, sets div {skew.TILE_ROWS} + 1)")
    ).orderBy("lot")
    filter_cols = "set_size", "reach", "length", "bits"
    sampled_pairs = members.withColumns(
        {f"{name}_a": col(name) for name in filter_cols}
        | {f"{name}_b": lag(name).over(salted_window) for name in filter_cols}
    )
    is_dense = 2 * count_if(_can_reach_threshold(threshold)) > greatest(
        lit(crowds.CROWD_SETS), avg("length")
    )
    is_oversized = F.count("*") > FORK_COST * avg(F.pow("length", 2))
    classified_keys = sampled_pairs.groupBy("key", "crowd").agg(
        is_dense.alias("is_flood"), is_oversized.alias("is_huge")
    )
    selected_keys = materialize(
        classified_keys.where("is_flood OR is_huge").drop("is_huge")
    )
    return None if selected_keys.isEmpty() else selected_keys


def _search_hot_keys(
    left: DataFrame,
    right: DataFrame,
    hot_keys: DataFrame | None,
    threshold: float,
    count: int,
) -> tuple[DataFrame, DataFrame] | tuple[None, None]:
    """Search hot keys with a :class:`HotKeyTree` and return the keys it covers and the candidates it finds."""
    if hot_keys is None:
        return None, None

    def build_tree_entries(sets: DataFrame) -> DataFrame:
        prefix_keys = _build_prefix_keys(sets, threshold).join(
            hint_join_by_row_count(hot_keys), "key"
        )
        members = prefix_keys.selectExpr("crowd AS key", "rep").distinct()
        full_sets = sets.selectExpr(
            "rep", "set_size", "set_size - size(tokens) AS settled", "tokens AS tail"
        )
        return members.join(full_sets, "rep")

    index_tree = HotKeyTree.of(build_tree_entries(right))
    query_tree = (
        index_tree.follow(materialize(build_tree_entries(left)))
        if index_tree and left is not right
        else index_tree
    )
    if query_tree is None:
        return None, None
    tree_keys = materialize(
        semi_join(hot_keys, index_tree.forks.selectExpr("key AS crowd")).select("key")
    )
    return tree_keys, index_tree.offers(query_tree, count, threshold)


def _verify_candidates(
    left: TokenSetGroups, right: TokenSetGroups, pairs: DataFrame, threshold: float
) -> SimilarityGraph:
    links = with_jaccard(join_sets_to_pairs(pairs, left.sets, right.sets))
    return SimilarityGraph(left, right, links.where(col("sim") >= threshold))


def _build_prefix_keys(sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``(key, rep, set_size, reach, length, bits)`` rows; any two sets that meet the threshold share a key.

    A key encodes the first one or two shared tokens. ``reach`` is an upper bound on the overlap, assuming
    no other earlier token is shared. ``bits`` is a bitmap with one bit flipped per token.
    """
    set_stats = repartition_across_cores(sets).selectExpr(
        "rep",
        "tokens",
        "set_size",
        "size(tokens) AS length",
        f"greatest(1, int(ceil({threshold!r}D * set_size - {_SLACK}D))) AS need",
        "aggregate(tokens, 0L, (bits, code) -> bits ^ shiftleft(1L, hash(code) & 63)) AS bits",
    )
    summary_cols = ["rep", "set_size", "length", "bits"]
    if threshold == 0:
        return set_stats.selectExpr("0L AS key", "length AS reach", *summary_cols)

    prefix_tokens = set_stats.selectExpr(
        "*",
        "posexplode(slice(tokens, 1, greatest(0, length - need + 1))) AS (at, first)",
    )
    prefix_tokens = prefix_tokens.withColumn(
        "rare", frequency_of("first") <= RARE_TOKEN_POSTS
    )
    # A frequent token still needs a single-token key if one shared token may suffice or the other set may be long.
    needs_single_key = (
        f"rare OR need = 1 OR set_size >= {int(SHORT_SET_TOKENS * threshold)}"
    )
    last_position = f"if(rare OR set_size > {SHORT_SET_TOKENS}, at, least(length - 1, length - need + 1))"
    key_positions = prefix_tokens.selectExpr(
        "*",
        f"explode(sequence(if({needs_single_key}, at, at + 1), {last_position})) AS second",
    )
    return key_positions.selectExpr(
        "if(second = at, first, xxhash64(first, tokens[second])) AS key",
        "length - second + int(second != at) AS reach",
        *summary_cols,
    )


def _can_reach_threshold(threshold: float) -> Column:
    """Check whether the upper bound on a pair's overlap meets the minimum overlap required by the threshold."""
    max_overlap = "least(reach_a, reach_b, (length_a + length_b - bit_count(bits_a ^ bits_b)) div 2)"
    return expr(
        f"{max_overlap} >= {threshold / (1 + threshold)!r}D * (set_size_a + set_size_b) - {_SLACK}D"
    )
