"""Exact k-nearest-neighbour search without a similarity threshold.

Among posts that share exactly the same tokens with a query, the shortest is the most similar. A key made of
some tokens therefore only needs to emit its few shortest posts, however long its posting list is: any other
possible neighbour shares an additional token and is found under the longer key. Each set is shuffled once per
token, and :mod:`nearkin.operators.tails` builds the longer keys within that token's task. Only a query's top
candidates per token are shuffled again, so shuffle volume per post does not grow with the corpus. Candidates
that cannot beat the shortest sets containing another of the query's tokens are pruned before that shuffle.

With many long sets, each row would carry too many tokens. Their pairs are found by :mod:`nearkin.operators.block_max`.

If the corpus has a large cluster of near-duplicates, a threshold join runs first. It resolves the queries that
have enough close neighbours, which are the ones that would otherwise be compared with the whole cluster.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    when,
)

from nearkin.operators import block_max
from nearkin.operators.exact import build_hot_key_graph
from nearkin.operators.graph import (
    select_top_neighbours,
    top_neighbours_excluding_self,
    build_neighbour_lists,
)
from nearkin.operators.groups import TokenSetGroups, collect_lowest_ids
from nearkin.operators.skew import (
    hint_join_by_row_count,
    semi_join,
    repartition_across_cores,
    add_column_suffix,
    salt_both_sides,
)
from nearkin.operators.tails import find_top_k_overlaps
from nearkin.operators.vocabulary import frequency_of, group_across
from nearkin.scratch import materialize

# Similarity threshold for finding close neighbours within a near-duplicate cluster.
FLOOD_LEVEL = 0.6

# Sets up to the first size are keyed by token combinations. So are sets up to the second size, if there are few.
SHORT_SET_TOKENS = 64
LONGEST_KEYED_TOKENS = 2048

# A token that occurs in clearly more query or corpus sets than this is salted into tiles.
HOT_KEY_SETS = 1 << 15

# Maximum number of tail tokens a key is extended by. Beyond that, its sets are compared all-pairs.
UNFOLDED_TAIL_TOKENS = 9

# Maximum number of most frequent tokens used to precompute a similarity lower bound for each query.
_TELLING_TOKENS = 1 << 18

# Rows per batch (``lot``) of tokens searched together in memory, and batches per task.
LOT_ROWS = 1 << 15
_LOTS_PER_TASK = 8

# Approximate limit on the candidates ranked per task, so that ranking fits in memory.
_HITS_PER_TASK = 1 << 21


def find_nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, count: int, own: str | None = None
) -> DataFrame:
    """Add ``neighbours`` to each query: the ``count`` most similar corpus posts that share a token with it.

    Ties are broken by lowest id. The corpus post whose id is in the query's column ``own`` is excluded.
    """
    left, right = group_across(queries, corpus)
    top_k = count + (own is not None)
    close_graph = build_hot_key_graph(left, right, FLOOD_LEVEL, top_k)
    posts = _lowest_posts_as_sets(right, top_k)

    def find_candidates(sets: DataFrame) -> DataFrame:
        return _find_nearest_links(sets, posts, top_k).selectExpr(
            "rep_a", "rep_b AS id", "sim"
        )

    if close_graph is None:
        return select_top_neighbours(
            left.members, find_candidates(left.sets), count, own
        )
    close_graph = close_graph.stored("sim")
    neighbour_counts = close_graph.links.groupBy("rep_a").agg(
        F.sum("copies_b").alias("posts")
    )
    resolved = hint_join_by_row_count(
        materialize(neighbour_counts.where(col("posts") >= top_k).select("rep_a"))
    )
    close_candidates = semi_join(close_graph.offered_posts(top_k), resolved)
    other_candidates = find_candidates(
        materialize(left.sets.join(resolved.toDF("rep"), "rep", "left_anti"))
    )
    # Rank each part in its existing partitions, so only the neighbour lists are shuffled again.
    neighbour_lists = build_neighbour_lists(close_candidates, top_k).unionByName(
        build_neighbour_lists(other_candidates, top_k)
    )
    return top_neighbours_excluding_self(
        left.members.join(neighbour_lists.hint("merge"), "rep", "left"), count, own
    )


def _lowest_posts_as_sets(groups: TokenSetGroups, count: int) -> DataFrame:
    """Return the ``count`` lowest-id posts of each group as separate sets, so links need no join back to posts."""
    lowest_ids = collect_lowest_ids(groups.members.where("copies > 1"), "rep", count)
    duplicated_sets = groups.sets.where("copies > 1").join(lowest_ids, "rep")
    posts = duplicated_sets.selectExpr(
        "tokens", "set_size", "explode(leaders) AS rep", "1L AS copies"
    )
    return groups.sets.where("copies = 1").unionByName(materialize(posts))


def _find_nearest_links(left: DataFrame, right: DataFrame, wanted: int) -> DataFrame:
    set_sizes = left.selectExpr("set_size", "0 AS side").union(
        right.selectExpr("set_size", "1")
    )
    size_counts = sorted(
        set_sizes.groupBy("set_size", "side").agg(F.count("*").alias("sets")).collect()
    )
    max_size = _max_keyed_set_size(size_counts)
    is_short = col("set_size") <= max_size
    num_tokens = sum(
        size * num_sets for size, _, num_sets in size_counts if size <= max_size
    )
    links = _find_short_set_links(
        left.where(is_short), right.where(is_short), wanted, num_tokens
    ).select(*block_max.LINK)
    if not size_counts or size_counts[-1].set_size <= max_size:
        return links
    top_links = materialize(block_max.select_top_k_links(links, wanted))
    lower_bounds = top_links.where(col("rank") == wanted).selectExpr(
        "rep_a AS rep", "sim AS floor"
    )
    can_improve = coalesce(F.size("tokens") / (max_size + 1) >= col("floor"), lit(True))
    query_sets = materialize(
        left.join(lower_bounds, "rep", "left").where(can_improve).drop("floor")
    )
    # Split the right sets into short and long scopes. Short left sets have already searched the short scope.
    scopes = when(is_short, array(lit(True))).otherwise(array(lit(False), lit(True)))
    query_sets = query_sets.withColumn("scopes", scopes)
    corpus_sets = right.withColumn("scope", ~is_short)
    return block_max.find_top_k_candidates(
        query_sets, corpus_sets, top_links.drop("rank"), wanted
    )


def _max_keyed_set_size(size_counts: Sequence[Row]) -> int:
    """Return the largest set size to key by token combinations, given sorted ``(set_size, side, sets)`` rows.

    The total length of a set's tails is quadratic in its size. Long sets are keyed as long as each side costs
    no more than it would if all its sets had a third of ``SHORT_SET_TOKENS`` tokens.
    """
    max_size, budget = SHORT_SET_TOKENS, Counter()
    for size, side, num_sets in size_counts:
        budget[side] += num_sets * ((SHORT_SET_TOKENS / 3) ** 2 - size**2)
        if size > SHORT_SET_TOKENS:
            if budget[side] < 0 or size > LONGEST_KEYED_TOKENS:
                return size - 1
            max_size = size
    return max_size


def _find_short_set_links(
    left: DataFrame, right: DataFrame, wanted: int, rows: int
) -> DataFrame:
    """Return a superset of each left set's top links. ``rows`` is the approximate token count of both sides combined."""
    corpus_keys, is_hot = (
        _build_single_token_keys(repartition_across_cores(right)),
        frequency_of("first") > HOT_KEY_SETS,
    )
    corpus_keys = corpus_keys.where(~is_hot).unionByName(
        materialize(_keep_shortest_sets(corpus_keys.where(is_hot), wanted))
    )
    num_batches = rows // LOT_ROWS + 1
    max_depth = UNFOLDED_TAIL_TOKENS
    num_partitions = max(
        min(num_batches, 2 * left.sparkSession.sparkContext.defaultParallelism),
        num_batches // _LOTS_PER_TASK,
    )
    query_keys = _build_single_token_keys(
        repartition_across_cores(_with_union_upper_bound(left, right, wanted, rows)),
        "sure_union",
    )
    query_keys, corpus_keys = (
        side.selectExpr(
            "xxhash64(first, stripe_a, stripe_b) AS tile",
            "* EXCEPT (first, stripe_a, stripe_b)",
        )
        .withColumn("lot", pmod("tile", lit(num_batches)))
        .repartition(num_partitions, "lot")
        .groupBy("lot")
        for side in salt_both_sides(query_keys, corpus_keys, ["first"], HOT_KEY_SETS)
    )

    def search_batch(query_batch: pa.Table, corpus_batch: pa.Table) -> pa.Table:
        return find_top_k_overlaps(
            query_batch.drop_columns("lot"),
            corpus_batch.drop_columns("lot"),
            wanted,
            max_depth,
        )

    rep_a_type, rep_b_type = (
        side.schema["rep"].dataType.simpleString() for side in (left, right)
    )
    posting_schema = f"rep array<{rep_b_type}>, set_size array<int>, copies array<bigint>, overlap array<int>"
    posting_lists = query_keys.cogroup(corpus_keys).applyInArrow(
        search_batch,
        f"rep {rep_a_type}, set_size int, copies bigint, held struct<{posting_schema}>",
    )
    num_ranking_partitions = max(num_partitions, rows * wanted // _HITS_PER_TASK)
    return _links(
        _explode_posting_lists(
            add_column_suffix(posting_lists, "_a", ["held"]).repartition(
                num_ranking_partitions, "rep_a"
            ),
            wanted,
        )
    )


def _with_union_upper_bound(
    left: DataFrame, right: DataFrame, count: int, rows: int
) -> DataFrame:
    """Add ``sure_union`` where known: an upper bound on the union size with ``count`` token-sharing right sets.

    Only frequent tokens are used, because their posting lists contain the shortest sets.
    """
    corpus_tokens = right.select("set_size", explode("tokens").alias("token"))
    frequent_tokens = corpus_tokens.where(
        frequency_of("token") >= max(4 * count, 1.5 * rows / _TELLING_TOKENS)
    )
    running_count = F.sum("count").over(Window.partitionBy("token").orderBy("set_size"))
    sizes = (
        frequent_tokens.groupBy("token", "set_size")
        .count()
        .withColumn("holders", running_count)
    )
    sizes = (
        sizes.where(col("holders") >= count)
        .groupBy("token")
        .agg(F.min("set_size").alias("size"))
    )
    query_tokens = left.select("rep", explode("tokens").alias("token")).join(
        hint_join_by_row_count(materialize(sizes)), "token"
    )
    with_min_size = left.join(
        query_tokens.groupBy("rep").agg(F.min("size").alias("size")).hint("merge"),
        "rep",
        "left",
    )
    return materialize(
        with_min_size.selectExpr(*left.columns, "set_size + size - 1 AS sure_union")
    )


def _explode_posting_lists(posting_lists: DataFrame, count: int) -> DataFrame:
    """Return one row per posting, with ``floor_a``: a similarity that ``count`` candidates are guaranteed to reach."""
    overlap, size = (
        f"get(held.{name}, {count - 1})" for name in ("overlap", "set_size")
    )
    kth_similarity = expr(f"coalesce({overlap} / (set_size_a + {size} - {overlap}), 0)")
    with_lower_bound = posting_lists.withColumn(
        "floor_a", F.max(kth_similarity).over(Window.partitionBy("rep_a"))
    )
    inline_expr = (
        "inline(arrays_zip(held.rep, held.set_size, held.copies, held.overlap))"
    )
    return with_lower_bound.selectExpr(
        "*", f"{inline_expr} AS (rep_b, set_size_b, copies_b, overlap)"
    ).drop("held")


def _build_single_token_keys(sets: DataFrame, *extra_columns: str) -> DataFrame:
    """Emit one key per token. Its ``tail`` holds the set's more frequent tokens, which can extend the key."""
    keys = sets.selectExpr("*", "posexplode(tokens) AS (at, first)")
    return keys.selectExpr(
        "first",
        "rep",
        "set_size",
        "copies",
        "slice(tokens, at + 2, set_size) AS tail",
        *extra_columns,
    )


def _keep_shortest_sets(keys: DataFrame, count: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("first", "tail").orderBy("set_size", "rep")
    )
    return keys.withColumn("rank", rank).where(col("rank") <= count).drop("rank")


def _links(hits: DataFrame) -> DataFrame:
    """Deduplicate and score candidate pairs. The hit under a pair's rarest shared token has the full overlap."""
    sim = expr("overlap / (set_size_a + set_size_b - overlap)")
    return (
        hits.where(sim >= col("floor_a"))
        .groupBy("rep_a", "rep_b")
        .agg(
            *(
                F.max(name).alias(name)
                for name in (
                    "overlap",
                    "set_size_a",
                    "set_size_b",
                    "copies_a",
                    "copies_b",
                )
            )
        )
        .withColumn("sim", sim)
    )
