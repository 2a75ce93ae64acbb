"""Find the best matches within a hot join key, such as many templated posts, without comparing all pairs.

The ``centre`` of a hot key is the tokens present in a majority of its sets, and each set is encoded as its symmetric
difference from the centre. Sets with the same size and number of differences form a *pool*. They are equally similar
to any set that shares no difference with them, so only a pool's lowest ids are needed as candidates. Sets that do share
a difference are joined on a child key for it, which holds at most half of the parent key's sets. A child key that is
still hot is split recursively.

A pair therefore gets its exact similarity on the path of its shared differences, and at most that on any other
path. Best matches are unchanged, and no key is truncated.

An *entry* is a set under a key: ``(key, rep, set_size, settled, tail)``. ``tail`` holds the differences that may still
be shared, as sorted 64-bit codes, and ``settled`` counts those not shared on this path.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    desc,
    explode_outer,
    expr,
    row_number,
    size,
    xxhash64,
)

from nearkin.operators import packing
from nearkin.operators.skew import (
    hint_join_by_row_count,
    hash_prefix,
    find_large_hash_prefixes,
    find_large_keys,
    salted_inner_join,
    semi_join,
    add_column_suffix,
)
from nearkin.scratch import materialize

# Pooling is worth its overhead once any key has FLOOD_SETS sets. It then applies to all keys above CROWD_SETS.
FLOOD_SETS = 96
CROWD_SETS = 16


def find_hot_keys(keys: DataFrame, hashes: int = 0) -> DataFrame | None:
    """Return ``(key, crowd, sets)`` for the hot keys in ``(key, rep)`` rows, or ``None`` if a regular join suffices.

    A large group of near-duplicates produces many keys with the same sets. These keys share a ``crowd`` fingerprint
    and are searched once. Only likely hot keys are counted exactly; a smaller one that is missed goes through the
    regular join, with the same result. If the keys are 64-bit hashes, pass their count as ``hashes`` so that large
    inputs are scanned in packed form.
    """
    if hashes > packing.SHARD_MARKS:
        candidate_keys = find_large_hash_prefixes(keys, hashes, CROWD_SETS, FLOOD_SETS)
    else:
        candidate_keys = find_large_keys(keys, ["key"], CROWD_SETS, FLOOD_SETS)
    if candidate_keys is None:
        return None
    members = semi_join(
        keys.select("*", hash_prefix()), hint_join_by_row_count(candidate_keys)
    )
    key_stats = members.groupBy("key").agg(
        F.count("*").alias("sets"), bit_xor(xxhash64("rep")).alias("crowd")
    )
    return materialize(key_stats.where(col("sets") > CROWD_SETS))


def jaccard_from_differences(diff_size: str) -> Column:
    """Compute Jaccard similarity from ``set_size_a``, ``set_size_b`` and the size of the symmetric difference."""
    return expr(
        f"(set_size_a + set_size_b - ({diff_size})) / (set_size_a + set_size_b + {diff_size})"
    )


@dataclass(frozen=True)
class HotKeyTree:
    """The paths of sets through a tree of recursively split hot keys.

    ``entries`` lists each set under every key it reaches, and ``forks`` holds ``(key, node, centre, ...)`` for the
    keys that are split. ``pooled`` holds the entries at each split ``node``, with their ``distance`` from its centre.
    """

    entries: DataFrame
    forks: DataFrame
    pooled: DataFrame

    @classmethod
    def of(cls, roots: DataFrame) -> HotKeyTree | None:
        """Build a tree from entries whose ``tail`` is their tokens. Return ``None`` if no key is worth splitting."""
        return cls.walk(
            materialize(roots), lambda entries: materialize(_find_splits(entries))
        )

    @classmethod
    def walk(
        cls, roots: DataFrame, get_splits: Callable[[DataFrame], DataFrame]
    ) -> HotKeyTree | None:
        """Route entries down a tree level by level, or return ``None`` if none of their keys is split.

        ``get_splits`` returns the materialized splits for the keys of the given entries.
        """
        entries, splits, pooled = [roots], [], []
        while not (level_splits := get_splits(entries[-1])).isEmpty():
            splits.append(level_splits)
            pooled.append(materialize(_with_centre_distance(entries[-1], level_splits)))
            entries.append(_explode_differences(pooled[-1]))
        return (
            cls(
                *(
                    reduce(DataFrame.unionByName, levels)
                    for levels in (entries, splits, pooled)
                )
            )
            if splits
            else None
        )

    def follow(self, roots: DataFrame) -> HotKeyTree | None:
        """Route other sets through this tree's existing splits."""
        return self.walk(
            roots,
            lambda entries: materialize(
                semi_join(self.forks, entries.select("key").hint("merge"))
            ),
        )

    def branches(self) -> DataFrame:
        """Return the entries below the root level."""
        return _explode_differences(self.pooled)

    def listed(self) -> DataFrame:
        """Return the leaf entries, whose keys are not split."""
        return self.entries.join(self.forks.select("key"), "key", "left_anti")

    def offers(self, queries: HotKeyTree, count: int, threshold: float) -> DataFrame:
        """Return candidate pairs ``(rep_a, rep_b, sim, way)`` with ``sim >= threshold``.

        The result includes the top ``count`` matches of each query set. ``sim`` is exact for those and a lower
        bound for the rest. Candidates with the same ``way`` are equivalent matches for their query.
        """
        pool_window = Window.partitionBy("node", "set_size", "distance").orderBy("rep")
        top_per_pool = self.pooled.withColumn(
            "rank", row_number().over(pool_window)
        ).where(col("rank") <= count + 1)
        index_entries = materialize(
            self.listed().unionByName(_rekey_by_node(top_per_pool))
        )
        query_entries = queries.entries.unionByName(_rekey_by_node(queries.pooled))
        pairs = salted_inner_join(
            add_column_suffix(query_entries, "_a", ["key"]),
            add_column_suffix(index_entries, "_b", ["key"]),
            ["key"],
        )
        if queries is self:
            pairs = pairs.where("rep_a != rep_b")
        with_overlap = pairs.withColumn(
            "shared", expr("explode(array(array_intersect(tail_a, tail_b)))")
        )
        sim = jaccard_from_differences(
            "settled_a + settled_b + size(tail_a) + size(tail_b) - 2 * size(shared)"
        )
        similar_pairs = with_overlap.withColumn("sim", sim).where(
            col("sim") >= threshold
        )
        match_class = xxhash64("key", "set_size_b", "sim", "shared").alias("way")
        return similar_pairs.select("rep_a", "rep_b", "sim", match_class)


def prune_candidates(candidates: DataFrame, count: int) -> DataFrame:
    """Return ``(rep_a, rep_b)`` for each query's top ``count`` candidates, plus its lowest ``rep_b`` per ``way``.

    The latter preserve connected components: two similar sets link to lower-id sets that are just as similar to
    each other.
    """
    candidates = materialize(candidates)
    lowest_per_class = (
        candidates.groupBy("rep_a", "way")
        .agg(F.min("rep_b").alias("rep_b"))
        .drop("way")
    )
    rank = row_number().over(Window.partitionBy("rep_a").orderBy(desc("sim"), "rep_b"))
    ranked = (
        candidates.groupBy("rep_a", "rep_b")
        .agg(F.max("sim").alias("sim"))
        .withColumn("rank", rank)
    )
    return (
        ranked.where(col("rank") <= count)
        .select("rep_a", "rep_b")
        .union(lowest_per_class)
    )


def _find_splits(entries: DataFrame) -> DataFrame:
    """Return ``(key, node, centre, sets)`` for the hot keys where splitting is cheaper than comparing all pairs.

    Splitting is cheaper if the child keys produce far fewer pairs, or if a set has fewer subsets of its differences
    than candidate matches. A centre has at most twice as many tokens as an average entry.
    """
    hot_keys = (
        entries.groupBy("key")
        .agg(F.count("*").alias("sets"))
        .where(col("sets") > CROWD_SETS)
    )
    hot_entries = entries.join(hint_join_by_row_count(materialize(hot_keys)), "key")
    tokens = hot_entries.select("key", "sets", explode_outer("tail").alias("token"))
    token_counts = tokens.groupBy("key", "sets", "token").agg(
        F.count("token").alias("holders")
    )
    minority_count = "double(least(holders, sets - holders))"
    key_stats = token_counts.groupBy("key", "sets").agg(
        expr("sort_array(collect_list(if(2 * holders > sets, token, NULL))) AS centre"),
        expr(f"sum({minority_count}) / sets AS differences"),
        expr(f"sum(pow({minority_count} / sets, 2)) AS pair_share"),
    )
    keys_to_split = key_stats.where("pair_share < 0.5 OR differences < log2(sets)")
    return keys_to_split.select(
        "key", xxhash64("key", size("centre"), "centre").alias("node"), "centre", "sets"
    )


def _with_centre_distance(entries: DataFrame, splits: DataFrame) -> DataFrame:
    split_entries = semi_join(entries, splits.select("key"))
    with_centre = split_entries.join(
        splits.select("key", "node", "centre").hint("merge"), "key"
    ).dropDuplicates(["node", "rep"])
    symmetric_diff = "sort_array(concat(array_except(tail, centre), array_except(centre, tail))) AS tail"
    centred = with_centre.selectExpr(
        "node", "rep", "set_size", "settled", symmetric_diff
    )
    return centred.withColumn("distance", col("settled") + size("tail"))


def _explode_differences(pooled: DataFrame) -> DataFrame:
    """Emit one child entry per difference, treating it as the first difference shared with a match."""
    return pooled.selectExpr("*", "posexplode(tail) AS (at, token)").selectExpr(
        "xxhash64(node, token) AS key",
        "rep",
        "set_size",
        "settled + at AS settled",
        "slice(tail, at + 2, size(tail)) AS tail",
    )


def _rekey_by_node(pooled: DataFrame) -> DataFrame:
    return pooled.selectExpr("node AS key", "rep", "set_size", "settled", "tail")
