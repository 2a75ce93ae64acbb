"""Exact nearest-neighbour search on an inverted index with upper-bound pruning (MaxScore: Turtle and Flood 1995).

Tokens are ordered from rare to frequent. Two sets joined on their rarest shared token can only overlap in the suffix
starting at that token, whose length is ``reach``. Each posting list is split into blocks of similar suffix length and
set size, and each block records the values that bound its best possible similarity (Ding and Suel 2011).

A query first scores a few top-ranked postings per token (the champion list). This gives ``floor``, a lower bound on
the similarity of its k-th neighbour, and the query is then joined only to blocks whose upper bound is at least that
high. A frequent token sorts late in every set and has a short suffix, so nearly all of its postings are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, row_number

from nearkin.operators.graph import join_sets_to_pairs, with_jaccard
from nearkin.operators.skew import (
    skew_safe_join,
    salted_inner_join,
    repartition_across_cores,
    add_column_suffix,
)
from nearkin.scratch import materialize

LINK = ["rep_a", "copies_a", "rep_b", "copies_b", "sim"]

# Number of blocks per doubling of suffix length or set size.
BLOCKS_PER_DOUBLING = 2

_TOKEN = ["scope", "token"]
_BLOCK = [*_TOKEN, "block"]


def find_top_k_candidates(
    left: DataFrame, right: DataFrame, known_links: DataFrame, count: int
) -> DataFrame:
    """Return a superset of each left set's top ``count`` links, drawn from ``known_links`` and links to right sets.

    A left set is compared only with right sets whose ``scope`` is in its ``scopes``.
    """
    query_postings = add_column_suffix(
        _build_postings(
            repartition_across_cores(left).withColumn("scope", explode("scopes"))
        ),
        "_a",
        _TOKEN,
    )
    index_postings = _build_postings(repartition_across_cores(right)).join(
        materialize(query_postings.select(*_TOKEN).distinct()), _TOKEN, "left_semi"
    )
    block_expr = f"floor({BLOCKS_PER_DOUBLING} * log2(reach_b)) * 1024 + floor({BLOCKS_PER_DOUBLING} * log2(set_size_b))"
    index_postings = materialize(
        add_column_suffix(index_postings, "_b", _TOKEN).withColumn(
            "block", expr(block_expr)
        )
    )

    champion_window = Window.partitionBy(*_TOKEN).orderBy(
        desc(expr("reach_b / sqrt(set_size_b)")), "rep_b"
    )
    champion_lists = index_postings.withColumn(
        "rank", row_number().over(champion_window)
    ).where(col("rank") <= count)
    champion_links = _scored(
        skew_safe_join(query_postings, champion_lists, _TOKEN), left, right
    )
    initial_top_k = materialize(
        select_top_k_links(champion_links.unionByName(known_links), count)
    )

    thresholds = initial_top_k.where(col("rank") == count).selectExpr(
        "rep_a", "sim AS floor"
    )
    block_bounds = index_postings.groupBy(*_BLOCK).agg(
        F.max("reach_b").alias("reach_b"), F.min("set_size_b").alias("set_size_b")
    )
    with_thresholds = query_postings.join(thresholds, "rep_a", "left").fillna(
        {"floor": 0.0}
    )
    candidate_blocks = materialize(
        skew_safe_join(with_thresholds, block_bounds, _TOKEN)
        .where(_may_reach_threshold())
        .drop("reach_b", "set_size_b")
    )
    candidate_pairs = salted_inner_join(candidate_blocks, index_postings, _BLOCK).where(
        _may_reach_threshold()
    )
    return (
        _scored(candidate_pairs, left, right)
        .unionByName(initial_top_k.select(*LINK))
        .distinct()
    )


def select_top_k_links(links: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` links of each left set by similarity, with their ``rank``."""
    rank = row_number().over(Window.partitionBy("rep_a").orderBy(desc("sim"), "rep_b"))
    return links.select(*LINK, rank.alias("rank")).where(col("rank") <= count)


def _build_postings(sets: DataFrame) -> DataFrame:
    tokens = sets.selectExpr(
        "scope",
        "rep",
        "set_size",
        "size(tokens) AS length",
        "posexplode(tokens) AS (at, token)",
    )
    return tokens.selectExpr(*_TOKEN, "rep", "set_size", "length - at AS reach")


def _may_reach_threshold() -> Column:
    """Check that the similarity upper bound is at least ``floor``. It is computed like a score, so ties are kept."""
    overlap = "least(reach_a, reach_b)"
    return expr(
        f"{overlap} / (set_size_a + greatest(set_size_b, {overlap}) - {overlap}) >= floor"
    )


def _scored(met: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    return with_jaccard(
        join_sets_to_pairs(met.select("rep_a", "rep_b").distinct(), left, right)
    ).select(*LINK)
