"""Point-in-time matching against a store whose posts are upserted during a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr

from nearkin.operators.probe import MatchCandidates
from nearkin.operators.skew import skew_safe_join, salted_inner_join, with_next_value
from nearkin.scratch import materialize


def match_in_arrival_order(
    arrivals: DataFrame, candidates: MatchCandidates, snapshot: DataFrame
) -> DataFrame:
    """Match each arrival as if the batch were processed one message at a time.

    ``arrivals`` has ``id`` (the arrival order), ``post_index`` and ``rep``, the key of its token set;
    ``snapshot`` has ``post_index`` and ``rep`` as of the start of the batch. The result is
    ``(id, post_index, match_id, sim)``: the lowest post that has the most similar candidate set at that point in time.

    A version can be matched only after it arrives and before the next version of its post does, which also
    prevents a post from matching itself.
    """
    min_id, max_id = arrivals.selectExpr(
        "coalesce(min(id), 0)", "coalesce(max(id), 0)"
    ).first()
    depth = (max_id - min_id).bit_length()
    batch_versions = arrivals.select(
        "post_index", "rep", (col("id") - min_id).alias("tick")
    )
    versions = materialize(
        batch_versions.union(snapshot.selectExpr("post_index", "rep", "-1L"))
    )
    validity_intervals = with_next_value(versions, "post_index", "tick").selectExpr(
        "rep",
        "post_index AS match_id",
        "tick + 1 AS start",
        f"coalesce(next, {1 << depth}L) AS end",
    )
    cells = materialize(
        _min_post_per_interval(candidates.as_offered(validity_intervals), depth)
    )

    # A tick falls in exactly one segment tree cell per level, and most sets have cells on only a few levels.
    levels = cells.groupBy("rep_b").agg(collect_set("level").alias("levels"))
    new_versions = versions.where("tick >= 0")
    candidate_pairs = salted_inner_join(
        new_versions.selectExpr("rep AS rep_a", "tick"),
        candidates.links.drop("leaders_b"),
        ["rep_a"],
    )
    best_matches = (
        skew_safe_join(candidate_pairs, levels, "rep_b")
        .withColumn("level", explode("levels"))
        .withColumn("cell", expr("shiftright(tick, level)"))
        .join(cells, ["rep_b", "level", "cell"])
        .groupBy("tick")
        .agg(
            expr("min_by(match_id, struct(-sim, match_id)) AS match_id"),
            F.max("sim").alias("sim"),
        )
    )
    return new_versions.join(best_matches, "tick", "left").select(
        (col("tick") + min_id).alias("id"), "post_index", "match_id", "sim"
    )


def _min_post_per_interval(intervals: DataFrame, depth: int) -> DataFrame:
    """Return, per set and aligned cell of ``2^level`` ticks, the lowest post that has the set throughout the cell.

    A range join of arrivals to the validity intervals would pair every arrival of a hot set with every post that has
    that set. Instead, each interval is decomposed into at most two cells per level, as in a segment tree.
    """
    min_level_expr = f"if(start = 0 AND end = {1 << depth}L, {depth}, 0)"
    cell_ranges = intervals.selectExpr(
        "*", f"explode(sequence({min_level_expr}, {depth})) AS level"
    ).selectExpr(
        "rep_b",
        "match_id",
        "level",
        "shiftright(start - 1, level) + 1 AS low",
        "shiftright(end, level) AS high",
    )
    # Cells low to high - 1 lie inside the interval. Only the cell at either end can have its sibling outside it.
    boundary_cells_expr = "explode(array(if(low % 2 = 1, low, NULL), if(high % 2 = 1, high - 1, NULL))) AS cell"
    cells = (
        cell_ranges.where("low < high")
        .selectExpr("*", boundary_cells_expr)
        .where("cell IS NOT NULL")
    )
    return cells.groupBy("rep_b", "level", "cell").agg(
        F.min("match_id").alias("match_id")
    )
