"""Group-level similarity join results, and the operations that derive per-post results from them."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    get,
    greatest,
    least,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from nearkin.operators.groups import TokenSetGroups, collect_lowest_ids
from nearkin.operators.skew import (
    skew_safe_join,
    salted_inner_join,
    get_parallelism,
    add_column_suffix,
)
from nearkin.scratch import materialize

# Target number of group members per chunk, the unit of work when expanding links to post pairs.
POSTS_PER_CHUNK = 256

_ENDPOINT_COLUMNS = ("rep_a", "copies_a", "rep_b", "copies_b")


@dataclass(frozen=True)
class SimilarityGraph:
    """Links (edges) from ``left`` groups to ``right`` groups; each link applies to all members of both.

    ``links`` has ``rep_a``, ``copies_a``, ``rep_b``, ``copies_b`` and score columns. In a self-join
    (``left is right``) each link appears once, with ``rep_a <= rep_b``, and a group whose members are
    similar to each other has a self-loop.
    """

    left: TokenSetGroups
    right: TokenSetGroups
    links: DataFrame

    @property
    def is_self_join(self) -> bool:
        return self.left is self.right

    def where(self, condition: Column | str) -> SimilarityGraph:
        return replace(self, links=self.links.where(condition))

    def stored(self, *score_cols: str) -> SimilarityGraph:
        """Return the graph with its links and the given score columns materialized for reuse."""
        return replace(
            self, links=materialize(self.links.select(*_ENDPOINT_COLUMNS, *score_cols))
        )

    def directed(self, *score_cols: str) -> DataFrame:
        """Return the outgoing links of every left group as ``(rep_a, copies_a, rep_b, copies_b, *score_cols)``."""
        if not self.is_self_join:
            return self.links.select(*_ENDPOINT_COLUMNS, *score_cols)
        forward = ", ".join(_ENDPOINT_COLUMNS)
        reverse = (
            "rep_b AS rep_a, copies_b AS copies_a, rep_a AS rep_b, copies_a AS copies_b"
        )
        endpoints = f"if(rep_a = rep_b, array(struct({forward})), array(struct({forward}), struct({reverse})))"
        return self.links.selectExpr(f"inline({endpoints})", *score_cols)

    def pairs(self, *score_cols: str) -> DataFrame:
        """Return ``(id_a, id_b, *score_cols)`` for all linked posts, with ``id_a < id_b`` in a self-join.

        Only needed when the output must list every pair. Large groups are split into chunks, and chunk
        pairs are repartitioned across tasks before being exploded.
        """
        df = self.links.select(*_ENDPOINT_COLUMNS, *score_cols)
        left_chunks = _chunk_members(self.left)
        for side, chunks in (
            ("a", left_chunks),
            ("b", left_chunks if self.is_self_join else _chunk_members(self.right)),
        ):
            chunk_ids = expr(
                f"explode(sequence(0L, (copies_{side} - 1) div {POSTS_PER_CHUNK}))"
            )
            df = df.withColumn(f"slice_{side}", chunk_ids)
            df = skew_safe_join(
                df,
                add_column_suffix(chunks, f"_{side}"),
                [f"rep_{side}", f"slice_{side}"],
                "left",
            )
        df = df.repartition(
            get_parallelism(df.sparkSession), "rep_a", "slice_a", "rep_b", "slice_b"
        )
        for side in "ab":
            df = df.selectExpr(
                "*",
                f"explode(if(copies_{side} = 1, array(rep_{side}), ids_{side})) AS id_{side}",
            )
        if not self.is_self_join:
            return df.select("id_a", "id_b", *score_cols)
        unique_pairs = df.where("rep_a != rep_b OR id_a < id_b")
        return unique_pairs.select(
            least("id_a", "id_b").alias("id_a"),
            greatest("id_a", "id_b").alias("id_b"),
            *score_cols,
        )

    def top_neighbours(self, count: int, self_id_col: str | None = "id") -> DataFrame:
        """Return the left members with a ``neighbours`` column; see :func:`select_top_neighbours`."""
        return select_top_neighbours(
            self.left.members,
            self.offered_posts(count + (self_id_col is not None)),
            count,
            self_id_col,
        )

    def offered_posts(self, count: int) -> DataFrame:
        """Return ``(rep_a, id, sim)`` candidates that include the top ``count`` posts for each left group."""
        top_links = _top_k_per_group(self.directed("sim"), "rep_b", count)
        lowest_ids = collect_lowest_ids(
            self.right.members.where("copies > 1"), "rep", count
        )
        candidates = skew_safe_join(
            top_links, add_column_suffix(lowest_ids, "_b"), "rep_b", "left"
        )
        return candidates.selectExpr(
            "rep_a", "explode(coalesce(leaders_b, array(rep_b))) AS id", "sim"
        )

    def neighbour_counts(self) -> DataFrame:
        """Return ``(rep, copies, n_neighbours)`` per linked group, counting the other posts linked to each member."""
        counts = (
            self.directed()
            .groupBy("rep_a", "copies_a")
            .agg(F.sum(self.posts_reached()))
        )
        return counts.toDF("rep", "copies", "n_neighbours")

    def posts_reached(self) -> Column:
        """Return the number of neighbours that a directed link contributes to each member of its left group."""
        return (
            expr("copies_b - int(rep_a = rep_b)")
            if self.is_self_join
            else col("copies_b")
        )


def expand_links_to_posts(
    links: DataFrame, left: DataFrame, right: DataFrame, *score_cols: str
) -> DataFrame:
    """Expand materialized links to ``(id_a, id_b, *score_cols)`` via ``(id, rep)`` members, for groups of unknown size."""
    left = add_column_suffix(left.select("id", "rep"), "_a")
    right = add_column_suffix(right.select("id", "rep"), "_b")
    left_expanded = salted_inner_join(
        left, links.select("rep_a", "rep_b", *score_cols), ["rep_a"]
    ).drop("rep_a")
    return salted_inner_join(materialize(left_expanded), right, ["rep_b"]).select(
        "id_a", "id_b", *score_cols
    )


def post_pair_count() -> Column:
    """Return the number of post pairs that a self-join link represents."""
    return when(expr("rep_a = rep_b"), pair_count("copies_a")).otherwise(
        expr("copies_a * copies_b")
    )


def pair_count(count_col: str) -> Column:
    """Compute ``n(n-1)/2``, dividing first so that it only overflows if the result exceeds 64 bits."""
    return expr(f"({count_col} div 2) * ({count_col} - 1 + {count_col} % 2)")


def join_sets_to_pairs(
    pairs: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Join the columns of both sets to ``(rep_a, rep_b)`` rows, with the suffixes ``_a`` and ``_b``."""
    return pairs.join(add_column_suffix(left, "_a"), "rep_a").join(
        add_column_suffix(right, "_b"), "rep_b"
    )


def self_pairs(sets: DataFrame) -> DataFrame:
    """Return a ``(rep_a, rep_b)`` self-loop for each group with more than one post."""
    return sets.where("copies > 1").selectExpr("rep AS rep_a", "rep AS rep_b")


def with_jaccard(links: DataFrame) -> DataFrame:
    """Add ``overlap`` and ``sim`` to links that have the ``tokens`` and ``set_size`` of both sides."""
    # The explode blocks predicate pushdown, so a later filter on the score does not recompute the intersection.
    with_overlap = links.withColumn(
        "overlap", expr("explode(array(size(array_intersect(tokens_a, tokens_b))))")
    )
    return with_overlap.withColumn(
        "sim", expr("overlap / (set_size_a + set_size_b - overlap)")
    )


def select_top_neighbours(
    members: DataFrame, candidates: DataFrame, count: int, self_id_col: str | None
) -> DataFrame:
    """Add ``neighbours`` to members: up to ``count`` ``(id, sim)`` structs, most similar first, ties by lowest id.

    ``candidates`` has ``(rep_a, id, sim)`` rows with distinct ids per group. The post identified by a member's
    ``self_id_col`` is excluded, so one extra candidate is kept per group.
    """
    neighbour_lists = build_neighbour_lists(
        candidates, count + (self_id_col is not None)
    )
    return top_neighbours_excluding_self(
        skew_safe_join(members, neighbour_lists, "rep", "left"), count, self_id_col
    )


def build_neighbour_lists(candidates: DataFrame, count: int) -> DataFrame:
    """Return ``(rep, neighbours)`` with the top ``count`` candidate posts for each group."""
    return (
        _top_k_per_group(candidates, "id", count)
        .groupBy(col("rep_a").alias("rep"))
        .agg(
            expr(
                "sort_array(collect_list(struct(rank, struct(id, sim) AS post))).post"
            ).alias("neighbours")
        )
    )


def top_neighbours_excluding_self(
    ranked: DataFrame, count: int, self_id_col: str | None
) -> DataFrame:
    """Truncate ``neighbours`` to the first ``count`` entries, excluding the post identified by ``self_id_col``."""
    other_neighbours = (
        F.filter("neighbours", lambda post: ~post["id"].eqNullSafe(col(self_id_col)))
        if self_id_col
        else col("neighbours")
    )
    return ranked.withColumn("neighbours", F.slice(other_neighbours, 1, count))


def extract_best_match(ranked: DataFrame) -> DataFrame:
    """Replace ``neighbours`` with the ``match_id`` and ``sim`` of its first entry, or nulls if there is none."""
    best_match = get("neighbours", 0)
    return ranked.withColumns(
        {"match_id": best_match["id"], "sim": best_match["sim"]}
    ).drop("neighbours")


def explode_neighbours(ranked: DataFrame) -> DataFrame:
    """Explode ``neighbours`` into one row each, with ``place`` (the 1-based rank), ``match_id`` and ``sim``."""
    exploded = ranked.select("*", posexplode("neighbours").alias("at", "post"))
    columns = {
        "place": col("at") + 1,
        "match_id": col("post.id"),
        "sim": col("post.sim"),
    }
    return exploded.withColumns(columns).drop("neighbours", "at", "post")


def with_best_earlier_match(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``match_id`` and ``sim`` for the most similar linked post with a lower id, breaking ties by lowest id.

    ``links`` gives each group ``rep_a`` a candidate post ``rep_b`` with its ``sim``. Only the lowest id per
    similarity value can be selected, and the set size limits the possible values, so each group's list stays short.
    """
    candidates = (
        links.groupBy(col("rep_a").alias("rep"), "sim")
        .agg(F.min("rep_b").alias("id"))
        .groupBy("rep")
        .agg(sort_array(collect_list(struct("sim", "id")), asc=False).alias("steps"))
    )
    earlier_matches = F.filter("steps", lambda candidate: candidate["id"] < col("id"))
    return extract_best_match(
        skew_safe_join(members, candidates, "rep", "left")
        .withColumn("neighbours", earlier_matches)
        .drop("steps")
    )


def _top_k_per_group(links: DataFrame, tie_break_col: str, count: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("rep_a").orderBy(desc("sim"), tie_break_col)
    )
    return links.withColumn("rank", rank).where(col("rank") <= count)


def _chunk_members(groups: TokenSetGroups) -> DataFrame:
    chunk_id = expr(
        f"pmod(xxhash64(id), (copies - 1) div {POSTS_PER_CHUNK} + 1)"
    ).alias("slice")
    return (
        groups.members.where("copies > 1")
        .groupBy("rep", chunk_id)
        .agg(collect_list("id").alias("ids"))
    )
