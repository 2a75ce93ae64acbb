"""Deduplicate posts into groups with identical token sets.

Duplicates cause bucket skew: ``n`` identical posts produce ``n(n-1)/2`` pairs in every band. Every search
therefore runs on one representative per group and expands to individual posts only for its output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    row_number,
    size,
    sort_array,
    split,
    when,
)

from nearkin.functions.text import has_tokens, to_token_set
from nearkin.scratch import materialize


@dataclass(frozen=True)
class TokenSetGroups:
    """Posts grouped by token set.

    ``sets`` has one row per group: ``rep`` (its lowest id), ``copies``, ``tokens`` and ``set_size``.
    ``members`` has one row per post: ``id``, ``rep``, ``copies``, ``set_size`` and the post's other columns.
    """

    sets: DataFrame
    members: DataFrame


def with_token_sets(posts: DataFrame) -> DataFrame:
    """Drop posts without tokens, deduplicate and sort ``tokens``, and add ``set_size``."""
    sets = posts.where(has_tokens("tokens")).withColumn(
        "tokens", to_token_set("tokens")
    )
    return sets.withColumn("set_size", size("tokens"))


def serialize_tokens(df: DataFrame) -> DataFrame:
    """Serialize string ``tokens`` into a space-delimited ``line`` column, which halves their shuffle size.

    Arrays that would not round-trip, such as those with a space in a token, stay in ``tokens``.
    """
    if df.schema["tokens"].dataType.simpleString() != "array<string>":
        return df
    serialized = df.selectExpr("*", "array_join(tokens, ' ') AS line")
    round_trips = split("line", " ") == col("tokens")
    return serialized.withColumns(
        {
            "line": when(round_trips, col("line")),
            "tokens": when(~round_trips, col("tokens")),
        }
    )


def deserialize_tokens(df: DataFrame, suffix: str = "") -> DataFrame:
    """Reverse :func:`serialize_tokens`; ``suffix`` is any suffix added to the column names since."""
    line_col = f"line{suffix}"
    tokens_col = f"tokens{suffix}"
    return (
        df.withColumn(tokens_col, coalesce(tokens_col, split(line_col, " "))).drop(
            line_col
        )
        if line_col in df.columns
        else df
    )


def group_equal_sets(posts: DataFrame) -> TokenSetGroups:
    """Group posts that have the same token set. ``posts`` is scanned twice."""
    return group_by_tokens(with_token_sets(posts))


def group_by_tokens(posts: DataFrame) -> TokenSetGroups:
    """Group posts by ``tokens`` and ``set_size`` without normalizing them.

    Partial aggregation runs before the shuffle, and posts are assigned to groups by a join whose skewed
    partitions adaptive query execution can split, so no single task processes all of a large group.
    """
    group_cols = ["tokens", "set_size"]
    sets = materialize(
        posts.groupBy(*group_cols).agg(
            F.min("id").alias("rep"), F.count("*").alias("copies")
        )
    )
    # Force a sort-merge join: duplicates compress so well that file size does not show whether a broadcast would fit.
    members = posts.join(
        sets.where("copies > 1").hint("merge"), group_cols, "left"
    ).drop("tokens")
    return TokenSetGroups(
        sets,
        members.withColumns(
            {"rep": coalesce("rep", "id"), "copies": expr("coalesce(copies, 1)")}
        ),
    )


def collect_lowest_ids(
    df: DataFrame, group_cols: str | list[str], count: int
) -> DataFrame:
    """Collect the ``count`` lowest ids of each group into the sorted array column ``leaders``.

    Spark applies the rank limit both before and after the shuffle, so a hot key shuffles only a few rows per task.
    """
    group_cols = [group_cols] if isinstance(group_cols, str) else group_cols
    ranked = df.select(
        *group_cols,
        "id",
        row_number().over(Window.partitionBy(*group_cols).orderBy("id")).alias("rank"),
    )
    return (
        ranked.where(col("rank") <= count)
        .groupBy(*group_cols)
        .agg(sort_array(collect_list("id")).alias("leaders"))
    )
