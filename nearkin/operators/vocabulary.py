"""Token dictionary encoding for the exact joins.

A token that occurs in only one post never contributes to an overlap; it only adds to that post's set size.
Posts are therefore reduced to their set size and their *shared* tokens. Besides shortening the arrays, this
groups templated posts that differ only in a unique name or number, just like exact duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode, expr, lit, sort_array

from nearkin.operators.groups import TokenSetGroups, group_by_tokens, with_token_sets
from nearkin.scratch import run_concurrently, materialize

# A token code stores ceil(2 * log2(frequency)) from this bit upward, and a unique id in the lower bits.
_FREQUENCY_SHIFT = 56


def token_code(frequency_col: str) -> Column:
    """Generate a unique non-negative code per row that sorts rarer tokens first. Materialize it before use."""
    return expr(
        f"shiftleft(ceil(2 * log2({frequency_col})), {_FREQUENCY_SHIFT}) + monotonically_increasing_id()"
    )


def frequency_of(code_col: str) -> Column:
    """Decode the token frequency from a code, rounded up by at most a factor of 1.42."""
    return expr(f"pow(2, shiftright({code_col}, {_FREQUENCY_SHIFT}) / 2)")


def encode_within(token_sets: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Replace ``tokens`` with sorted token codes, dropping tokens that occur in only one row of their scope."""
    counts = (
        token_sets.select(*scope_cols, explode("tokens").alias("token"))
        .groupBy(*scope_cols, "token")
        .count()
    )
    return _encode_tokens(
        token_sets,
        _build_token_codes(counts.where("count > 1"), scope_cols),
        scope_cols,
    )


def group_within(posts: DataFrame, scope_cols: Sequence[str] = ()) -> TokenSetGroups:
    """Group posts that have the same set size and the same shared tokens, for a self-join."""
    return group_by_tokens(
        materialize(encode_within(with_token_sets(posts), scope_cols))
    )


def group_across(
    left: DataFrame, right: DataFrame, scope_cols: Sequence[str] = ()
) -> list[TokenSetGroups]:
    """Group each side's posts by set size and by the tokens that also occur on the other side.

    Tokens are ordered by their frequency in ``right``.
    """
    sides = with_token_sets(left), with_token_sets(right)
    left_tokens, right_tokens = (
        token_sets.select(
            *scope_cols, explode("tokens").alias("token"), lit(side).alias("side")
        )
        for side, token_sets in enumerate(sides)
    )
    counts = (
        left_tokens.union(right_tokens)
        .groupBy(*scope_cols, "token")
        .agg(F.sum("side").alias("count"), F.min("side").alias("first_side"))
    )
    codes = _build_token_codes(counts.where("first_side = 0 AND count > 0"), scope_cols)

    def encode_and_group(token_sets: DataFrame) -> TokenSetGroups:
        return group_by_tokens(
            materialize(_encode_tokens(token_sets, codes, scope_cols))
        )

    return run_concurrently(
        left.sparkSession,
        *(partial(encode_and_group, token_sets) for token_sets in sides),
    )


def _build_token_codes(counts: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    return materialize(
        counts.select(*scope_cols, "token", token_code("count").alias("code"))
    )


def _encode_tokens(
    token_sets: DataFrame, codes: DataFrame, scope_cols: Sequence[str]
) -> DataFrame:
    passthrough_cols = [name for name in token_sets.columns if name != "tokens"]
    exploded = token_sets.select(
        *passthrough_cols, explode("tokens").alias("token")
    ).join(codes, [*scope_cols, "token"], "left")
    return exploded.groupBy(*passthrough_cols).agg(
        sort_array(collect_list("code")).alias("tokens")
    )
