"""Row-wise similarity scores between two token array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_remove,
    array_union,
    coalesce,
    least,
    lit,
    size,
    try_divide,
)

from nearkin.functions.text import distinct_tokens, to_token_list


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def jaccard(a: Column | str, b: Column | str) -> Column:
    """Return the Jaccard similarity of the distinct non-null tokens, or 0 if both sets are empty."""
    a, b = distinct_tokens(a), distinct_tokens(b)
    return safe_divide(size(array_intersect(a, b)), size(array_union(a, b)))


def bag_overlap(a: Column | str, b: Column | str) -> Column:
    """Return the multiset intersection size divided by the sum of both lengths. Identical bags score 0.5."""

    def count_token(tokens: Column | str, token: Column) -> Column:
        return size(tokens) - size(array_remove(tokens, token))

    common_tokens = array_intersect(distinct_tokens(a), distinct_tokens(b))
    overlap = aggregate(
        common_tokens,
        lit(0),
        lambda acc, x: acc + least(count_token(a, x), count_token(b, x)),
    )
    return safe_divide(overlap, size(to_token_list(a)) + size(to_token_list(b)))
