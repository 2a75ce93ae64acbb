"""Tokenization of raw text into token lists, sets and bags (multisets)."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_max,
    array_position,
    coalesce,
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    transform,
    when,
)

# Placeholder that the source site substitutes for a deleted post body or comment.
DELETED_MARKER = "[deleted]"

# Matches a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
_WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"


def split_words(text: Column | str) -> Column:
    """Split on ASCII whitespace, preserving case, punctuation and duplicates. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0)


def remove_stop_words(tokens: Column | str, stop_words: Collection[str]) -> Column:
    """Remove stop words, preserving the order and duplicates of the remaining tokens."""
    return F.filter(tokens, lambda token: ~token.isin(list(stop_words)))


def tokenize(text: Column | str, stop_words: Collection[str] = ()) -> Column:
    """Lowercase the text, split on ASCII whitespace and remove stop words."""
    return remove_stop_words(split_words(lower(text)), stop_words)


def to_token_list(tokens: Column | str) -> Column:
    """Remove null tokens, preserving order and duplicates. A null array becomes an empty array."""
    return array_compact(coalesce(tokens, array()))


def distinct_tokens(tokens: Column | str) -> Column:
    """Return the distinct non-null tokens in order of first occurrence."""
    return array_except(coalesce(tokens, array()), array(lit(None)))


def to_token_set(tokens: Column | str) -> Column:
    """Return the distinct non-null tokens, sorted so that equal sets compare equal as arrays."""
    return sort_array(distinct_tokens(tokens))


def has_tokens(tokens: Column | str) -> Column:
    """Return whether the array contains at least one non-null token."""
    return array_max(tokens).isNotNull()


def number_token_occurrences(tokens: Column | str) -> Column:
    """Encode a bag as a set by numbering each token's occurrences: ``x x y`` becomes ``1:x 2:x 1:y``.

    The encoding preserves intersection size, so set operators can be applied to bags.
    """

    def add_occurrence_prefixes(bag: Column) -> Column:
        def get_occurrence(token: Column, i: Column) -> Column:
            return when(
                get(bag, i - 1) == token, i + 2 - array_position(bag, token)
            ).otherwise(1)

        return transform(
            bag, lambda token, i: concat_ws(":", get_occurrence(token, i), token)
        )

    # Bind the sorted array to a lambda argument so it is sorted once per row rather than once per token.
    return transform(array(sort_array(to_token_list(tokens))), add_occurrence_prefixes)[
        0
    ]
