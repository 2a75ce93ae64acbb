"""Preprocessing of raw posts and comments into tokenized search input."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    max_by,
    monotonically_increasing_id,
    size,
    struct,
)

from nearkin.functions.text import DELETED_MARKER, tokenize
from nearkin.operators.numbering import add_row_numbers
from nearkin.scratch import materialize

MONTH_COLUMNS = ("post_year", "post_month")


def get_latest_submissions(
    submissions: DataFrame, *columns: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return ``post_id`` and ``columns`` from each post's latest fetch, optionally grouped by the ``per`` columns."""
    latest = max_by(struct(*columns), "fetched_at").alias("latest")
    return (
        submissions.groupBy(*per, "post_id")
        .agg(latest)
        .select(*per, "post_id", "latest.*")
    )


def tokenize_titles(
    submissions: DataFrame, stop_words: Collection[str], *columns: str
) -> DataFrame:
    """Tokenize each post's latest title, returning ``(id, tokens, *columns)``. ``id`` is the site's post id."""
    posts = get_latest_submissions(submissions, "title", *columns)
    return posts.select(
        col("post_id").alias("id"),
        tokenize("title", stop_words).alias("tokens"),
        *columns,
    )


def get_searchable_titles(
    submissions: DataFrame, stop_words: Collection[str], *columns: str
) -> DataFrame:
    """Return the rows of :func:`tokenize_titles` that have tokens, materialized for reuse across searches."""
    return materialize(tokenize_titles(submissions, stop_words, *columns)).where(
        "size(tokens) > 0"
    )


def prepare_titles(
    submissions: DataFrame, stop_words: Collection[str], start_index: int = 0
) -> DataFrame:
    """Return ``(post_index, post_id, filtered)`` for every post, with indexes starting at ``start_index``.

    Indexes are assigned per partition, so they have gaps and are not stable until the result is written.
    """
    post_index = monotonically_increasing_id() + start_index
    posts = tokenize_titles(submissions, stop_words)
    return posts.select(
        post_index.alias("post_index"),
        col("id").alias("post_id"),
        col("tokens").alias("filtered"),
    )


def build_stable_index_map(submissions: DataFrame, start_index: int) -> DataFrame:
    """Return ``(post_id, post_index)`` with consecutive indexes in id order, regardless of input partitioning."""
    return add_row_numbers(
        submissions.select("post_id").distinct(), ["post_id"], "post_index", start_index
    )


def audit_months(submissions: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return monthly counts of raw rows, distinct posts, null titles, titles without tokens and searchable posts."""
    posts = submissions.groupBy(*MONTH_COLUMNS, "post_id").agg(
        count("*").alias("fetches"), max_by("title", "fetched_at").alias("title")
    )
    with_token_counts = posts.withColumn(
        "n_tokens", size(tokenize("title", stop_words))
    )
    return with_token_counts.groupBy(*MONTH_COLUMNS).agg(
        F.sum("fetches").alias("raw_rows"),
        count("*").alias("posts"),
        expr("count_if(title IS NULL) AS null_titles"),
        expr("count_if(title IS NOT NULL AND n_tokens = 0) AS no_tokens"),
        expr("count_if(n_tokens > 0) AS searchable"),
    )


def drop_deleted(df: DataFrame, text_column: str) -> DataFrame:
    """Drop rows whose ``text_column`` equals the site's placeholder for deleted text."""
    return df.where(~col(text_column).eqNullSafe(DELETED_MARKER))
