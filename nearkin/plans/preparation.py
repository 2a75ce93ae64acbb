"""Queries that prepare, store and export posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from nearkin.functions.hashing import token_hashes
from nearkin.functions.text import to_token_list
from nearkin.jobs import preparation
from nearkin.operators.preparation import audit_months, tokenize_titles
from nearkin.plans import inputs
from nearkin.plans.inputs import (
    ARCHIVE_SQL,
    STOP_SQL,
    TITLES_SQL,
    archive_store,
    write_monthly_partitions,
    tokens_sql,
)
from nearkin.scratch import new_scratch_path
from nearkin.settings import START_INDEX
from nearkin.sources.feed import read_feed
from nearkin.sources.tables import read_table, table_path


def prepare_month_titles(
    spark: SparkSession, data_dir: str, year: int = 2015, month: int = 1
) -> DataFrame:
    """Tokenize and index one month of raw posts to produce the search input table."""
    source_path = write_monthly_partitions(spark, data_dir)
    output_path = new_scratch_path(spark, "prepared")
    return preparation.prepare_month(
        spark, source_path, year, month, output_path, inputs.stop_words(spark, data_dir)
    ).posts


def prepare_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare all months as one table, with post indexes that increase from month to month."""
    source_path = write_monthly_partitions(spark, data_dir)
    output_path = new_scratch_path(spark, "prepared")
    prepared = preparation.prepare_months(
        spark, source_path, output_path, inputs.stop_words(spark, data_dir)
    )
    return prepared.select(
        "post_year", "post_month", "post_id", "post_index", "filtered"
    )


def month_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each monthly partition, count the posts that preparation keeps and, by reason, those it drops."""
    partitioned_posts = preparation.file_by_month(
        spark, table_path(data_dir, "submissions"), new_scratch_path(spark, "raw-posts")
    )
    return audit_months(partitioned_posts, inputs.stop_words(spark, data_dir))


MONTH_FOLDER_AUDIT_SQL = f"""
    WITH {STOP_SQL}, posts AS (
        SELECT post_year, post_month, title, len({tokens_sql("title")}) AS n, count(*) OVER post AS fetches
        FROM submissions, stop
        WINDOW post AS (PARTITION BY post_year, post_month, post_id)
        QUALIFY row_number() OVER (post ORDER BY fetched_at DESC) = 1
    )
    SELECT post_year, post_month, sum(fetches)::BIGINT AS raw_rows, count(*) AS posts,
           count(*) FILTER (title IS NULL) AS null_titles,
           count(*) FILTER (title IS NOT NULL AND n = 0) AS no_tokens, count(*) FILTER (n > 0) AS searchable
    FROM posts GROUP BY ALL
"""


def stable_post_index_map(
    spark: SparkSession, data_dir: str, start_index: int = START_INDEX
) -> DataFrame:
    """Assign deterministic, contiguous post indexes, write them as a mapping table and join them to the tokens."""
    source_path = table_path(data_dir, "submissions")
    output_path = new_scratch_path(spark, "index-map")
    index_map = preparation.map_post_indexes(
        spark, source_path, output_path, start_index
    )
    tokens = tokenize_titles(
        read_table(spark, data_dir, "submissions"), inputs.stop_words(spark, data_dir)
    )
    return index_map.join(tokens.toDF("post_id", "filtered"), "post_id")


STABLE_POST_INDEX_MAP_SQL = f"""
    WITH {TITLES_SQL}
    SELECT post_id, {START_INDEX} + row_number() OVER (ORDER BY post_id) - 1 AS post_index, tokens AS filtered
    FROM latest
"""


def load_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive into the token store and read its token lists back."""
    posts = archive_store(spark, data_dir).current()
    return posts.selectExpr(
        "id AS post_index", "tokens", "bigint(size(tokens)) AS n_tokens"
    )


LOAD_TOKEN_STORE_SQL = f"WITH {ARCHIVE_SQL} SELECT id AS post_index, tokens, len(tokens) AS n_tokens FROM stored"


def token_range_hashes(
    spark: SparkSession, data_dir: str, end_index: int | None = None
) -> DataFrame:
    """Hash the tokens of stored posts with an index in ``[0, end_index)``. The bound defaults to the post count."""
    store = archive_store(spark, data_dir)
    posts = store.fetch_range(
        0, store.current().count() if end_index is None else end_index
    )
    hashed_posts = posts.select(
        "id", size("tokens").cast("bigint"), token_hashes("tokens")
    )
    return hashed_posts.toDF("post_index", "n_tokens", "token_hashes")


def export_post_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive in the post feed's JSON Lines format and read it back."""
    feed_path = new_scratch_path(spark, "feed")
    preparation.export_feed(spark, table_path(data_dir, "post_tokens"), feed_path)
    return read_feed(spark, feed_path).toDF("post_index", "tokens")


EXPORT_POST_FEED_SQL = f"WITH {ARCHIVE_SQL} SELECT id AS post_index, tokens FROM stored"


def first_posts_export(
    spark: SparkSession, data_dir: str, limit: int = 1_000_000
) -> DataFrame:
    """Write the first ``limit`` posts to a replay file in index order, and return them with their line numbers."""
    exported = preparation.export_feed(
        spark,
        table_path(data_dir, "post_tokens"),
        new_scratch_path(spark, "feed"),
        limit,
    )
    return exported.select("id", "line_no", to_token_list("tokens")).toDF(
        "post_index", "line_no", "tokens"
    )


FIRST_POSTS_EXPORT_SQL = f"""
    WITH {ARCHIVE_SQL}
    SELECT id AS post_index, row_number() OVER (ORDER BY id) AS line_no, tokens FROM stored QUALIFY line_no <= 1000000
"""
