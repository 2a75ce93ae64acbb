"""Inputs shared by several queries, as DataFrames and as SQL common table expressions (CTEs)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nearkin.jobs.indexing import load_tokens
from nearkin.jobs.preparation import file_by_month
from nearkin.operators.decoding import arrivals_to_queries, extract_valid_arrivals
from nearkin.operators.lsh import MinHasher
from nearkin.operators.preparation import get_searchable_titles
from nearkin.scratch import materialize, new_scratch_path
from nearkin.settings import DEFAULT_SETTING, PRIME, HashFamily, LshSetting
from nearkin.sources.search_index import SearchIndex
from nearkin.sources.tables import (
    read_hash_family,
    read_posts,
    read_stop_words,
    read_table,
    table_path,
)
from nearkin.sources.token_store import TokenStore


def stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    return read_stop_words(spark, table_path(data_dir, "stop_words"))


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive: the tokenized posts of an earlier month."""
    return read_posts(spark, table_path(data_dir, "post_tokens"))


def hashed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the posts that are stored only as token hashes, using the hashes as their tokens."""
    return read_table(spark, data_dir, "hashed_posts").selectExpr(
        "post_index AS id", "hashes AS tokens"
    )


def read_titles(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read the raw posts whose latest title has tokens, including ``extra_cols``."""
    return get_searchable_titles(
        read_table(spark, data_dir, "submissions"),
        stop_words(spark, data_dir),
        *extra_cols,
    )


def new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid messages recorded from the post topic, using ``msg_seq`` as their id."""
    return materialize(
        arrivals_to_queries(
            extract_valid_arrivals(read_table(spark, data_dir, "post_feed"))
        )
    )


def read_stored_hash_family(spark: SparkSession, data_dir: str, k: int) -> HashFamily:
    return read_hash_family(spark, table_path(data_dir, "hash_family"), k)


def read_stored_hasher(spark: SparkSession, data_dir: str) -> MinHasher:
    """Build a ``MinHasher`` from the default LSH setting and the stored hash functions."""
    return MinHasher(
        DEFAULT_SETTING, read_stored_hash_family(spark, data_dir, DEFAULT_SETTING.k)
    )


def write_monthly_partitions(spark: SparkSession, data_dir: str) -> str:
    """Write the raw posts partitioned by year and month, and return the output path."""
    output_path = new_scratch_path(spark, "raw-posts")
    file_by_month(spark, table_path(data_dir, "submissions"), output_path)
    return output_path


def archive_store(spark: SparkSession, data_dir: str) -> TokenStore:
    """Load the archive into a token store and reopen the store."""
    path = new_scratch_path(spark, "token-store")
    load_tokens(spark, table_path(data_dir, "post_tokens"), path)
    return TokenStore.open(spark, path)


def archive_index(
    spark: SparkSession, data_dir: str, hasher: MinHasher | None = None
) -> SearchIndex:
    """Build and save a search index of the archive, then reopen it as a later run would."""
    path = new_scratch_path(spark, "index")
    index = SearchIndex.build(archive(spark, data_dir), path, hasher or MinHasher.of())
    return SearchIndex.open(spark, path, index.hasher.setting)


def words_sql(text_expr: str) -> str:
    return rf"regexp_extract_all(coalesce({text_expr}, ''), '[^ \t\n\v\f\r]+')"


def tokens_sql(text_expr: str) -> str:
    """Build a SQL expression that tokenizes a text column. The enclosing query must join the ``stop`` CTE."""
    return f"list_filter({words_sql(f'lower({text_expr})')}, lambda word: NOT list_contains(stop.words, word))"


def scored_pairs_sql(
    left_table: str, right_table: str, cte_name: str = "scored"
) -> str:
    """Build a CTE with the Jaccard similarity of all row pairs from two ``(id, tokens)`` tables that share a token."""
    unnest_template = "(SELECT id, len(list_distinct(tokens)) AS n, unnest(list_distinct(tokens)) AS token FROM {})"
    return f"""
    {cte_name} AS (
        SELECT a.id AS id_a, b.id AS id_b, count(*) AS overlap, a.n + b.n - count(*) AS total,
               count(*) / (a.n + b.n - count(*)) AS sim
        FROM {unnest_template.format(left_table)} a JOIN {unnest_template.format(right_table)} b USING (token)
        GROUP BY a.id, b.id, a.n, b.n
    )"""


def signatures_sql(k: int) -> str:
    """Build the CTEs ``posts`` (the hashed posts) and ``signatures`` (one row per post and hash function)."""
    return f"""
    posts AS (SELECT post_index AS id, hashes AS tokens FROM hashed_posts WHERE len(list_distinct(hashes)) > 0),
    family AS (
        SELECT row_number() OVER (ORDER BY fn_no) - 1 AS i, coef_a % {PRIME} AS a, coef_b % {PRIME} AS b
        FROM hash_family QUALIFY i < {k}
    ),
    signatures AS (
        SELECT id, i, min((a * x + b) % {PRIME}) AS value
        FROM (SELECT id, (unnest(tokens) % {PRIME} + {PRIME}) % {PRIME} AS x FROM posts), family GROUP BY id, i
    )"""


def candidates_sql(settings: Sequence[LshSetting] = (DEFAULT_SETTING,)) -> str:
    """Extend :func:`signatures_sql` with ``scored`` and, per setting, ``bands`` and ``candidates`` (in both orders)."""
    return f"""{signatures_sql(max(setting.k for setting in settings))}, {scored_pairs_sql("posts", "posts")},
    settings AS (
        SELECT k, r, pow(r / k, 1 / r) AS threshold
        FROM (VALUES {", ".join(f"({setting.k}, {setting.r})" for setting in settings)}) t(k, r)
    ),
    bands AS (
        SELECT k, r, id, (i // r)::INT AS band, list(value ORDER BY i) AS band_values
        FROM signatures JOIN settings ON i < k GROUP BY ALL
    ),
    candidates AS (
        SELECT k, r, id_a, id_b, shared_bands, coalesce(sim, 0) AS sim
        FROM (
            SELECT k, r, a.id AS id_a, b.id AS id_b, count(*) AS shared_bands
            FROM bands a JOIN bands b USING (k, r, band, band_values) WHERE a.id != b.id GROUP BY ALL
        ) LEFT JOIN scored USING (id_a, id_b)
    )"""


STOP_SQL = "stop AS (SELECT coalesce(list(word), []) AS words FROM stop_words)"

# ``stored`` holds every archive row; ``posts`` holds those with tokens.
ARCHIVE_SQL = """
    stored AS (
        SELECT post_index AS id, list_filter(coalesce(filtered, []), lambda token: token IS NOT NULL) AS tokens
        FROM post_tokens
    ),
    posts AS (SELECT * FROM stored WHERE len(tokens) > 0)"""

# ``latest`` holds the most recently fetched record of each raw post; ``posts`` holds those with title tokens.
TITLES_SQL = f"""
    {STOP_SQL},
    latest AS (
        SELECT submissions.*, post_id AS id, {tokens_sql("title")} AS tokens FROM submissions, stop
        QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
    ),
    posts AS (SELECT * FROM latest WHERE len(tokens) > 0)"""

# ``decoded`` holds every post message; ``arrivals`` holds the valid ones with tokens.
ARRIVALS_SQL = """
    parsed AS (SELECT DISTINCT msg_seq, sent_at, if(json_valid(payload), payload, '{}') AS doc FROM post_feed),
    checked AS (
        SELECT *, coalesce(
            json_type(doc, '$.index') IN ('BIGINT', 'UBIGINT') AND try_cast(doc ->> '$.index' AS BIGINT) IS NOT NULL
            AND json_type(doc, '$.text') = 'ARRAY'
            AND len(list_filter(json_type(doc, '$.text[*]'), lambda kind: kind != 'VARCHAR')) = 0, false) AS valid
        FROM parsed
    ),
    decoded AS (
        SELECT msg_seq, sent_at, if(valid, try_cast(doc ->> '$.index' AS BIGINT), NULL) AS post_index,
               if(valid, doc ->> '$.text[*]', NULL) AS tokens
        FROM checked
    ),
    arrivals AS (SELECT *, msg_seq AS id FROM decoded WHERE len(tokens) > 0)"""
