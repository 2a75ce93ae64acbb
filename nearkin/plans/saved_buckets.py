"""Queries that run on a saved band index without access to the original posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearkin.jobs.indexing import publish_bands
from nearkin.operators import buckets
from nearkin.scratch import new_scratch_path
from nearkin.sources.band_table import read_band_lists, read_band_table
from nearkin.sources.tables import table_path

_ENTRIES_SQL = """
    entries AS (
        SELECT DISTINCT * FROM (SELECT band_key.band, band_key.band_hash, unnest(members) AS id FROM band_groups)
        WHERE band IS NOT NULL AND band_hash IS NOT NULL AND id IS NOT NULL
    )"""


def _read_bucket_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_band_lists(spark, table_path(data_dir, "band_groups"))


def publish_band_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the saved per-bucket ID lists as a lookup table and read it back."""
    output_path = new_scratch_path(spark, "band-table")
    publish_bands(spark, table_path(data_dir, "band_groups"), output_path)
    return read_band_table(spark, output_path)


PUBLISH_BAND_INDEX_SQL = f"""
    WITH {_ENTRIES_SQL}
    SELECT band, band_hash, id AS post_index, count(*) OVER (PARTITION BY band, band_hash) AS bucket_size FROM entries
"""


def bucket_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a power-of-two histogram of bucket sizes per band, to estimate the cost of generating pairs."""
    return buckets.size_profile(_read_bucket_entries(spark, data_dir))


BUCKET_SIZE_PROFILE_SQL = f"""
    WITH {_ENTRIES_SQL}, sizes AS (SELECT band, count(*) AS n FROM entries GROUP BY band, band_hash)
    SELECT band, 1::BIGINT << (len(bin(n)) - 1) AS size_class, count(*) AS n_buckets, sum(n)::BIGINT AS n_entries,
           max(n) AS largest, sum(n * (n - 1) // 2)::BIGINT AS pair_load
    FROM sizes GROUP BY ALL
"""


def saved_bucket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index's distinct candidate pairs and the number of buckets each pair shares."""
    return buckets.bucket_pairs(_read_bucket_entries(spark, data_dir)).toDF(
        "index_a", "index_b", "shared_buckets"
    )


SAVED_BUCKET_PAIRS_SQL = f"""
    WITH {_ENTRIES_SQL}
    SELECT a.id AS index_a, b.id AS index_b, count(*) AS shared_buckets
    FROM entries a JOIN entries b USING (band, band_hash) WHERE a.id < b.id GROUP BY ALL
"""


def saved_bucket_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping buckets into connected components of posts."""
    return buckets.bucket_groups(_read_bucket_entries(spark, data_dir)).toDF(
        "post_index", "group_index", "group_size"
    )


SAVED_BUCKET_GROUPS_SQL = f"""
    WITH RECURSIVE {_ENTRIES_SQL},
    links AS (SELECT DISTINCT a.id AS id_a, b.id AS id_b FROM entries a JOIN entries b USING (band, band_hash)),
    reached(id, other) AS (SELECT id, id FROM entries UNION SELECT id, id_b FROM reached JOIN links ON other = id_a)
    SELECT id AS post_index, min(other) AS group_index, count(*) AS group_size FROM reached GROUP BY id
"""
