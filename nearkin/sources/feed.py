"""Reader and writer for the post stream's JSON Lines feed: ``{"index": ..., "text": [...]}``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nearkin.functions.text import to_token_list
from nearkin.sources import schemas
from nearkin.sources.folders import Folder


def write_feed(posts: DataFrame, path: str) -> None:
    """Write one UTF-8 JSON line per post. Reading the files in filename order preserves the row order."""
    posts.select(
        col("id").alias("index"), to_token_list("tokens").alias("text")
    ).write.json(path)
    Folder(posts.sparkSession, path).mark_complete()


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported feed as ``(id, tokens)``. A malformed record fails the job."""
    records = spark.read.schema(schemas.POST_MESSAGE).json(path, mode="FAILFAST")
    return records.selectExpr("index AS id", "text AS tokens")
