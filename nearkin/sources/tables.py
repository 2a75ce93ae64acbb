"""Readers for the input tables."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from nearkin.settings import HashFamily
from nearkin.sources import schemas
from nearkin.sources.folders import Folder

# Stop words are embedded in the query plan, so the list must stay small.
MAX_STOP_WORDS = 100_000


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of :data:`schemas.TABLES` from ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def register_views(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Register the named tables as temporary views for ``spark.sql``."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def read_posts(spark: SparkSession, path: str, hashed: bool = False) -> DataFrame:
    """Read tokenized posts, or their token hashes if ``hashed``, as the ``(id, tokens)`` rows that operators expect."""
    if hashed:
        return (
            Folder(spark, path)
            .read(schemas.TABLES["hashed_posts"])
            .toDF("id", "tokens")
        )
    return (
        Folder(spark, path)
        .read(schemas.POST_TOKENS)
        .selectExpr("post_index AS id", "filtered AS tokens")
    )


def read_stop_words(spark: SparkSession, path: str | None = None) -> list[str]:
    """Read the stop words at ``path``, or return Spark's default English list if no path is given."""
    if path is None:
        return StopWordsRemover.loadDefaultStopWords("english")
    rows = (
        Folder(spark, path).read(schemas.STOP_WORDS).dropna().take(MAX_STOP_WORDS + 1)
    )
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"{path} lists more than {MAX_STOP_WORDS} stop words")
    return [row.word for row in rows]


def read_hash_family(spark: SparkSession, path: str, k: int) -> HashFamily:
    """Read the first ``k`` stored hash functions. Raises if there are fewer than ``k``."""
    rows = Folder(spark, path).read(schemas.HASH_FAMILY).orderBy("fn_no").take(k)
    return HashFamily.of((row.coef_a, row.coef_b) for row in rows).first(k)


def get_or_create_hash_family(
    spark: SparkSession, path: str | None, k: int
) -> HashFamily:
    """Read the hash functions at ``path``, creating them on first use. Return a seeded family if no path is given."""
    if not path:
        return HashFamily.seeded(k)
    folder = Folder(spark, path)
    if not folder.exists():
        rows = [
            (fn_no, a, b)
            for fn_no, (a, b) in enumerate(HashFamily.seeded(k).coefficients)
        ]
        folder.write(spark.createDataFrame(rows, schemas.HASH_FAMILY).coalesce(1))
    return read_hash_family(spark, path, k)
