"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    max_by,
    octet_length,
    struct,
    to_json,
)

from nearkin.scratch import new_scratch_path, scratch_scope

# Size threshold for broadcast joins, and the estimated per-row overhead of a broadcast table, both in bytes.
BROADCAST_BYTES = 1 << 26
_ROW_OVERHEAD = 32

# Maximum length of a frequent word in bytes, so that limiting the number of words also bounds their total size.
_LONGEST_FREQUENT_WORD = 48

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(
    df: DataFrame, dictionaries: bool = True, by: str | None = None
) -> DataFrame:
    """Materialize ``df`` as compressed Parquet in the shared scratch directory, so it survives executor loss.

    ``dictionaries`` enables dictionary encoding; tables of hashes are written much faster without it.
    ``by`` is an optional partition column.
    """
    return _write_table(
        df, new_scratch_path(df.sparkSession, "corpus"), dictionaries, by
    )


def materialize_and_clean_up(
    spark: SparkSession, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``steps`` and delete the intermediate tables it wrote."""
    path = new_scratch_path(spark, "corpus")
    with scratch_scope(spark):
        return _write_table(steps(), path, dictionaries=True)


def join_by_size(
    rows: DataFrame, table: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a materialized table, broadcasting the table if its measured size is small enough.

    Otherwise use a sort-merge join, where adaptive query execution handles skewed join keys in ``rows``.
    """
    size_bytes = (
        table.agg(F.sum(octet_length(to_json(struct("*"))) + _ROW_OVERHEAD)).first()[0]
        or 0
    )
    return rows.join(
        table.hint("broadcast" if size_bytes <= BROADCAST_BYTES else "merge"), on, how
    )


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a bounded-size model using cloudpickle, since a plain broadcast needs its class to be importable."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def deduplicate_by_id(
    rows: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row with the maximum ``content_column`` value."""
    rows = rows.where(col(id_column).isNotNull())
    if rows.select(id_column).groupBy(id_column).count().where("count > 1").isEmpty():
        return rows
    packed_df = rows.select(id_column, content_column, struct("*").alias("row"))
    max_row = max_by("row", struct(content_column, to_json("row")))
    return packed_df.groupBy(id_column).agg(max_row.alias("row")).select("row.*")


def prepare_document_texts(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)`` with unique ids and no nulls, for tasks that read documents through Arrow.

    As a side effect, caps the session's Arrow batch size at 12 MB unless a limit is already set. Spark's default
    is five times that, and both the JVM and the Python worker hold several copies of each batch.
    """
    _set_conf_if_unset(docs.sparkSession, _ARROW_BATCH_BYTES, "12m")
    return deduplicate_by_id(
        docs.select(
            col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
        )
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on ``doc_id``, preserving the columns and their order."""
    packed_df = docs.select("doc_id", struct("*").alias("row"))
    return join_by_size(
        packed_df,
        stored(excluded_docs.select("doc_id").distinct()),
        "doc_id",
        "left_anti",
    ).select("row.*")


def get_most_frequent_words(word_counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent words in a materialized ``(word, count, ...)`` table.

    The count threshold comes from a log-scale histogram, which avoids sorting the table.
    """
    short_words = word_counts.where(octet_length("word") <= _LONGEST_FREQUENT_WORD)
    bucket = floor(8 * log2("count"))
    cumulative_words = 0
    # Safe to collect: 64-bit counts fall into at most 512 buckets.
    for row in sorted(
        short_words.groupBy(bucket.alias("level"))
        .agg(count("*").alias("words"))
        .collect(),
        reverse=True,
    ):
        cumulative_words += row.words
        if cumulative_words > limit:
            return short_words.where(bucket > row.level)
    return short_words


def _write_table(
    df: DataFrame, path: str, dictionaries: bool, by: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Shuffle files can be corpus-sized, so they are cleaned up eagerly."""
    spark = df.sparkSession
    options = {"parquet.block.size": 1 << 23, "parquet.enable.dictionary": dictionaries}
    was_unset = _set_conf_if_unset(spark, _SHUFFLE_CLEANUP, "true")
    try:
        df.write.options(**options).parquet(path, partitionBy=by, compression="zstd")
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP)
    return spark.read.schema(df.schema).parquet(path)


def _set_conf_if_unset(spark: SparkSession, name: str, value: str) -> bool:
    if was_unset := spark.conf.get(name, None) is None:
        spark.conf.set(name, value)
    return was_unset
