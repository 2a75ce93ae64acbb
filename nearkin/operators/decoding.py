"""Decode topic messages into posts and comments. All functions support both streaming and batch DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, size
from pyspark.sql.types import StructType

from nearkin.functions.hashing import token_hash, token_hashes
from nearkin.functions.messages import parse_message
from nearkin.functions.text import DELETED_MARKER, split_words
from nearkin.sources import schemas


def decode_posts(messages: DataFrame) -> DataFrame:
    """Add ``status`` ('ok', 'empty' or 'corrupt'), ``post_index`` and ``tokens`` to post messages."""
    return _parse_messages(messages, schemas.POST_MESSAGE).selectExpr(
        *messages.columns,
        "CASE WHEN message IS NULL THEN 'corrupt' WHEN size(message.text) = 0 THEN 'empty' ELSE 'ok' END AS status",
        "message.index AS post_index",
        "message.text AS tokens",
    )


def decode_comments(messages: DataFrame) -> DataFrame:
    """Add ``status`` ('ok', 'deleted' or 'corrupt'), ``link_id`` and ``body`` to comment messages."""
    return _parse_messages(messages, schemas.COMMENT_MESSAGE).selectExpr(
        *messages.columns,
        f"if(message IS NULL, 'corrupt', if(message.body = '{DELETED_MARKER}', 'deleted', 'ok')) AS status",
        "message.link_id",
        "message.body",
    )


def extract_valid_arrivals(stored_messages: DataFrame) -> DataFrame:
    """Deduplicate a stored topic's messages and return ``(msg_seq, post_index, tokens)`` for the valid posts."""
    deduplicated = stored_messages.select("msg_seq", "payload").distinct()
    return (
        decode_posts(deduplicated)
        .where("status = 'ok'")
        .select("msg_seq", "post_index", "tokens")
    )


def arrivals_to_queries(arrivals: DataFrame) -> DataFrame:
    """Convert arrivals to the operators' posts schema, using ``msg_seq`` as ``id`` since ``post_index`` may repeat."""
    return arrivals.selectExpr("msg_seq AS id", "post_index", "tokens")


def hash_comments(comments: DataFrame, start_index: int) -> DataFrame:
    """Index decoded comments as ``start_index + msg_seq``, and hash their thread id and words."""
    hashed = comments.withColumn("token_hashes", token_hashes(split_words("body")))
    return hashed.select(
        "msg_seq",
        (col("msg_seq") + start_index).alias("comment_index"),
        "link_id",
        token_hash("link_id").alias("link_hash"),
        size("token_hashes").cast("bigint").alias("n_tokens"),
        "token_hashes",
    )


def _parse_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    # Wrapping the parse in explode() blocks predicate pushdown, which would parse each payload repeatedly.
    return messages.withColumn(
        "message", explode(array(parse_message("payload", schema)))
    )
