"""Explicit schemas for the input tables and messages. Readers never use schema inference."""

from pyspark.sql.types import ArrayType, LongType, StringType, StructType

SUBMISSIONS = (
    "post_id string, title string, selftext string, forum string, author_id bigint, score bigint, "
    "created_at timestamp, fetched_at timestamp, post_year int, post_month int"
)
POST_TOKENS = "post_index bigint, post_id string, filtered array<string>"
BAND_GROUPS = "band_key struct<band: bigint, band_hash: bigint>, members array<bigint>"
HASH_FAMILY = "fn_no bigint, coef_a bigint, coef_b bigint"
STOP_WORDS = "word string"

# One delivery of a topic message. ENVELOPE adds the arrival order, msg_seq; deliveries that share it are duplicates.
RECORD = "shard int, shard_offset bigint, sent_at timestamp, payload string"
ENVELOPE = f"msg_seq bigint, {RECORD}"

TABLES = {
    "submissions": SUBMISSIONS,
    "post_comments": "comment_id string, link_id string, author_id bigint, body string, created_at timestamp",
    "post_tokens": POST_TOKENS,
    "hashed_posts": "post_index bigint, hashes array<bigint>",
    "band_groups": BAND_GROUPS,
    "post_feed": ENVELOPE,
    "comment_feed": ENVELOPE,
    "documents": "doc_id bigint, text string",
}

# JSON payload schemas for the two topics. Post text is already tokenized; comment bodies are raw text.
POST_MESSAGE = (
    StructType().add("index", LongType()).add("text", ArrayType(StringType()))
)
COMMENT_MESSAGE = StructType().add("link_id", StringType()).add("body", StringType())
