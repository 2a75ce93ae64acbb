"""Streaming sources for message topics.

Recorded messages have all columns of :data:`schemas.ENVELOPE`. Kafka records and text lines have no global arrival
order, so the consuming job assigns their ``msg_seq``.
"""

from __future__ import annotations

from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession

from nearkin.sources import schemas


def open_topic(spark: SparkSession, source: str) -> DataFrame:
    """Open ``kafka://<servers>/<topic>``, ``lines:<folder>`` of exported posts, or a folder of Parquet messages.

    ``records:<folder>`` is a folder of Parquet messages that, like Kafka records, have no ``msg_seq``.
    Pass Spark reader options as a query string: ``?startingOffsets=earliest&maxOffsetsPerTrigger=20000``.
    """
    source, _, options = source.partition("?")
    reader = spark.readStream.options(**dict(parse_qsl(options)))
    if source.startswith("kafka://"):
        servers, _, topic = source.removeprefix("kafka://").partition("/")
        if not servers or not topic:
            raise ValueError(f"expected kafka://<servers>/<topic>, not {source}")
        reader = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
        )
        return from_kafka(reader.load())
    reader = reader.option("recursiveFileLookup", "true")
    if source.startswith("lines:"):
        return from_lines(reader.text(source.removeprefix("lines:")))
    if source.startswith("records:"):
        return reader.schema(schemas.RECORD).parquet(source.removeprefix("records:"))
    return reader.schema(schemas.ENVELOPE).parquet(source)


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages keyed by ``shard`` and ``shard_offset``."""
    return records.selectExpr(
        "partition AS shard",
        "offset AS shard_offset",
        "timestamp AS sent_at",
        "string(value) AS payload",
    )


def from_lines(lines: DataFrame) -> DataFrame:
    """Convert text lines to messages, with a ``file`` struct that identifies the file split; older files sort first."""
    file_expr = "struct(_metadata.file_modification_time, _metadata.file_path, _metadata.file_block_start) AS file"
    return lines.selectExpr(file_expr, "value AS payload")
