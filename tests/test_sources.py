"""Test Kafka and text-file topic sources, and how a batch reads its history. All messages are synthetic."""

import json
import os
import random
from datetime import timedelta

import pytest

from nearkin import cli
from nearkin.sources import schemas
from nearkin.sources.folders import Folder
from nearkin.sources.part_log import PartLog
from nearkin.streaming.job import PostJob
from nearkin.streaming.progress import ShardProgress, combine_topics
from nearkin.streaming.topics import from_kafka, open_topic
from tests.brute_force import assert_rows_equal
from tests.frames import table
from tests.test_streaming import START_TIME

KAFKA_RECORD_SCHEMA = "partition int, offset bigint, timestamp timestamp, value binary"


class LineFileSource:
    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.files = 0
        folder.mkdir()

    def send(self, payloads):
        """Write payloads to a new file. File names count down, so ordering must rely on modification time."""
        self.files += 1
        file = self.folder / f"{100 - self.files}.json"
        file.write_text("".join(f"{payload}\n" for payload in payloads))
        os.utime(file, (0, self.folder.stat().st_mtime + self.files))
        return open_topic(self.spark, f"lines:{self.folder}")


class SkewedShardSource:
    """File-backed Kafka source with redelivered records and a high-volume shard far ahead of a low-volume one."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = str(folder)
        self.sent = []

    def send(self, payloads):
        start_seq = len(self.sent)
        for seq, payload in enumerate(payloads, start_seq):
            shard = int(seq % 3 == 1)
            self.sent.append(
                (
                    shard,
                    seq + 10**6 * (1 - shard),
                    START_TIME + timedelta(seconds=seq),
                    payload.encode(),
                )
            )
        records = self.sent[start_seq:][::-1] + self.sent[::7]
        table(self.spark, records, KAFKA_RECORD_SCHEMA).write.mode("append").parquet(
            self.folder
        )
        return from_kafka(
            self.spark.readStream.schema(KAFKA_RECORD_SCHEMA).parquet(self.folder)
        )


@pytest.fixture(params=[LineFileSource, SkewedShardSource])
def topic(request, spark, tmp_path):
    return request.param(spark, tmp_path / "topic")


def test_shard_offset_order_is_preserved_with_out_of_order_timestamps(spark, tmp_path):
    records = [
        (0, 7, START_TIME, b"b"),
        (0, 9, None, b"c"),
        (0, 12, START_TIME - timedelta(days=1), b"d"),
        (1, 50, None, b"a"),
    ]
    numbered_df = PostJob(spark, tmp_path).in_arrival_order(
        from_kafka(table(spark, records, KAFKA_RECORD_SCHEMA)), 0
    )
    assert numbered_df.dtypes == table(spark, [], schemas.ENVELOPE).dtypes
    assert_rows_equal(numbered_df.select("msg_seq", "payload"), enumerate("abcd"))
    with pytest.raises(ValueError, match="kafka://"):
        open_topic(spark, "kafka://no-topic")


def test_shard_progress_supports_mixed_source_types(spark, tmp_path):
    topics = {
        "posts": LineFileSource(spark, tmp_path / "a"),
        "comments": SkewedShardSource(spark, tmp_path / "b"),
    }
    job = ShardProgress(spark, tmp_path / "job")
    for _ in range(2):
        job.catch_up(
            combine_topics({name: topic.send("xx") for name, topic in topics.items()})
        )
    expected = [
        ("posts", 0, 4, 4, 0),
        ("comments", 0, 5, 3, 1),
        ("comments", 1, 1, 1, 0),
    ]
    assert_rows_equal(
        job.report().select(
            "topic", "shard", "deliveries", "messages", "missing_offsets"
        ),
        expected,
    )


def test_large_merges_are_deferred_to_merge_parts_command(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(PartLog.__init__, "__defaults__", (2,))
    log = PartLog(Folder(spark, tmp_path / "job/received"), "id bigint")
    for part in range(5):
        log.write(part, spark.range(part, part + 1, 1, 1))
    assert not (tmp_path / "job/received/_merged/1-4").exists()
    cli.main(["merge-parts", "--folder", str(tmp_path / "job")])
    assert {file.split("/")[-2] for file in log.read().inputFiles()} == {
        "part=0",
        "1-4",
    }
    assert_rows_equal(log.read(), [(n,) for n in range(5)])
