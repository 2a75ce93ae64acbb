"""A deduplicating writer and a splittable reader for WARC 1.1 archives with one gzip member per record.

Tasks access the files through PyArrow, so a folder may be on a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from nearkin.llm.batches import BATCH_BYTES, split_batches
from nearkin.llm.dataflow import join_by_size, deduplicate_by_id, stored
from nearkin.llm.warc_members import WarcReader, build_gzip_member
from nearkin.operators.skew import get_parallelism
from nearkin.sources.folders import Folder, TemporaryFolder

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per ``(page_id, url, html)`` to a new folder at ``path``, with the UTF-8 HTML as payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a
    ``response`` and the others become ``revisit`` records that refer to it. The id is stored in the ``Page-ID`` header.

    Null HTML is treated as empty, and a missing URL becomes ``about:blank``. Rows with a null id are dropped,
    duplicate ids keep the greatest HTML, and other columns are ignored. Empty input produces a folder
    without archives. Only files from successful task attempts are moved into the folder.
    """
    folder = Folder(pages.sparkSession, path)
    folder.require_absent()
    payloads = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    # SHA-1 is the conventional WARC digest, but it is not collision-resistant enough for deduplication.
    hashed_payloads = payloads.withColumn("content", unhex(sha2("payload", 256)))
    originals = (
        hashed_payloads.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    records = join_by_size(
        hashed_payloads, stored(originals), "content", "left"
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "sha1(payload) AS digest",
        "nullif(original, page_id) AS refers_to",
    )

    staging = TemporaryFolder(folder.spark, folder.path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_files, folder=staging.uri, file_bytes=file_bytes, date=date
    )
    for part_number, file in enumerate(
        records.mapInArrow(write_partition, "name string").collect()
    ):
        (staging / file.name).move_to(folder / f"part-{part_number:05d}.warc.gz")
    staging.remove()
    folder.mark_complete()


def read_records(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read the records of the ``*.warc.gz`` files at ``path`` in byte-range splits, without an index.

    The columns are ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``, ``headers`` (keyed by
    lower-case name) and ``payload``, the record's content after any HTTP header. A corrupt file fails the job.
    The split size defaults to Spark's own file split size, reduced if that would leave cores idle. A folder
    without archives gives an empty result.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
        .select("path", "length")
    )
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    if split_bytes is None:
        max_split_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        split_bytes = min(
            max_split_bytes, max(1 << 20, total_bytes // get_parallelism(spark))
        )
    if split_bytes < 1:
        raise ValueError("a range has at least one byte")
    split_starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    splits = files.where("length > 0").select("path", split_starts.alias("start"))
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // max(split_bytes, 1 << 20)
    )
    read_partition = partial(_read_splits, split_bytes=split_bytes)
    return (
        splits.repartition(num_partitions)
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
        .selectExpr(
            "file",
            "offset",
            "headers['warc-type'] AS record_type",
            "headers['warc-record-id'] AS record_id",
            "headers['warc-refers-to'] AS refers_to",
            "headers['warc-target-uri'] AS url",
            "headers",
            "payload",
        )
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct of ``columns``, from the referenced response for revisits or else the record itself.

    ``records`` is scanned several times. ``original`` is null for a revisit whose response is not in ``records``.
    """
    referenced_ids = stored(
        records.where("record_type = 'revisit'")
        .selectExpr("refers_to AS record_id")
        .distinct()
    )
    responses = join_by_size(
        records.where("record_type = 'response'"),
        referenced_ids,
        "record_id",
        "left_semi",
    )
    originals = responses.select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    records = records.drop("original")
    revisits = join_by_size(
        records.where(is_revisit),
        stored(originals.dropDuplicates(["refers_to"])),
        "refers_to",
        "left",
    )
    return (
        records.where(~is_revisit)
        .withColumn("original", struct(*columns))
        .unionByName(revisits)
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a fully qualified Hadoop path."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int, date: str
) -> Iterator[pa.RecordBatch]:
    filesystem, output_dir = _resolve_filesystem(folder)
    members = (
        _build_page_member(page, date)
        for batch in split_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    while member := next(members, None):
        name = str(uuid.uuid4())
        warcinfo_headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<urn:uuid:{name}>",
            "WARC-Date": date,
        }
        warcinfo_member = build_gzip_member(
            {**warcinfo_headers, "Content-Type": "application/warc-fields"},
            b"format: WARC File Format 1.1\r\n",
        )
        with filesystem.open_output_stream(
            f"{output_dir}/{name}", compression=None, buffer_size=1 << 20
        ) as stream:
            bytes_written = stream.write(warcinfo_member) + stream.write(member)
            while bytes_written < file_bytes and (member := next(members, None)):
                bytes_written += stream.write(member)
        yield pa.record_batch({"name": [name]})


def _build_page_member(page: dict, date: str) -> bytes:
    is_revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URI_SAFE_CHARS),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _make_record_id(
            page["refers_to"], page["digest"], date
        )
    http_header = _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode()
    return build_gzip_member(
        headers, http_header if is_revisit else http_header + page["payload"]
    )


def _make_record_id(page_id: int, digest: str, date: str) -> str:
    """Return a deterministic record id, so a task writing a revisit can derive it without reading the response."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"


def _read_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        filesystem, path = _resolve_filesystem(split["path"])
        with filesystem.open_input_file(path) as file:
            for record in WarcReader(file, split["path"]).records(
                split["start"], split["start"] + split_bytes
            ):
                rows.append({"file": split["path"], **record._asdict()})
                buffered_bytes += len(record.payload) + record.end - record.offset
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
