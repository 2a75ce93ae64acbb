"""Store a tokenized corpus in ORC files, sorted by document id.

Token ids are an integer array column, which ORC run-length encodes. Stripes are small enough for several tasks
to read one file. Each stripe has a row index with min/max statistics and a Bloom filter on the document id,
so a lookup skips the files, stripes and row groups that cannot contain the document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, spark_partition_id

from nearkin.llm.batches import to_list_array, split_batches
from nearkin.llm.dataflow import join_by_size, prepare_document_texts, broadcast_model
from nearkin.llm.subwords import ByteLevelEncoder, load_tokenizer
from nearkin.sources.folders import Folder

# ``offset`` is a row's token offset within its file; the shards table holds each file's global token offset.
_ENCODED_SCHEMA = "doc_id bigint, offset bigint, n_tokens bigint, ids array<int>"
_SHARDS_SCHEMA = "shard int, shard_start bigint"

_ROWS_PER_INDEX_ENTRY = 1000


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    text_bytes_per_file: int = 1 << 26,
    stripe_bytes: int = 1 << 23,
) -> None:
    """Encode each document with a byte-level tokenizer, append ``end_id``, and write to a new folder at ``path``.

    Null or empty text encodes to just ``end_id``. Rows with a null id are dropped, duplicate ids keep the greatest
    text, and other columns are ignored. Empty input produces a folder that reads back as an empty DataFrame.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    folder.require_absent()
    encoder = broadcast_model(spark, ByteLevelEncoder(load_tokenizer(tokenizer_file)))
    texts = prepare_document_texts(docs)
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_files = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(text_bytes / text_bytes_per_file),
    )

    # Sort before encoding, because the texts are smaller than their token ids.
    sorted_texts = texts.repartitionByRange(num_files, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    encoded = sorted_texts.mapInArrow(
        partial(_encode_batches, encoder=encoder, end_id=end_id), _ENCODED_SCHEMA
    )
    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.create.index": True,
        "orc.row.index.stride": _ROWS_PER_INDEX_ENTRY,
        "orc.rows.between.memory.checks": _ROWS_PER_INDEX_ENTRY,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded.withColumn("shard", spark_partition_id()).write.options(**options).orc(
        (folder / "tokens").path
    )

    # The unpartitioned window is safe because it only processes one row per file.
    shard_totals = (
        _read_token_rows(folder).groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    )
    shard_start = F.sum("total").over(Window.orderBy("shard")) - col("total")
    (folder / "shards").write(
        shard_totals.select("shard", shard_start.alias("shard_start"))
    )
    folder.mark_complete()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)``, where ``start`` is the document's global token offset.

    Filters on ``doc_id`` are pushed down to the ORC indexes, and ``ids`` is decoded only if selected.
    """
    folder = Folder(spark, path)
    if not folder.is_complete():
        raise FileNotFoundError(f"{path} holds no finished token files")
    with_shard_start = join_by_size(
        _read_token_rows(folder), (folder / "shards").read(_SHARDS_SCHEMA), "shard"
    )
    return with_shard_start.selectExpr(
        "doc_id", "shard_start + offset AS start", "n_tokens", "ids"
    )


def _read_token_rows(folder: Folder) -> DataFrame:
    return folder.spark.read.schema(f"{_ENCODED_SCHEMA}, shard int").orc(
        (folder / "tokens").path
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in split_batches(batches, "text"):
        ids, offsets = encoder.value.encode_texts(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        columns = [
            batch["doc_id"],
            tokens_written + offsets[:-1],
            np.diff(offsets),
            to_list_array(ids, offsets),
        ]
        yield pa.record_batch(columns, names=["doc_id", "offset", "n_tokens", "ids"])
        tokens_written += len(ids)
