"""Storage for a saved index's buckets: a keyed table with each entry packed into a single integer (``mark``).

A lookup returns the truncated value of every bucket member, plus occasional false positives from other buckets
with the same key fingerprint. See :mod:`nearkin.operators.packing`.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from nearkin.operators import packing
from nearkin.scratch import materialize
from nearkin.sources import keyed_table
from nearkin.sources.folders import Folder
from nearkin.sources.keyed_table import KeyedTable, read_row_groups

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The Parquet v2 writer uses delta encoding for integers.
_WRITER_OPTIONS = {"parquet.writer.version": "PARQUET_2_0"}


def write_buckets(folder: Folder, entries: DataFrame, count: int) -> None:
    """Write ``(key, member)`` entries as a sharded bucket table. ``count`` is the approximate number of entries."""
    num_shards = keyed_table.compute_shard_count(folder.spark, count)
    packed_df = packing.repartition_by_shard(
        packing.marks(entries, num_shards), num_shards
    ).withColumnRenamed("mark", "key")
    KeyedTable.write_shards(folder, packed_df, num_shards, count, _WRITER_OPTIONS)


def meet(
    tables: Mapping[int, KeyedTable], entries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of the join between ``(key, member)`` entries and the bucket tables.

    The first DataFrame holds the entries. The second holds the matching stored rows, with a ``span`` column that
    identifies their table.

    Rows that match only their own truncated member may be omitted. This covers nearly all rows, even in a self-join,
    so the entries are shuffled once and only the few remaining rows are written. A null member is never a self-match.
    """
    entries = entries.select("key", "member")
    if not next(iter(tables.values())).can_open():
        keys = materialize(entries.select("key").distinct())
        span_dfs = (
            _scan_for_keys(table, keys).withColumn("span", lit(span))
            for span, table in tables.items()
        )
        return entries, materialize(reduce(DataFrame.union, span_dfs))
    lookup_fn = partial(
        _read_members, print_bits=packing.PRINT_BITS, member_bits=packing.MEMBER_BITS
    )
    collisions = keyed_table.find_key_collisions(
        tables, entries, lookup_fn, packing.MEMBER_BITS
    )
    return collisions.where("span IS NULL").drop("span"), collisions.where(
        "span IS NOT NULL"
    )


def _scan_for_keys(table: KeyedTable, keys: DataFrame) -> DataFrame:
    packed_df = table.folder.read("key bigint, shard int").withColumnRenamed(
        "key", "mark"
    )
    lookup_keys = keys.withColumns(
        {
            "shard": packing.shard_for_key(table.shards),
            "print": packing.key_fingerprint(col("key")),
        }
    )
    matched_df = packed_df.select("shard", *packing.unpack_mark()).join(
        lookup_keys, ["shard", "print"]
    )
    return matched_df.selectExpr("key", "nullif(member, 0) AS member")


def _read_members(
    files: fs.FileSystem,
    shard: str,
    keys: np.ndarray,
    print_bits: int,
    member_bits: int,
) -> Iterator[tuple[int, pa.Table]]:
    """Yield each batch's scanned row count and the ``(key, member)`` rows whose fingerprint matches a lookup key."""
    fingerprints = keys & ((1 << print_bits) - 1)
    keys, fingerprints = keys[np.argsort(fingerprints)], np.sort(fingerprints)
    for batch in read_row_groups(files, shard, fingerprints.tolist(), member_bits):
        packed = batch["key"].to_numpy()
        starts, ends = (
            np.searchsorted(fingerprints, packed >> member_bits, side)
            for side in ("left", "right")
        )
        row_indices = np.repeat(np.arange(len(packed)), ends - starts)
        key_indices = (
            np.arange(len(row_indices)) + (ends - np.cumsum(ends - starts))[row_indices]
        )
        members = packed[row_indices] << (64 - member_bits)
        yield len(batch), pa.table(
            {"key": keys[key_indices], "member": pa.array(members, mask=members == 0)}
        )
