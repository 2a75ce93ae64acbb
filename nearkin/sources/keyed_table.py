"""Parquet tables joined by key lookup, at a cost that scales with the number of keys rather than the table size.

Each table is range-partitioned into shards by a 64-bit hash ``key``, sorted, and written in small row groups. A
Spark scan can only prune row groups using literal predicates, and a micro-batch has a hundred thousand keys. Instead,
the keys are shuffled to the task for their key range, which reads only the row groups that may contain them. The table
itself is never shuffled or broadcast, regardless of the number of keys.
"""

from __future__ import annotations

import math
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Mapping
from functools import cache, partial, reduce
from itertools import batched
from typing import Any
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import Accumulator, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nearkin import metering
from nearkin.operators.packing import coalesce_batches, shard_for_key
from nearkin.scratch import materialize
from nearkin.sources.folders import Folder

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows per row group, which is the number of rows read to look up one key.
GROUP_ROWS = 64

# Shard size bounds: large enough to avoid small files, and small enough to read the footer in milliseconds.
FEWEST_SHARD_ROWS = 1 << 13
MOST_SHARD_ROWS = 1 << 18

# At this many keys per row group, almost no row group between the first and the last can be pruned.
_KEYS_TO_READ_ALL = 4

# Buffer this many keys per read to avoid re-parsing a footer for every small batch.
KEYS_PER_READ = 1 << 18

# Limit the shards per task so that it can sort their keys in memory even if every key is requested.
_SHARDS_PER_TASK = 16

_GROUPS_PER_READ = 256
_NOTE = "_layout.json"

# Hashes do not benefit from dictionary encoding or compression, and only the key column's statistics are read.
_WRITER_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.size.statistics.enabled": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.column.statistics.enabled#key": "true",
}


class KeyedTable:
    """A sharded lookup table written to ``folder`` by :meth:`write`."""

    def __init__(self, folder: Folder) -> None:
        metadata = folder.read_note(_NOTE)
        self.folder = folder
        self.shards = metadata["shards"]
        self.rows = metadata["rows"]
        self.schema = StructType.fromJson(metadata["schema"])
        scheme, _, path = folder.uri.partition(":")
        self.uri = f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"

    @staticmethod
    def write(folder: Folder, rows: DataFrame, count: int) -> None:
        """Write a table of roughly ``count`` rows. AQE splits a shard with a hot key across several files."""
        shards = compute_shard_count(rows.sparkSession, count)
        sharded_df = rows.withColumn("shard", shard_for_key(shards)).hint(
            "rebalance", "shard"
        )
        KeyedTable.write_shards(folder, sharded_df, shards, count, {})

    @staticmethod
    def write_shards(
        folder: Folder,
        rows: DataFrame,
        shards: int,
        count: int,
        options: Mapping[str, Any],
    ) -> None:
        """Write rows that are already partitioned by ``shard``, with additional Parquet writer options."""
        options = {
            **_WRITER_OPTIONS,
            "parquet.block.row.count.limit": GROUP_ROWS,
            **options,
        }
        rows.sortWithinPartitions("shard", "key").write.options(**options).partitionBy(
            "shard"
        ).parquet(folder.path)
        schema = rows.drop("shard").schema.toNullable()
        folder.write_note(
            _NOTE, {"shards": shards, "rows": count, "schema": schema.jsonValue()}
        )

    @staticmethod
    def open(folder: Folder) -> KeyedTable | None:
        return KeyedTable(folder) if (folder / _NOTE).exists() else None

    def read(self) -> DataFrame:
        return self.folder.read(self.schema).select(*self.schema.names)

    def can_open(self) -> bool:
        """Return whether tasks can read the files directly with PyArrow."""
        return _can_open(self.uri)


def compute_shard_count(spark: SparkSession, rows: int) -> int:
    target_shard_rows = rows / (4 * spark.sparkContext.defaultParallelism)
    return max(
        1,
        math.ceil(
            rows / min(max(target_shard_rows, FEWEST_SHARD_ROWS), MOST_SHARD_ROWS)
        ),
    )


def lookup_keys(tables: Mapping[int, KeyedTable], keys: DataFrame) -> DataFrame:
    """Return the rows of ``tables`` whose ``key`` is in ``keys``, with the source table's number as ``span``.

    The tables must share a schema. If ``keys`` also has a ``span`` column, each key is looked up in that table only.
    Falls back to an equivalent Spark scan if PyArrow cannot open the file system.
    """
    keys, first_table = keys.select(
        *(name for name in ("key", "span") if name in keys.columns)
    ), next(iter(tables.values()))
    if not first_table.can_open():
        union_df = reduce(
            DataFrame.union,
            (
                table.read().withColumn("span", lit(span))
                for span, table in tables.items()
            ),
        )
        return materialize(
            union_df.join(
                materialize(keys.distinct()), keys.columns, "left_semi"
            ).select(*union_df.columns)
        )
    return _read_distributed(_read_keys, tables, keys.distinct(), first_table.schema)


def find_key_collisions(
    tables: Mapping[int, KeyedTable],
    entries: DataFrame,
    find: Callable,
    member_bits: int,
) -> DataFrame:
    """Return the ``(key, member)`` entries and the stored rows that share their key with a different member.

    Only stored rows have a ``span``. ``find`` returns a shard's rows for the given keys, with their members
    truncated to the leading ``member_bits`` bits.
    """
    reader = partial(_read_collisions, find=find, member_bits=member_bits)
    return _read_distributed(reader, tables, entries, entries.schema.toNullable())


def _read_distributed(
    reader: Callable,
    tables: Mapping[int, KeyedTable],
    keys: DataFrame,
    schema: StructType,
) -> DataFrame:
    total_shards = sum(table.shards for table in tables.values())
    num_tasks = max(
        min(keys.sparkSession.sparkContext.defaultParallelism, total_shards),
        total_shards // _SHARDS_PER_TASK,
    )
    partitioned_keys = keys.repartitionById(
        num_tasks, shard_for_key(num_tasks)
    ).sortWithinPartitions("key")
    locations = {span: (table.uri, table.shards) for span, table in tables.items()}
    read_partition = partial(
        reader,
        places=locations,
        schema=to_arrow_schema(schema),
        rows_read=metering.rows_read(),
    )
    return materialize(
        partitioned_keys.mapInArrow(
            read_partition, StructType([*schema]).add("span", "integer")
        )
    )


def _can_open(uri: str) -> bool:
    try:
        fs.FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError):
        return False
    return True


def _read_matching_rows(
    files: fs.FileSystem, shard: str, keys: np.ndarray
) -> Iterator[tuple[int, pa.Table]]:
    """For each read, yield the number of rows scanned and the rows that match the sorted ``keys``."""
    for rows in read_row_groups(files, shard, keys.tolist()):
        stored_keys = rows["key"].to_numpy()
        yield len(rows), rows.filter(
            keys.take(np.searchsorted(keys, stored_keys), mode="clip") == stored_keys
        )


def _read_keys(
    batches: Iterator[pa.RecordBatch],
    places: Mapping[int, tuple[str, int]],
    schema: pa.Schema,
    rows_read: Accumulator | None,
    find: Callable = _read_matching_rows,
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, KEYS_PER_READ):
        for span, (uri, shards) in places.items():
            requested = (
                batch.filter(pc.equal(batch["span"], span))
                if "span" in batch.schema.names
                else batch
            )
            keys = np.unique(requested["key"].to_numpy())
            filesystem, table_path = fs.FileSystem.from_uri(uri)
            shard_ids = ((keys >> 32) + (1 << 31)) * shards >> 32
            for shard in np.unique(shard_ids):
                for num_scanned, matched in find(
                    filesystem, f"{table_path}/shard={shard}", keys[shard_ids == shard]
                ):
                    if rows_read is not None:
                        rows_read.add(num_scanned)
                    spans = pa.array(np.full(len(matched), span, np.int32))
                    yield from matched.cast(schema).append_column(
                        "span", spans
                    ).to_batches()
            # Empty shards have no directory, so without this check a table that was moved would just look empty.
            if not filesystem.get_file_info(f"{table_path}/{_NOTE}").is_file:
                raise FileNotFoundError(f"{uri} was replaced while it was being read")


def _read_collisions(
    batches: Iterator[pa.RecordBatch], member_bits: int = 64, **source: Any
) -> Iterator[pa.RecordBatch]:
    """Yield the stored rows that collide with another member in the sorted entries, and those entries with a null ``span``."""
    previous_key = None
    for entries in coalesce_batches(batches, KEYS_PER_READ):
        keys = entries["key"].to_numpy()
        members = entries["member"].to_numpy()
        # The last key may continue into the next batch, so emit all of its stored rows now and skip them there.
        is_repeated = np.append(keys[1:] == keys[:-1], True)
        has_collision = np.zeros(len(keys), bool)
        for rows in _read_keys(entries.to_batches(), **source):
            indices = np.searchsorted(keys, rows["key"].to_numpy())
            differs = pc.not_equal(
                rows["member"], pa.array(members[indices] & (-1 << (64 - member_bits)))
            ).fill_null(True)
            collides = is_repeated[indices] | differs.to_numpy(zero_copy_only=False)
            has_collision[indices[collides]] = True
            yield rows.filter(collides & ((indices > 0) | (keys[0] != previous_key)))
        mask = has_collision[np.searchsorted(keys, keys)]
        previous_key = keys[-1]
        yield pa.record_batch(
            {
                "key": keys[mask],
                "member": members[mask],
                "span": pa.nulls(mask.sum(), pa.int32()),
            }
        )


def read_row_groups(
    files: fs.FileSystem, shard: str, keys: list[int], ignored_bits: int = 0
) -> Iterator[pa.Table]:
    """Yield the shard's row groups that may contain the sorted ``keys``, dropping the low ``ignored_bits`` of stored keys."""
    for file_info in files.get_file_info(fs.FileSelector(shard, allow_not_found=True)):
        if file_info.extension == "parquet":
            with files.open_input_file(file_info.path) as source:
                parquet_file = pq.ParquetFile(source)
                for row_groups in batched(
                    _prune_row_groups(parquet_file.metadata, keys, ignored_bits),
                    _GROUPS_PER_READ,
                ):
                    yield parquet_file.read_row_groups(row_groups, use_threads=False)


def _prune_row_groups(
    footer: pq.FileMetaData, keys: list[int], ignored_bits: int
) -> Iterator[int]:
    """Yield the row groups whose min/max range contains one of the sorted keys, using binary search on both sides."""
    # Accessing ``footer.schema`` would create a reference cycle. The garbage collector cannot see a footer's
    # megabytes of native memory, so hundreds of footers would accumulate before being freed.
    column_names = [
        footer.row_group(0).column(i).path_in_schema for i in range(footer.num_columns)
    ]
    key_column = column_names.index("key")
    groups = range(footer.num_row_groups)

    @cache
    def get_bounds(group: int) -> tuple[int, int]:
        statistics = footer.row_group(group).column(key_column).statistics
        return statistics.min_raw >> ignored_bits, statistics.max_raw >> ignored_bits

    group, pos = bisect_left(groups, keys[0], key=lambda g: get_bounds(g)[1]), 0
    end = bisect_right(groups, keys[-1], key=lambda g: get_bounds(g)[0])
    if len(keys) >= _KEYS_TO_READ_ALL * (end - group):
        yield from range(group, end)
        return
    while (
        pos < len(keys)
        and (
            group := bisect_left(
                groups, keys[pos], group, end, key=lambda g: get_bounds(g)[1]
            )
        )
        < end
    ):
        min_key, max_key = get_bounds(group)
        if bisect_left(keys, min_key, pos) < bisect_right(keys, max_key, pos):
            yield group
        group, pos = group + 1, bisect_left(keys, max_key, pos)
