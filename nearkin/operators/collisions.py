"""Explode LSH band hashes into bucket entries and filter out those that cannot collide.

Nearly all buckets contain a single set. Shuffling and sorting their entries row by row would dominate the
cost of a search, so on large tables these singleton buckets are dropped first, with the entries packed in arrays.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import posexplode
from pyspark.sql.types import ArrayType, StructField, StructType

from nearkin.operators.skew import get_parallelism, repartition_across_cores
from nearkin.scratch import materialize

# Pickle this module's helpers by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of entries a task compares in memory. Smaller tables are joined without pre-filtering.
RANGE_ENTRIES = 1 << 21


def explode_buckets(banded: DataFrame) -> DataFrame:
    """Explode ``band_hashes`` into one row per ``band`` and ``bucket``, keeping the other columns."""
    return banded.select("*", posexplode("band_hashes").alias("band", "bucket")).drop(
        "band_hashes"
    )


def find_colliding_entries(banded: DataFrame, bands: int) -> DataFrame:
    """Return a subset of :func:`explode_buckets` that includes every entry of each shared bucket.

    ``banded`` must be read directly from files, so a retried task sees the same batches as its first attempt.
    """
    entries = explode_buckets(banded)
    total = banded.count() * bands
    return (
        entries
        if total <= RANGE_ENTRIES
        else _drop_singleton_buckets(banded, entries.schema, total)
    )


def find_colliding_sets(sets: DataFrame, band_hashes: Column, bands: int) -> DataFrame:
    """Apply :func:`find_colliding_entries` to materialized sets keyed by ``rep``.

    For large inputs, only the hashes of shared buckets are materialized.
    """
    repartitioned = repartition_across_cores(sets)
    columns = ("rep", band_hashes.alias("band_hashes"))
    if sets.count() * bands <= RANGE_ENTRIES:
        return explode_buckets(materialize(repartitioned.select(*columns)))
    return find_colliding_entries(
        (sets if repartitioned is sets else materialize(repartitioned)).select(
            *columns
        ),
        bands,
    )


def find_colliding_keys(banded: DataFrame, bands: int) -> DataFrame:
    """Like :func:`find_colliding_entries`, but identify each bucket by a single ``key`` column.

    The band hashes are read only once, so they can be computed during the file scan and need not be materialized.
    """
    entries = explode_buckets(banded).drop("band")
    total = banded.count() * bands
    materialized = (
        materialize(entries)
        if total <= RANGE_ENTRIES
        else _drop_singleton_buckets(banded, entries.schema, total)
    )
    return materialized.withColumnRenamed("bucket", "key")


def _drop_singleton_buckets(
    banded: DataFrame, schema: StructType, total: int
) -> DataFrame:
    num_ranges = max(
        total // RANGE_ENTRIES + 1, 4 * get_parallelism(banded.sparkSession)
    )
    packed_schema = StructType(
        [StructField(field.name, ArrayType(field.dataType)) for field in schema]
    ).add("range", "long")
    packed = banded.mapInArrow(
        partial(_pack_by_hash_range, ranges=num_ranges, wanted=packed_schema.names),
        packed_schema,
    )
    return materialize(
        packed.groupBy("range").applyInArrow(_filter_shared_buckets, schema)
    )


def _pack_by_hash_range(
    batches: Iterator[pa.RecordBatch], ranges: int, wanted: list[str]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch's entries into one row of arrays per hash range.

    Two entries are enough to detect a shared bucket. Any further entries go to a negative range id unique to
    the batch, so a hot bucket is never shuffled to a single task.
    """
    for batch_index, batch in enumerate(batches):
        hashes = batch["band_hashes"].flatten().to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        is_overflow = np.zeros(len(order), dtype=bool)
        is_overflow[2:] = hashes[order[2:]] == hashes[order[:-2]]
        order = np.concatenate([order[is_overflow], order[~is_overflow]])
        range_ids = ((hashes[order] >> 32) * np.uint64(ranges) >> 32).view(np.int64)
        range_ids[: is_overflow.sum()] = ~(
            TaskContext.get().partitionId() << 32 | batch_index
        )

        row_indices, band_indices = np.divmod(order, len(hashes) // batch.num_rows)
        entries = batch.drop_columns("band_hashes").take(row_indices)
        columns = [
            *entries.columns,
            pa.array(band_indices.astype(np.int32)),
            pa.array(hashes[order].view(np.int64)),
        ]
        offsets = np.concatenate(
            [[0], np.flatnonzero(np.diff(range_ids)) + 1, [len(order)]]
        ).astype(np.int32)
        list_arrays = [pa.ListArray.from_arrays(offsets, column) for column in columns]
        names = [*entries.schema.names, "band", "bucket", "range"]
        yield pa.record_batch(
            [*list_arrays, range_ids[offsets[:-1]]], names=names
        ).select(wanted)


def _filter_shared_buckets(packed: pa.Table) -> pa.Table:
    names = packed.drop_columns("range").column_names
    entries = pa.table(
        [packed[name].combine_chunks().flatten() for name in names], names=names
    )
    if packed["range"][0].as_py() < 0:
        return entries
    order = np.argsort(buckets := entries["bucket"].to_numpy())
    equals_next = np.diff(buckets[order]) == 0
    return entries.take(
        order[np.append(equals_next, False) | np.append(False, equals_next)]
    )
