"""Compact shuffle encoding for bucket entries: about six bytes each, a third of their size as rows.

A *mark* encodes a ``(key, member)`` entry within its key's ``shard`` as one integer, packing a short fingerprint
of the key with the high bits of the member. Different entries can collide on a mark, so marks only identify
candidates, which must be verified against the actual sets. Marks are shuffled as sorted, delta-encoded runs.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnull,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
)

# Pickle this module's helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# With this many marks per shard, about one key in a thousand has a fingerprint collision.
SHARD_MARKS = 1 << 18
PRINT_BITS = 28
MEMBER_BITS = 30

# Number of marks buffered before they are split into runs, and number of shards per task.
_GATHERED_MARKS = 1 << 20
_SHARDS_PER_TASK = 4

_MARKS = "shard int, mark bigint"
_RUNS = "shard int, lot int, run binary"


def shard_for_key(shards: int) -> Column:
    """Return the shard index of the 64-bit hash ``key``, splitting the hash space into equal ascending ranges."""
    return expr(f"int(shiftright((shiftright(key, 32) + {1 << 31}L) * {shards}, 32))")


def key_fingerprint(key: Column) -> Column:
    return key.bitwiseAND((1 << PRINT_BITS) - 1)


def truncate_member_hash(member: Column) -> Column:
    """Keep only the high bits of a 64-bit hash that fit in a mark. The result is never zero."""
    return shiftleft(
        greatest(shiftrightunsigned(member, 64 - MEMBER_BITS), lit(1)), 64 - MEMBER_BITS
    )


def marks(entries: DataFrame, shards: int) -> DataFrame:
    """Encode ``(key, member)`` entries as ``(shard, mark)``. A null member is encoded as zero."""
    member_bits = when(isnull("member"), 0).otherwise(
        shiftrightunsigned(truncate_member_hash(col("member")), 64 - MEMBER_BITS)
    )
    mark = shiftleft(key_fingerprint(col("key")), MEMBER_BITS) + member_bits
    return entries.select(shard_for_key(shards).alias("shard"), mark.alias("mark"))


def unpack_mark() -> tuple[Column, Column]:
    """Decode ``mark`` into the key fingerprint ``print`` and the truncated ``member`` hash."""
    return shiftright("mark", MEMBER_BITS).alias("print"), shiftleft(
        "mark", 64 - MEMBER_BITS
    ).alias("member")


def repartition_by_shard(rows: DataFrame, shards: int) -> DataFrame:
    """Repartition ``(shard, mark)`` rows so that each shard is in a single partition."""
    return _shuffle_runs(rows.mapInArrow(_pack_runs, _RUNS), shards).mapInArrow(
        _unpack_runs, _MARKS
    )


def find_repeated_marks(
    rows: DataFrame, shards: int, min_count: int, ignored_bits: int = 0
) -> DataFrame:
    """Return the ``(shard, mark)`` rows that occur at least ``min_count`` times, ignoring the low ``ignored_bits`` bits.

    ``min_count`` occurrences are enough to qualify, so each task sends any overflow to its own ``lot`` to avoid hot-key skew.
    ``rows`` must be read directly from files: a retried task has to see the same batches as its first attempt.
    """

    def filter_repeated(runs: pa.Table) -> pa.Table:
        sorted_marks = np.sort(
            np.concatenate([_delta_decode(run) for run in runs["run"].to_pylist()])
        )
        if runs["lot"][0].as_py() == 0:
            counts = np.unique(sorted_marks >> ignored_bits, return_counts=True)[1]
            sorted_marks = sorted_marks[np.repeat(counts >= min_count, counts)]
        return pa.table(_run_to_record_batch(runs["shard"][0].as_py(), sorted_marks))

    runs = rows.mapInArrow(
        partial(_pack_runs, enough=min_count, ignored_bits=ignored_bits), _RUNS
    )
    return (
        _shuffle_runs(runs, shards)
        .groupBy("shard", "lot")
        .applyInArrow(filter_repeated, _MARKS)
    )


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine record batches into tables of at least ``min_rows`` rows. The last table may be smaller."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _shuffle_runs(runs: DataFrame, shards: int) -> DataFrame:
    parallelism = runs.sparkSession.sparkContext.defaultParallelism
    return runs.repartition(
        max(min(parallelism, shards), shards // _SHARDS_PER_TASK), "shard", "lot"
    )


def _pack_runs(
    batches: Iterator[pa.RecordBatch], enough: int = 0, ignored_bits: int = 0
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"shard": pa.int32(), "lot": pa.int32(), "run": pa.binary()})
    overflow_salt = TaskContext.get().partitionId() + 1
    for table in coalesce_batches(batches, _GATHERED_MARKS):
        table, runs = table.sort_by("shard"), []
        shard_ids, offsets = np.unique(table["shard"].to_numpy(), return_index=True)
        for shard, run in zip(
            shard_ids.tolist(),
            np.split(table["mark"].to_numpy(), offsets[1:]),
            strict=True,
        ):
            run, is_overflow = np.sort(run), np.zeros(len(run), bool)
            if enough:
                is_overflow[enough:] = (
                    run[enough:] ^ run[:-enough]
                ) >> ignored_bits == 0
            salted_runs = (0, run[~is_overflow]), (overflow_salt, run[is_overflow])
            runs += [
                {"shard": shard, "lot": salt, "run": _delta_encode(values)}
                for salt, values in salted_runs
                if len(values)
            ]
        yield pa.RecordBatch.from_pylist(runs, schema)


def _unpack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def decode_runs() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, run in zip(batch["shard"], batch["run"], strict=True):
                yield _run_to_record_batch(shard.as_py(), _delta_decode(run.as_py()))

    for table in coalesce_batches(decode_runs(), SHARD_MARKS):
        yield from table.combine_chunks().to_batches()


def _run_to_record_batch(shard: int, run: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"shard": np.full(len(run), shard, np.int32), "mark": run})


def _delta_encode(run: np.ndarray) -> bytes:
    """Delta-encode a run and transpose its bytes, grouping the leading zeros for better shuffle compression."""
    return np.diff(run, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def _delta_decode(run: bytes) -> np.ndarray:
    return np.cumsum(
        np.frombuffer(run, np.uint8).reshape(8, -1).T.flatten().view(np.int64)
    )
