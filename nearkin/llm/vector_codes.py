"""Compress integer vectors to one byte per subvector with product quantization (Jégou, Douze and Schmid 2011).

Each subspace has a codebook, fitted to all vectors with Lloyd's algorithm. In each iteration, every task assigns its
vectors to centroids with :mod:`nearkin.llm.box_trees` and emits one partial sum per codebook component. Vectors are
never shuffled, and only codebook-sized data is broadcast or collected to the driver.

Input rows have an integer ``vec_id`` and an integer array ``vector``; other columns are ignored. Rows with a null
id, vector or component are dropped, and duplicate ids keep the greatest vector. All vectors, including empty ones,
are zero-padded to the length of the longest, rounded up to a multiple of the number of subvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, forall, size

from nearkin.llm.batches import pack_binary, flatten_lists
from nearkin.llm.box_trees import KDTree, assign_nearest_centroids
from nearkin.llm.dataflow import deduplicate_by_id, stored

# Approximate number of components that a task indexes in k-d trees at a time.
BLOCK_COMPONENTS = 1 << 21

# Maximum number of components across all codebooks (64 MB).
CODEBOOK_COMPONENTS = 1 << 23

LARGEST_ERROR = (1 << 63) - 1


def prepare_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the valid, deduplicated rows with all their columns, materialized for repeated passes."""
    casts = {
        "vec_id": col("vec_id").cast("bigint"),
        "vector": col("vector").cast("array<bigint>"),
    }
    non_null_vectors = stored(
        vectors.withColumns(casts).where(forall("vector", lambda x: x.isNotNull()))
    )
    return deduplicate_by_id(non_null_vectors, "vec_id", "vector")


def fit_codebooks(
    valid_vectors: DataFrame, parts: int = 16, entries: int = 64, iterations: int = 2
) -> np.ndarray:
    """Fit codebooks, indexed by subspace, centroid and component, to the output of :func:`prepare_valid_vectors`.

    Centroids are initialized from the vectors with the lowest ids, so fewer rows than ``entries`` give fewer
    centroids, and empty input gives none. Each iteration moves every centroid to the mean of its assigned
    subvectors, rounded down; the centroid of an empty cluster is unchanged.
    """
    if parts < 1 or not 1 <= entries <= 256 or iterations < 0:
        raise ValueError(
            "there have to be parts, from 1 to 256 entries, and no negative number of iterations"
        )
    width = max(
        1, -(-(valid_vectors.agg(F.max(size("vector"))).first()[0] or 0) // parts)
    )
    if parts * entries * width > CODEBOOK_COMPONENTS:
        raise ValueError(
            f"codebooks for vectors of {parts * width} components would be too large"
        )
    seed_vectors = (
        valid_vectors.orderBy("vec_id")
        .limit(entries)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    codebooks = _cut(seed_vectors, parts, width).copy()

    for _ in range(iterations if codebooks.size else 0):
        codebooks_bc = valid_vectors.sparkSession.sparkContext.broadcast(codebooks)
        sum_partition = partial(
            _sum_by_centroid, codebooks=codebooks_bc, block=BLOCK_COMPONENTS
        )
        partial_sums = valid_vectors.select("vector").mapInArrow(
            sum_partition, "cell bigint, parts bigint, total decimal(38)"
        )
        sums = partial_sums.groupBy("cell").agg(
            F.sum("parts").alias("parts"), F.sum("total").alias("total")
        )
        means = sums.selectExpr(
            "cell", "(total - pmod(total, parts)) div parts AS mean"
        ).toArrow()
        codebooks_bc.destroy()
        codebooks.put(means["cell"].to_numpy(), means["mean"].to_numpy())
    return codebooks


def encode(valid_vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Return ``(vec_id, code, error)``, where ``code`` holds each subvector's nearest centroid index as a byte.

    Ties go to the lowest index. ``error`` is the squared reconstruction error, capped at the maximum long value.
    The job fails if a vector is longer than the codebooks cover, or on any vector if the codebooks are empty.
    """
    codebooks_bc = valid_vectors.sparkSession.sparkContext.broadcast(codebooks)
    encode_partition = partial(
        _encode_batches, codebooks=codebooks_bc, block=BLOCK_COMPONENTS
    )
    return valid_vectors.select("vec_id", "vector").mapInArrow(
        encode_partition, "vec_id bigint, code binary, error bigint"
    )


def decode(codes: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add the ``vector`` reconstructed from each ``code`` to the output of :func:`encode`."""
    codebooks_bc = codes.sparkSession.sparkContext.broadcast(codebooks)

    @arrow_udf("array<bigint>")
    def reconstruct_vectors(packed_codes: pa.Array) -> pa.Array:
        parts, _, width = codebooks_bc.value.shape
        centroid_indices = np.frombuffer(
            b"".join(packed_codes.to_pylist()), np.uint8
        ).reshape(-1, parts)
        components = codebooks_bc.value[np.arange(parts), centroid_indices].ravel()
        return pa.FixedSizeListArray.from_arrays(components, parts * width).cast(
            pa.list_(pa.int64())
        )

    return codes.withColumn("vector", reconstruct_vectors("code"))


def _cut(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """Zero-pad the vectors and split them into subvectors, returning shape ``(parts, len(vectors), width)``."""
    components, offsets = flatten_lists(vectors)
    padded = np.zeros((len(vectors), parts * width), np.int64)
    padded[np.arange(parts * width) < np.diff(offsets)[:, None]] = components.to_numpy()
    return padded.reshape(len(vectors), parts, width).swapaxes(0, 1)


def _iter_subvector_blocks(
    batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, block_components: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield blocks of rows with their subvectors and the codebooks, cast to a dtype in which no distance overflows."""
    parts, entries, width = codebooks.shape
    rows_per_block, pending_batches = max(1, block_components // (parts * width)), []

    def build_block() -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        rows = pa.concat_batches(pending_batches)
        subvectors = _cut(rows["vector"], parts, width)
        max_abs = max(
            max(-int(values.min()), int(values.max()))
            for values in (subvectors, codebooks)
        )
        dtype = (
            np.int64
            if (2 * max_abs + 1) ** 2 * width * max(parts, entries) < 1 << 63
            else object
        )
        return rows, subvectors.astype(dtype), codebooks.astype(dtype)

    for batch in batches:
        for start in range(0, len(batch), rows_per_block):
            pending_batches.append(batch[start : start + rows_per_block])
            if sum(map(len, pending_batches)) >= rows_per_block:
                yield build_block()
                pending_batches = []
    if pending_batches:
        yield build_block()


def _sum_by_centroid(
    batches: Iterator[pa.RecordBatch], codebooks: Broadcast, block: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(codebooks.value.shape, np.int64)
    sums = np.zeros(codebooks.value.shape, object)
    for _, subvectors, typed_codebooks in _iter_subvector_blocks(
        batches, codebooks.value, block
    ):
        for subspace, (points, codebook) in enumerate(
            zip(subvectors, typed_codebooks, strict=True)
        ):
            cluster_sizes, cluster_sums = assign_nearest_centroids(
                KDTree(points), codebook
            ).totals(len(codebook))
            counts[subspace] += cluster_sizes[:, None]
            sums[subspace] += cluster_sums.astype(object)
    flat_indices = np.flatnonzero(counts)
    totals = pa.array(sums.take(flat_indices).tolist(), pa.decimal128(38))
    yield pa.record_batch(
        {"cell": flat_indices, "parts": counts.take(flat_indices), "total": totals}
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], codebooks: Broadcast, block: int
) -> Iterator[pa.RecordBatch]:
    for rows, subvectors, typed_codebooks in _iter_subvector_blocks(
        batches, codebooks.value, block
    ):
        codes = np.array(
            [
                assign_nearest_centroids(KDTree(points), codebook).entries()
                for points, codebook in zip(subvectors, typed_codebooks, strict=True)
            ]
        )
        errors = (
            (
                (
                    subvectors
                    - np.take_along_axis(typed_codebooks, codes[:, :, None], axis=1)
                )
                ** 2
            )
            .sum(axis=2)
            .sum(axis=0)
        )
        packed_codes = pack_binary(
            codes.T.astype(np.uint8).ravel(), np.arange(len(rows) + 1) * len(subvectors)
        )
        clamped_errors = np.minimum(errors, LARGEST_ERROR).astype(np.int64)
        yield pa.record_batch(
            {"vec_id": rows["vec_id"], "code": packed_codes, "error": clamped_errors}
        )
