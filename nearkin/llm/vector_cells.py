"""The top level of a cover tree over all data vectors, used to prune the cells that a query has to search."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from nearkin.llm.batches import flatten_lists
from nearkin.llm.dataflow import broadcast_model, stored

# Size of the sample that centres are chosen from: vectors per cell, and a cap on the total number of components.
_CANDIDATES_PER_CELL = 16
_CANDIDATE_COMPONENTS = 1 << 22

# Number of vectors compared against all centres at a time.
_VECTORS_PER_CHUNK = 1 << 10

# Widens the score bound so that rounding errors never prune a cell that should be searched.
_TOLERANCE = 1e-9


def to_point_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    components, offsets = flatten_lists(vectors)
    points = np.zeros((len(vectors), width), np.int64)
    points[np.arange(width) < np.diff(offsets)[:, None]] = components.to_numpy()
    return points


def choose_centres(data: DataFrame, num_cells: int, width: int) -> np.ndarray:
    """Choose up to ``num_cells`` centres by farthest-point sampling. The choice does not affect search results."""
    sample_size = max(
        1, min(num_cells * _CANDIDATES_PER_CELL, _CANDIDATE_COMPONENTS // width)
    )
    sample = (
        data.orderBy(xxhash64("vec_id")).limit(sample_size).select("vector").toArrow()
    )
    points = to_point_matrix(sample["vector"].combine_chunks(), width).astype(
        np.float64
    )
    centre_indices = []
    min_distances = np.full(len(points), np.inf)
    while len(centre_indices) < num_cells and min_distances.any():
        centre_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - points[centre_indices[-1]], axis=1)
        )
    return points[centre_indices]


def assign_cells(
    vectors: DataFrame, centres: np.ndarray, by_distance: bool
) -> DataFrame:
    """Materialize the vectors with their assigned ``cell`` and the ``distance`` to its centre.

    Uses the nearest centre if ``by_distance`` is set, and otherwise the centre with the highest inner product.
    """
    centres_bc = broadcast_model(vectors.sparkSession, centres)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        norm_penalty = (centres_bc.value**2).sum(axis=1) / 2 * by_distance
        for batch, points in _iter_point_chunks(batches, centres_bc.value.shape[1]):
            cell = (points @ centres_bc.value.T - norm_penalty).argmax(axis=1)
            distance = np.linalg.norm(points - centres_bc.value[cell], axis=1)
            yield batch.append_column("cell", pa.array(cell)).append_column(
                "distance", pa.array(distance)
            )

    return stored(
        vectors.mapInArrow(
            assign_batches,
            "vec_id bigint, vector array<bigint>, cell bigint, distance double",
        )
    )


class CellIndex(NamedTuple):
    """The centre and covering radius of each cell of data vectors."""

    centres: np.ndarray
    radii: np.ndarray

    def within_reach(self, queries: DataFrame) -> DataFrame:
        """Return the ``(block, cell)`` pairs where some ``vector`` in the block could score at least its ``floor``."""
        index_bc = broadcast_model(queries.sparkSession, self)

        def find_candidate_cells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            centres, radii = index_bc.value
            radii = radii + _TOLERANCE * (radii + np.linalg.norm(centres, axis=1))
            for batch, points in _iter_point_chunks(batches, centres.shape[1]):
                upper_bounds = points @ centres.T + np.outer(
                    np.linalg.norm(points, axis=1), radii
                )
                rows, cells = np.nonzero(
                    upper_bounds
                    >= batch["floor"].fill_null(-np.inf).to_numpy()[:, None]
                )
                blocks, cells = np.divmod(
                    np.unique(batch["block"].to_numpy()[rows] * len(radii) + cells),
                    len(radii),
                )
                yield pa.record_batch({"block": blocks, "cell": cells})

        return (
            queries.select("block", "vector", "floor")
            .mapInArrow(find_candidate_cells, "block bigint, cell bigint")
            .distinct()
        )


def _iter_point_chunks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_PER_CHUNK):
            chunk = batch[start : start + _VECTORS_PER_CHUNK]
            yield chunk, to_point_matrix(chunk["vector"], width).astype(np.float64)
