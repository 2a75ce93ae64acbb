"""Exact top-k inner product search, using cover trees over both the queries and the data.

The data is partitioned into the cells of a shared top level, and each query is assigned to the cell whose centre scores
highest. Large cells are split into blocks by a hash of the id, so duplicate vectors spread evenly, and each block gets
a tree. A task holds one query tree and streams through data trees, using the scores from each to prune the next.

Each query block first searches its own cells. That gives each query a k-th best score, and other cells are shuffled to
the block only if the upper bound from their covering radius reaches that score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from nearkin.llm.batches import to_list_array, lengths_to_offsets
from nearkin.llm.cover_tree import CoverTree, TopKSearch, build
from nearkin.llm.dataflow import join_by_size, deduplicate_by_id, stored
from nearkin.llm.vector_cells import (
    CellIndex,
    to_point_matrix,
    choose_centres,
    assign_cells,
)
from nearkin.operators.skew import get_parallelism

# Target number of vectors per tree, reduced if their total number of components would exceed the cap.
BLOCK_VECTORS = 1 << 13
BLOCK_COMPONENTS = 1 << 20

# The number of cells is capped because their centres are broadcast and their sizes are collected to the driver.
MAX_CELLS = 1 << 10

_TREE = ", ".join(
    f"{name} array<{'double' if name == 'radius' else 'bigint'}>"
    for name in CoverTree._fields
)


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component; null if the vector or a component is null or not finite."""
    doubles = vector.cast("array<double>")
    all_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def find_top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, skip_own_id: bool = True
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` data rows, or all if there are fewer.

    Both inputs have an integer ``vec_id`` and an integer array ``vector``; other columns are ignored. Ties
    go to the lower id. With ``skip_own_id``, a query never matches the data row with the same id.

    Rows with a null id, vector or component are dropped, and duplicate ids keep the greatest vector.
    Shorter vectors, including empty ones, are zero-padded. Scores are clamped to the range of a long.
    If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, data = _prepare_valid_vectors(queries), _prepare_valid_vectors(data)
    shapes = [
        df.agg(F.count("*"), F.max(F.size("vector"))).first() for df in (queries, data)
    ]
    width = max(1, *(size or 0 for _, size in shapes))
    vectors_per_block = max(1, min(BLOCK_VECTORS, BLOCK_COMPONENTS // width))
    if not all(count for count, _ in shapes):
        return data.sparkSession.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score bigint"
        )
    num_cells = max(
        math.ceil(shapes[1][0] / vectors_per_block),
        data.sparkSession.sparkContext.defaultParallelism,
    )
    centres = choose_centres(data, min(num_cells, MAX_CELLS), width)
    queries, data = assign_cells(queries, centres, by_distance=False), assign_cells(
        data, centres, by_distance=True
    )
    (query_counts, _), (data_counts, radii) = (
        _collect_counts_and_radii(df, len(centres)) for df in (queries, data)
    )
    # A data block lies within one cell. Queries from small cells share a block, so the data is shuffled to them once.
    queries = queries.withColumn(
        "block", floor(_assign_cell_slot(query_counts) / vectors_per_block)
    )
    data = data.withColumn(
        "block", _assign_cell_slot(np.ceil(data_counts / vectors_per_block))
    )
    search = partial(
        _search_cells, queries, data, width=width, k=k, skip_own_id=skip_own_id
    )

    own_cells = stored(queries.select("block", "cell").distinct())
    initial_top_k = stored(_rank_top_k(search(own_cells), k))
    # A score that was clamped to the minimum is not a valid lower bound.
    lower_bounds = initial_top_k.where(
        f"rank = {k} AND score > {1 - (1 << 63)}L"
    ).selectExpr("query_id", "double(score) AS floor")
    candidate_cells = CellIndex(centres, radii).within_reach(
        queries.join(lower_bounds, expr("vec_id = query_id"), "left")
    )
    return _rank_top_k(
        initial_top_k.drop("rank").union(
            search(
                stored(candidate_cells.join(own_cells, ["block", "cell"], "left_anti"))
            )
        ),
        k,
    )


def _prepare_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    return stored(deduplicate_by_id(typed_vectors, "vec_id", "vector")).where(
        forall("vector", lambda x: x.isNotNull())
    )


def _collect_counts_and_radii(vectors: DataFrame, num_cells: int) -> list[np.ndarray]:
    cell_stats = vectors.groupBy("cell").agg(F.count("*"), F.max("distance")).toArrow()
    return [
        np.bincount(cell_stats[0].to_numpy(), column.to_numpy(), num_cells)
        for column in cell_stats.columns[1:]
    ]


def _assign_cell_slot(places: np.ndarray) -> Column:
    """Hash each row's id to one of its cell's ``places[cell]`` slots, numbered consecutively across all cells."""
    offsets = lit(lengths_to_offsets(places.astype(np.int64)))
    cell = col("cell").cast("int")
    return offsets[cell] + pmod(xxhash64("vec_id"), offsets[cell + 1] - offsets[cell])


def _build_trees(vectors: DataFrame, width: int) -> DataFrame:
    """Build a cover tree for each block, serialized as one row of array columns."""

    def build_block_tree(block: pa.Table) -> pa.Table:
        tree = build(
            block["vec_id"].to_numpy(),
            to_point_matrix(block["vector"].combine_chunks(), width),
        )
        arrays = {
            name: to_list_array(array.ravel(), np.array([0, array.size]))
            for name, array in tree._asdict().items()
        }
        return pa.table({"block": block["block"][:1], **arrays})

    return vectors.groupBy("block").applyInArrow(
        build_block_tree, f"block bigint, {_TREE}"
    )


def _search_cells(
    queries: DataFrame,
    data: DataFrame,
    visits: DataFrame,
    width: int,
    k: int,
    skip_own_id: bool,
) -> DataFrame:
    """Find matches for each query ``block`` and data ``cell`` pair in ``visits``.

    When there are few query blocks, each is salted with a ``lane`` to increase parallelism.
    """
    num_partitions = get_parallelism(visits.sparkSession)
    query_blocks = visits.select("block").distinct()
    num_lanes = math.ceil(4 * num_partitions / max(1, query_blocks.count()))
    block_pairs = visits.toDF("query_block", "cell").join(
        data.select("block", "cell").distinct(), "cell"
    )
    block_pairs = stored(
        block_pairs.selectExpr("query_block", f"block % {num_lanes} AS lane", "block")
    )
    query_routes = block_pairs.selectExpr(
        "query_block", "lane", "query_block AS block"
    ).distinct()

    def build_routed_trees(
        vectors: DataFrame, routes: DataFrame, is_data: bool
    ) -> DataFrame:
        trees = _build_trees(
            vectors.join(routes.select("block").distinct(), "block", "left_semi"), width
        )
        return (
            join_by_size(trees, routes, "block")
            .drop("block")
            .withColumn("is_data", lit(is_data))
        )

    routed_trees = build_routed_trees(queries, query_routes, False).unionByName(
        build_routed_trees(data, block_pairs, True)
    )
    sorted_trees = routed_trees.repartition(
        num_partitions, "query_block", "lane"
    ).sortWithinPartitions("query_block", "lane", "is_data")
    search_partition = partial(_search_partitions, k=k, skip_own_id=skip_own_id)
    return sorted_trees.mapInArrow(
        search_partition, "query_id bigint, vec_id bigint, score bigint"
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _search_partitions(
    batches: Iterator[pa.RecordBatch], k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    """Search each ``(query_block, lane)`` group. Its rows must be contiguous: the query tree, then the data trees."""
    rows = (row for batch in batches for row in batch.to_struct_array())
    for _, lane_rows in groupby(
        rows, lambda row: (row["query_block"].as_py(), row["lane"].as_py())
    ):
        search = TopKSearch(_deserialize_tree(next(lane_rows)), k, skip_own_id)
        for row in lane_rows:
            search.meet(_deserialize_tree(row))
        yield pa.record_batch(
            list(search.matches()), names=["query_id", "vec_id", "score"]
        )


def _deserialize_tree(row: pa.StructScalar) -> CoverTree:
    tree = CoverTree(*(row[name].values.to_numpy() for name in CoverTree._fields))
    return tree._replace(points=tree.points.reshape(len(tree.ids), -1))
