"""Top-k similarity search among the sets that share one token, run locally within a Spark task.

Each set has a ``tail``: the suffix of its tokens that are more frequent than the shared one. The search walks a prefix
tree in which a *node* represents tokens common to all its sets and emits only its smallest candidates. Any better
candidate shares another token and is found under that child node. Pairs are generated in bounded batches, and the task
returns only the top matches of each query.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of pairs, or child node entries, to generate per batch.
STEP_ROWS = 1 << 19

# Cost of processing one child node entry, relative to one pair.
_ENTRY_COST = 2

# Row indices of an entry matrix, which has one column per entry. ``_AT`` is the offset of the set's remaining tail.
_NODE, _SET, _AT = range(3)


def find_top_k_overlaps(
    queries: pa.Table, held: pa.Table, count: int, max_depth: int
) -> pa.Table:
    """Return ``queries`` with ``held``: lists of the top ``count`` candidates in the same ``tile`` and their ``overlap``.

    Both the queries and the candidates (``held``) have ``tile``, ``rep``, ``set_size`` and ``tail``. The overlap counts
    the shared token plus the tokens common to both tails, and ties go to the lowest ``rep``. A node represents at most
    ``max_depth`` tail tokens. If ``queries`` has ``sure_union``, candidates less similar than ``1 / sure_union`` are dropped.
    """
    held = held.sort_by("rep")
    rows = pa.concat_tables(
        (side.select(["tile", "set_size", "tail"]) for side in (queries, held)),
        promote_options="permissive",
    )
    sizes = rows["set_size"].to_numpy().astype(np.int64)
    top_k = np.empty((3, 0), np.int64)
    if len(queries) and len(held):
        for batch in _iter_overlaps(rows, len(queries), count, max_depth):
            top_k = _best(np.hstack([top_k, batch]), sizes, count)
    if "sure_union" in queries.column_names:
        union_bound, (query_idx, candidate_idx, overlap) = (
            queries["sure_union"].fill_null(0).to_numpy(),
            top_k,
        )
        top_k = top_k[
            :,
            (union_bound[query_idx] == 0)
            | (
                overlap * union_bound[query_idx]
                >= sizes[query_idx] + sizes[candidate_idx] - overlap
            ),
        ]
        queries = queries.drop_columns("sure_union")
    matched_idx, starts = np.unique(top_k[0], return_index=True)
    offsets = pa.array(np.append(starts, top_k.shape[1]), pa.int32())
    matches = held.drop_columns(["tile", "tail"]).take(top_k[1] - len(queries))
    matches = matches.append_column("overlap", pa.array(top_k[2], pa.int32()))
    list_arrays = [
        pa.ListArray.from_arrays(offsets, column.combine_chunks())
        for column in matches.columns
    ]
    matched_queries = queries.drop_columns(["tile", "tail"]).take(matched_idx)
    return matched_queries.append_column(
        "held", pa.StructArray.from_arrays(list_arrays, matches.column_names)
    )


def _iter_overlaps(
    rows: pa.Table, num_queries: int, count: int, max_depth: int
) -> Iterator[np.ndarray]:
    """Yield ``(query, candidate, overlap)`` columns. Overlaps are lower bounds; top candidates also get the exact one."""
    tails = rows["tail"].combine_chunks()
    tokens = _dictionary_encode(tails.flatten())
    lengths = tails.value_lengths().to_numpy().astype(np.int64)
    ends = np.cumsum(lengths)
    vocab_size = tokens.max(initial=0) + 1
    prefix_hashes = np.cumsum(
        np.append(
            0, np.random.default_rng(0).integers(-(2**63), 2**63, vocab_size)[tokens]
        )
    )

    def prune_candidates(candidates: np.ndarray) -> np.ndarray:
        """Keep the ``count`` smallest candidates per node and remaining tail, as only those can be top matches."""
        tail_ids = _dictionary_encode(
            prefix_hashes[ends[candidates[_SET]]] - prefix_hashes[candidates[_AT]]
        )
        return candidates[
            :,
            _first_n_per_key_mask(candidates[_NODE] * len(tail_ids) + tail_ids, count),
        ]

    def expand_to_children(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        source_idx, positions = _expand_ranges(
            entries[_AT], ends[entries[_SET]] - entries[_AT]
        )
        return (
            np.stack(
                [
                    entries[_NODE][source_idx] * vocab_size + tokens[positions],
                    entries[_SET][source_idx],
                    positions + 1,
                ]
            ),
            source_idx,
        )

    roots = np.stack(
        [
            _dictionary_encode(rows["tile"].combine_chunks()),
            np.arange(len(rows)),
            ends - lengths,
        ]
    )
    size_order = num_queries + np.argsort(
        rows["set_size"].to_numpy()[num_queries:], kind="stable"
    )
    stack = [(1, roots[:, :num_queries], prune_candidates(roots[:, size_order]))]
    while stack:
        depth, queries, candidates = stack.pop()
        for query_idx, candidate_idx in _iter_pair_batches(
            queries[_NODE],
            queries[_SET],
            candidates[:, _first_n_per_key_mask(candidates[_NODE], count)],
        ):
            yield np.stack([query_idx, candidate_idx, np.full(len(query_idx), depth)])

        (left, source_idx), (right, _) = expand_to_children(
            queries
        ), expand_to_children(candidates)
        node_ids = _dictionary_encode(np.append(left[_NODE], right[_NODE]))
        (left[_NODE], right[_NODE]), num_nodes = (
            np.split(node_ids, [len(source_idx)]),
            node_ids.max(initial=0) + 1,
        )
        is_shared = (_sum_by_node(left, num_nodes) > 0) & (
            _sum_by_node(right, num_nodes) > 0
        )
        left_mask = is_shared[left[_NODE]]
        right_mask = is_shared[right[_NODE]]
        left, source_idx, right = (
            left[:, left_mask],
            source_idx[left_mask],
            right[:, right_mask],
        )
        parent = np.zeros(num_nodes, np.int64)
        num_parents = max(queries[_NODE].max(), candidates[_NODE].max()) + 1
        parent[left[_NODE]] = queries[_NODE][source_idx]

        # Expand a node only if that is cheaper than pairing its entries directly and leaves fewer candidate pairs.
        pruned_right, query_counts = prune_candidates(right), _sum_by_node(
            left, num_nodes
        )
        expansion_sizes = sum(
            _sum_by_node(side, num_nodes, ends[side[_SET]] - side[_AT] + 1)
            for side in (left, pruned_right)
        )
        savings = (
            query_counts * np.maximum(_sum_by_node(right, num_nodes) - count, 0)
            - _ENTRY_COST * expansion_sizes
        )
        remaining_pairs = np.bincount(
            parent, query_counts * _sum_by_node(pruned_right, num_nodes), num_parents
        )
        reduces_pairs = remaining_pairs < _sum_by_node(
            queries, num_parents
        ) * _sum_by_node(candidates, num_parents)
        should_expand = (
            (np.bincount(parent, savings, num_parents) > 0)
            & reduces_pairs
            & (depth <= max_depth)
        )[parent] & is_shared

        is_leaf = ~should_expand[left[_NODE]]
        for entry_idx, candidate_idx in _iter_pair_batches(
            left[_NODE][is_leaf], source_idx[is_leaf], right
        ):
            pair_keys, shared_counts = np.unique(
                entry_idx * len(rows) + candidate_idx, return_counts=True
            )
            yield np.stack(
                [
                    queries[_SET][pair_keys // len(rows)],
                    pair_keys % len(rows),
                    depth + shared_counts,
                ]
            )
        batch_ids = np.where(
            should_expand, np.cumsum(expansion_sizes * should_expand) // STEP_ROWS, -1
        )
        for batch_id in np.unique(batch_ids[should_expand]):
            stack.append(
                (
                    depth + 1,
                    *(
                        side[:, batch_ids[side[_NODE]] == batch_id]
                        for side in (left, pruned_right)
                    ),
                )
            )


def _iter_pair_batches(
    nodes: np.ndarray, query_idx: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each of the sorted ``query_idx`` with the candidates of its node. All pairs of a query are in one batch."""
    candidate_idx = candidates[_SET][np.argsort(candidates[_NODE])]
    node_sizes = _sum_by_node(candidates, nodes.max(initial=0) + 1)
    starts = (np.cumsum(node_sizes) - node_sizes)[nodes]
    lengths = node_sizes[nodes]
    batch_ids = (np.cumsum(lengths) - lengths)[
        np.searchsorted(query_idx, query_idx)
    ] // STEP_ROWS
    for batch in np.split(
        np.arange(len(nodes)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        source_idx, positions = _expand_ranges(starts[batch], lengths[batch])
        yield query_idx[batch][source_idx], candidate_idx[positions]


def _best(pairs: np.ndarray, sizes: np.ndarray, count: int) -> np.ndarray:
    """Return each query's ``count`` most similar candidates, deduplicating pairs by keeping the highest overlap."""
    shape = len(sizes), len(sizes), sizes.max() + 1
    packed = np.sort(np.ravel_multi_index(pairs, shape))
    is_max_overlap = np.diff(packed // shape[2], append=-1) != 0
    query_idx, candidate_idx, overlap = pairs = np.stack(
        np.unravel_index(packed[is_max_overlap], shape)
    )
    order = np.lexsort(
        (-overlap / (sizes[query_idx] + sizes[candidate_idx] - overlap), query_idx)
    )
    return pairs[:, order[_first_n_per_key_mask(query_idx, count)]]


def _first_n_per_key_mask(keys: np.ndarray, count: int) -> np.ndarray:
    order = np.argsort(keys, kind="stable")
    mask = np.ones(len(keys), bool)
    shifted_order = order[count:]
    mask[shifted_order] = keys[shifted_order] != keys[order[: len(shifted_order)]]
    return mask


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and the position for every position in the given ranges."""
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts + lengths - np.cumsum(lengths))[range_idx],
    )


def _sum_by_node(
    entries: np.ndarray, num_nodes: int, weights: np.ndarray | None = None
) -> np.ndarray:
    return np.bincount(entries[_NODE], weights, num_nodes)


def _dictionary_encode(values: pa.Array | np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
