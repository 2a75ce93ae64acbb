"""Near-duplicate detection with SimHash (Charikar 2002), using a self-join on a binary trie.

The distinct fingerprints form a trie. Node pairs are traversed top-down and pruned once the Hamming distance
between their prefixes exceeds a budget. Near the root, where nodes are too large for one task, the traversal
runs as a series of joins; below that, tasks finish it locally for pairs of small subtries. Skew is handled by
splitting dense regions at a greater depth.

For any two close fingerprints, one 32-bit half contains at most half of the differing bits. The trie is therefore
traversed twice, once with each half first. The leading half gets a smaller budget, which prunes far more node pairs.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    transform,
    translate,
    when,
    xxhash64,
)

from nearkin.llm.batches import lengths_to_offsets, sum_segments, flatten_lists
from nearkin.llm.dataflow import (
    join_by_size,
    prepare_document_texts,
    deduplicate_by_id,
    stored,
    exclude_documents,
)
from nearkin.operators.components import label_components
from nearkin.operators.skew import skew_safe_join, get_parallelism, add_column_suffix

# A node pair is traversed within a single task once both nodes have at most this many fingerprints.
SUBTRIE_SIZE = 1 << 13

_BITS_PER_JOIN = 4


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``(doc_id, fingerprint)``, where each bit is a strict majority vote over the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased; repeated shingles count once per occurrence. A text
    shorter than ``shingle_words`` forms a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = prepare_document_texts(docs).select(
        "doc_id", regexp_extract_all(lowercased, lit(r"\S+"), 0).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - shingle_words + 1, lit(1)))
    hashes = transform(
        starts,
        lambda start: xxhash64(array_join(F.slice("words", start, shingle_words), " ")),
    )
    shingles = words.select("doc_id", when(size("words") > 0, hashes).alias("hashes"))
    return shingles.mapInArrow(
        _compute_simhash_batches, "doc_id bigint, fingerprint bigint"
    )


def find_close_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return all ``(low, high)`` fingerprint pairs within Hamming distance ``max_distance``.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values.
    """
    if max_distance < 0:
        raise ValueError("the distance must not be negative")
    # The second trie finds the pairs that exceed the first trie's budget for its leading half.
    half_budgets = [max_distance // 2, max(0, max_distance - max_distance // 2 - 1)]
    trie_keys = array("fingerprint", _swap_halves(col("fingerprint")))
    keys = fingerprints.select(posexplode(trie_keys).alias("trie", "key"))
    frontier = fingerprints.sparkSession.range(2).selectExpr(
        "int(id) AS trie", "0L AS parent_a", "0L AS parent_b"
    )

    subtrie_pairs = []
    for depth in range(_BITS_PER_JOIN, 65, _BITS_PER_JOIN):
        node_keys = keys.withColumn("node", shiftrightunsigned("key", 64 - depth))
        budget = lit(half_budgets)[col("trie")] if depth <= 32 else lit(max_distance)
        pairs = stored(
            _expand_child_pairs(frontier, node_keys).where(col("errors") <= budget)
        )
        is_small = greatest("count_a", "count_b") <= SUBTRIE_SIZE
        subtrie_pairs.append(
            _with_keys(pairs.where(is_small), node_keys).withColumn("depth", lit(depth))
        )
        frontier = pairs.where(~is_small).selectExpr(
            "trie", "node_a AS parent_a", "node_b AS parent_b"
        )
        if frontier.isEmpty():
            break

    candidates = reduce(DataFrame.union, subtrie_pairs)
    matches = candidates.repartition(
        get_parallelism(candidates.sparkSession), "trie", "node_a", "node_b"
    ).mapInArrow(
        partial(_join_subtries, half_budgets=half_budgets, max_distance=max_distance),
        "trie int, a bigint, b bigint",
    )
    a, b = (
        when(col("trie") == 0, col(side)).otherwise(_swap_halves(col(side)))
        for side in "ab"
    )
    return matches.select(
        least(a, b).alias("low"), greatest(a, b).alias("high")
    ).distinct()


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components of close fingerprints.

    Returns ``(doc_id, fingerprint, component_id)``, where ``component_id`` is the component's lowest document id.

    Fingerprints are deduplicated before the trie is built. Null and blank texts have fingerprint 0 and are
    grouped like any other. Rows with a null id are dropped, and duplicate ids keep the maximum text. Other
    columns are ignored; empty input gives an empty result.
    """
    fingerprints = stored(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    labels = label_components(
        find_close_fingerprint_pairs(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "label")
    labeled = distinct_fingerprints.join(labels, "fingerprint", "left").withColumn(
        "label", coalesce("label", "fingerprint")
    )
    component_ids = labeled.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    components = stored(
        skew_safe_join(labeled, component_ids, "label").select(
            "fingerprint", "component_id"
        )
    )
    return join_by_size(fingerprints, components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the lowest-id document in each group from :func:`group_near_duplicates`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    return exclude_documents(docs, groups.where("doc_id != component_id"))


def _swap_halves(value: Column) -> Column:
    return shiftleft(value, 32).bitwiseOR(shiftrightunsigned(value, 32))


def _expand_child_pairs(frontier: DataFrame, node_keys: DataFrame) -> DataFrame:
    """Expand each ``frontier`` pair into its child node pairs, with their key counts and prefix Hamming distance."""
    nodes = (
        node_keys.groupBy("trie", "node")
        .count()
        .withColumn("parent", shiftrightunsigned("node", _BITS_PER_JOIN))
    )
    return (
        frontier.join(add_column_suffix(nodes, "_a", ["trie"]), ["trie", "parent_a"])
        .join(add_column_suffix(nodes, "_b", ["trie"]), ["trie", "parent_b"])
        .where("parent_a != parent_b OR node_a <= node_b")
        .selectExpr(
            "trie",
            "node_a",
            "node_b",
            "count_a",
            "count_b",
            "bit_count(node_a ^ node_b) AS errors",
        )
    )


def _with_keys(pairs: DataFrame, node_keys: DataFrame) -> DataFrame:
    """Attach the keys of both subtries to each pair of small nodes."""
    paired_nodes = pairs.selectExpr(
        "trie", "explode(array(node_a, node_b)) AS node"
    ).distinct()
    subtrie_keys = skew_safe_join(
        node_keys, paired_nodes, ["trie", "node"], "left_semi"
    )
    subtries = subtrie_keys.groupBy("trie", "node").agg(
        collect_list("key").alias("keys")
    )
    with_keys_a = pairs.join(
        add_column_suffix(subtries, "_a", ["trie"]), ["trie", "node_a"]
    )
    return with_keys_a.join(
        add_column_suffix(subtries, "_b", ["trie"]), ["trie", "node_b"]
    )


def _compute_simhash_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, offsets = flatten_lists(batch["hashes"])
        hash_bytes = (
            hashes.to_numpy()
            .astype("<i8", copy=False)
            .view(np.uint8)
            .reshape(-1, 8)
            .T.copy()
        )
        fingerprints = np.zeros(len(batch), np.uint64)
        for bit in range(64):
            votes = sum_segments((hash_bytes[bit // 8] >> bit % 8) & 1, offsets)
            fingerprints[2 * votes > np.diff(offsets)] |= np.uint64(1 << bit)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": fingerprints.view(np.int64)}
        )


def _join_subtries(
    batches: Iterator[pa.RecordBatch], half_budgets: list[int], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = batch.select(["trie", "depth", "errors"]).to_pylist()
        for pair, *subtries in zip(
            pairs, batch["keys_a"], batch["keys_b"], strict=True
        ):
            a, b = (
                np.sort(keys.values.to_numpy().view(np.uint64)) for keys in subtries
            )
            # A prefix distance of zero means the node is paired with itself.
            keys = np.concatenate([a, b]) if pair["errors"] else a
            root = np.array(
                [[0], [len(a)], [len(keys) - len(b)], [len(keys)], [pair["errors"]]]
            )
            budgets = [half_budgets[pair["trie"]]] * 32 + [max_distance] * 32
            matches = keys[
                _traverse_node_pairs(keys, root, pair["depth"], budgets)
            ].view(np.int64)
            yield pa.record_batch(
                {
                    "trie": np.full(matches.shape[1], pair["trie"], np.int32),
                    "a": matches[0],
                    "b": matches[1],
                }
            )


def _traverse_node_pairs(
    keys: np.ndarray, frontier: np.ndarray, depth: int, budgets: list[int]
) -> np.ndarray:
    """Traverse node pairs breadth-first and return the index pairs of keys within the distance budget.

    A node is a sorted range of ``keys``. Each column of ``frontier`` holds the start and stop indices of two nodes
    and their prefix Hamming distance; ``budgets[d]`` is the maximum distance up to and including bit ``d``.
    """
    matches = [np.empty((2, 0), np.int64)]
    while True:
        start_a, stop_a, start_b, stop_b, _ = frontier
        is_leaf_pair = (stop_a - start_a == 1) & (stop_b - start_b == 1)
        leaf_indices = np.stack([start_a[is_leaf_pair], start_b[is_leaf_pair]])
        distance = np.bitwise_count(keys[leaf_indices[0]] ^ keys[leaf_indices[1]])
        matches.append(leaf_indices[:, (distance > 0) & (distance <= budgets[-1])])
        if is_leaf_pair.all():
            return np.hstack(matches)

        start_a, stop_a, start_b, stop_b, errors = frontier[:, ~is_leaf_pair]
        cum_zeros = lengths_to_offsets(
            (keys >> np.uint64(63 - depth)) & np.uint64(1) == 0
        )
        split_a = start_a + cum_zeros[stop_a] - cum_zeros[start_a]
        split_b = start_b + cum_zeros[stop_b] - cum_zeros[start_b]
        children = np.hstack(
            [
                np.stack([start_a, split_a, start_b, split_b, errors]),
                np.stack([split_a, stop_a, split_b, stop_b, errors]),
                np.stack([start_a, split_a, split_b, stop_b, errors + 1]),
                np.stack([split_a, stop_a, start_b, split_b, errors + 1])[
                    :, start_a != start_b
                ],
            ]
        )
        start_a, stop_a, start_b, stop_b, errors = children
        frontier = children[
            :, (start_a < stop_a) & (start_b < stop_b) & (errors <= budgets[depth])
        ]
        depth += 1
