"""Subword classes and a bigram model of each subword's probability within its class, given the previous subword.

A *symbol* is a subword id or the end-of-text marker, which is numbered after the last id. Every bigram in the corpus
is counted and contributes to the probabilities, with Witten-Bell smoothing (Witten and Bell 1991). The most frequent
bigrams are kept in memory and shipped with the model. Any that do not fit stay in a table and are joined to the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from nearkin.llm.batches import LARGE_BATCH_BYTES, split_batches, unpack_binary
from nearkin.llm.dataflow import broadcast_model, stored

# Corpus ids are stored in 16 bits, so a bigram packs into 32.
ID_TYPE = "<u2"

# Maximum number of bigrams a model keeps in memory (32 MB).
HELD_PAIRS = 1 << 22

# In-memory bigrams are looked up in a 2^22-slot hash table, falling back to binary search on collisions.
# The factor is the hash multiplier.
SLOT_BITS = 22
_SLOT_FACTOR = 1640531527


class BigramModel(NamedTuple):
    tokens: int
    class_of_symbol: np.ndarray
    # Natural logs of each symbol's unigram weight, each bigram's gain over that weight, and the normalizer for each
    # (previous symbol, class).
    weights: np.ndarray
    pairs: np.ndarray
    gains: np.ndarray
    totals: np.ndarray
    # Materialized ``(pair, gain)`` rows for the rare bigrams that do not fit in memory, if any.
    rest: DataFrame | None = None

    def shares(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that computes the within-class log probability of each stream symbol after the first.

        The result excludes the gains of the bigrams in ``rest``; :func:`sum_rare_bigram_gains` computes those.
        """
        entries = np.empty(len(self.pairs), [("pair", np.uint32), ("gain", np.float32)])
        entries["pair"], entries["gain"] = self.pairs, self.gains
        slots, first_indices = np.unique(_hash_to_slots(self.pairs), return_index=True)
        hash_table = np.zeros(1 << SLOT_BITS, entries.dtype)
        hash_table[slots], overflow = entries[first_indices], np.delete(
            entries, first_indices
        )
        overflow_pairs, overflow_gains = (
            overflow[name][np.argsort(overflow["pair"])] for name in ("pair", "gain")
        )

        def compute_log_probs(stream: np.ndarray) -> np.ndarray:
            pairs = _pack_bigrams(stream)
            next_symbols = stream[1:].astype(np.intp)
            slot_entries = hash_table.take(_hash_to_slots(pairs))
            gains = slot_entries["gain"]
            misses = np.flatnonzero(slot_entries["pair"] != pairs)
            indices, is_found = _search_sorted(overflow_pairs, pairs[misses])
            gains[misses] = 0
            gains[misses[is_found]] = overflow_gains[indices[is_found]]
            cells = stream[:-1] * np.intp(
                self.totals.shape[1]
            ) + self.class_of_symbol.take(next_symbols)
            return gains + self.weights.take(next_symbols) - self.totals.take(cells)

        return compute_log_probs


def build_symbol_stream(texts: pa.Array, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ids into one stream with the end-of-text symbol around each text, and return it with per-text offsets.

    At position ``i``, ``stream[i]`` is the context and ``stream[i + 1]`` is the prediction target.
    """
    ids, offsets = unpack_binary(texts, ID_TYPE)
    return np.insert(ids, offsets, symbols - 1), offsets + np.arange(len(offsets))


def fit_bigram_model(texts: DataFrame, symbols: int, classes: int) -> BigramModel:
    """Fit a bigram model on the ``ids`` column.

    The data collected to the driver is bounded by ``symbols``, ``classes`` and ``HELD_PAIRS``. In-memory bigrams are
    sorted by descending frequency. Only they are used to cluster the symbols; any clustering gives a valid model.
    """
    partial_counts = texts.select("ids").mapInArrow(
        partial(_count_bigrams, symbols=symbols), "pair bigint, count bigint"
    )
    counts = stored(
        partial_counts.groupBy("pair").agg(F.sum("count").alias("count")),
        dictionaries=False,
    )
    context_stats = (
        counts.groupBy(shiftright("pair", 16))
        .agg(F.sum("count"), F.count("*"))
        .toArrow()
    )

    # Each symbol occurs equally often as a context and as a target, so context counts are also unigram counts.
    context_ids, occurrences, n_successors = (
        column.to_numpy() for column in context_stats.columns
    )
    occurrences, n_successors = (
        np.bincount(context_ids, column, symbols)
        for column in (occurrences, n_successors)
    )
    weights = (occurrences + 0.01) / (occurrences + 0.01).sum()
    smoothing = 1 + n_successors
    rare_cutoff = (
        _find_rare_count_cutoff(counts) if n_successors.sum() > HELD_PAIRS else 0
    )
    frequent_bigrams = (
        counts.where(col("count") > rare_cutoff)
        .toArrow()
        .sort_by([("count", "descending"), ("pair", "ascending")])
    )
    pairs, count = (column.to_numpy() for column in frequent_bigrams.columns)

    class_of = _cluster_symbols(*np.divmod(pairs, 1 << 16), count, weights, classes)
    compute_gains = partial(
        _compute_bigram_gains,
        weights=weights,
        smoothing=smoothing,
        class_of=class_of,
        classes=classes,
    )
    (gains, cells), rare_gains = compute_gains(pairs, count), None
    if rare_cutoff:
        schema = "pair bigint, count bigint, gain float, cell bigint"
        rare_bigrams = stored(
            counts.where(col("count") <= rare_cutoff).mapInArrow(
                partial(_compute_gains_in_batches, weigh=compute_gains), schema
            )
        )
        rare_cells, rare_counts = (
            column.to_numpy()
            for column in rare_bigrams.groupBy("cell").sum("count").toArrow().columns
        )
        cells = np.append(cells, rare_cells)
        count = np.append(count, rare_counts)
        rare_gains = rare_bigrams.select("pair", "gain")
    scaled_counts = (
        np.bincount(cells, count, symbols * classes).reshape(symbols, classes)
        / smoothing[:, None]
    )
    log_weights, log_totals = (
        np.log(values).astype(np.float32)
        for values in (weights, scaled_counts + np.bincount(class_of, weights))
    )
    return BigramModel(
        int(occurrences.sum()),
        class_of,
        log_weights,
        pairs.astype(np.uint32),
        gains,
        log_totals,
        rare_gains,
    )


def sum_rare_bigram_gains(texts: DataFrame, model: BigramModel) -> DataFrame:
    """Return ``(doc_id, gain)``, summed over each text's bigrams in ``model.rest``. Texts with none are omitted."""
    extract_rare = partial(
        _extract_rare_bigrams,
        symbols=len(model.weights),
        held=broadcast_model(texts.sparkSession, np.sort(model.pairs)),
    )
    rare_bigrams = texts.select("doc_id", "ids").mapInArrow(
        extract_rare, "doc_id bigint, pair bigint"
    )
    return (
        rare_bigrams.join(model.rest.hint("merge"), "pair")
        .groupBy("doc_id")
        .agg(F.sum("gain").alias("gain"))
    )


def _find_rare_count_cutoff(counts: DataFrame) -> int:
    """Return the lowest count that at most ``HELD_PAIRS`` bigrams exceed.

    The histogram is safe to collect, as ``n`` tokens give fewer than ``sqrt(2n)`` distinct counts.
    """
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("pairs"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    count, n_pairs = (column.to_numpy() for column in histogram.columns)
    return int(count[np.cumsum(n_pairs) > HELD_PAIRS][0])


def _compute_bigram_gains(
    pairs: np.ndarray,
    count: np.ndarray,
    weights: np.ndarray,
    smoothing: np.ndarray,
    class_of: np.ndarray,
    classes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bigram's log gain and its cell, a flat index into the ``totals`` matrix."""
    contexts, targets = np.divmod(pairs, 1 << 16)
    return (
        np.log1p(count / smoothing[contexts] / weights[targets]).astype(np.float32),
        contexts * classes + class_of[targets],
    )


def _compute_gains_in_batches(
    batches: Iterator[pa.RecordBatch], weigh: Callable
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        gains, cells = weigh(batch["pair"].to_numpy(), batch["count"].to_numpy())
        yield pa.record_batch(
            {
                "pair": batch["pair"],
                "count": batch["count"],
                "gain": gains,
                "cell": cells,
            }
        )


def _extract_rare_bigrams(
    batches: Iterator[pa.RecordBatch], symbols: int, held: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "ids"):
        stream, offsets = build_symbol_stream(batch["ids"], symbols)
        pairs = _pack_bigrams(stream)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
        is_rare = ~_search_sorted(held.value, pairs)[1]
        yield pa.record_batch(
            {"doc_id": doc_ids[is_rare], "pair": pairs[is_rare].astype(np.int64)}
        )


def _search_sorted(
    sorted_values: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the insertion indices of ``wanted`` in ``sorted_values`` and a mask of the values that are present."""
    indices = np.searchsorted(sorted_values, wanted)
    return indices, (
        sorted_values.take(indices, mode="clip") == wanted
        if len(sorted_values)
        else np.zeros(len(wanted), bool)
    )


def _cluster_symbols(
    before: np.ndarray,
    after: np.ndarray,
    count: np.ndarray,
    weights: np.ndarray,
    wanted: int,
) -> np.ndarray:
    """Cluster symbols by their preceding symbols, using k-means with cross-entropy, so that context predicts class."""
    by_frequency = np.argsort(-weights, kind="stable")
    classes = np.argsort(by_frequency) % wanted
    (contexts, before), (targets, after) = (
        np.unique(side, return_inverse=True) for side in (before, after)
    )
    for _ in range(10 if len(count) else 0):
        cells = classes[targets][after] * len(contexts) + before
        context_counts = (
            np.bincount(cells, count, wanted * len(contexts)).reshape(wanted, -1)
            + weights[contexts]
        )
        log_centroids = np.log(
            context_counts / context_counts.sum(axis=1, keepdims=True)
        )
        classes[targets] = np.argmax(
            [
                np.bincount(after, count * centroid[before])
                for centroid in log_centroids
            ],
            axis=0,
        )
    # Fill empty classes with the most frequent symbols that would otherwise share a class.
    candidates = np.delete(
        by_frequency, np.unique(classes[by_frequency], return_index=True)[1]
    )
    empty_classes = np.setdiff1d(np.arange(wanted), classes[targets])[: len(candidates)]
    classes[candidates[: len(empty_classes)]] = empty_classes
    return classes


def _count_bigrams(
    batches: Iterator[pa.RecordBatch], symbols: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "ids", LARGE_BATCH_BYTES):
        pairs, counts = np.unique(
            _pack_bigrams(build_symbol_stream(batch["ids"], symbols)[0]),
            return_counts=True,
        )
        yield pa.record_batch({"pair": pairs.astype(np.int64), "count": counts})


def _pack_bigrams(stream: np.ndarray) -> np.ndarray:
    return stream[:-1].astype(np.uint32) << 16 | stream[1:]


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    return pairs * np.uint32(_SLOT_FACTOR) >> 32 - SLOT_BITS
