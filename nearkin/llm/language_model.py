"""A causal self-attention language model over subword ids, trained and applied in Spark tasks.

The model uses a class-factored softmax, since a full softmax would cost far more than the attention:
the network predicts the class of the next subword, and corpus bigram counts distribute that probability
within the class. The probabilities of all subwords and the end-of-text symbol sum to one.

Training runs for one epoch, split into phases. Each phase partitions its texts into shards of about equal size, each
shard runs gradient descent from the shared parameters, and Spark averages the updates (McMahan et al. 2017). Shard
assignment and ordering depend only on the document ids, and updates are summed as integers, so the model does not
depend on the input partitioning or the cluster size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from nearkin.llm.attention import ForwardPass, ModelShape, train_with_adam
from nearkin.llm.batches import (
    LARGE_BATCH_BYTES,
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    sum_segments,
    split_batches,
    tokenize_whitespace,
    unpack_binary,
)
from nearkin.llm.dataflow import prepare_document_texts, broadcast_model, stored
from nearkin.llm.subword_pairs import (
    ID_TYPE,
    BigramModel,
    fit_bigram_model,
    sum_rare_bigram_gains,
    build_symbol_stream,
)
from nearkin.llm.subwords import ByteLevelEncoder, load_tokenizer

WINDOWS_PER_BATCH = 128

# Number of hash buckets (by doc_id) that texts are stored in. A phase trains on one, or several for a small corpus.
LOTS = 8

# Target number of tokens per shard. Shards grow beyond it only if a phase would have too many shards to average.
SHARD_TOKENS = 1 << 21
MAX_SHARDS = 1 << 14

# Quantization step: parameter updates are summed as integer multiples of this value.
_GRAIN = 2.0**-24

# Scoring batch size in bytes, small enough for the arrays to stay in the CPU cache.
_SCORED_BYTES = 1 << 18


class EncodedCorpus(NamedTuple):
    """Materialized ``(doc_id, ids, lot)`` rows and the vocabulary size of their tokenizer."""

    rows: DataFrame
    id_count: int


class LanguageModel(NamedTuple):
    shape: ModelShape
    parameters: np.ndarray
    counted: BigramModel


def encode_corpus(docs: DataFrame, tokenizer_file: str) -> EncodedCorpus:
    """Tokenize each text once for training and scoring, lowercasing A-Z and prefixing each word with a space.

    A null or blank text produces no token ids. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated
    by ``doc_id``, keeping the maximum text. Other columns are ignored; empty input produces empty output.
    """
    tokenizer = load_tokenizer(tokenizer_file)
    if tokenizer.get_vocab_size() >= 1 << 16:
        raise ValueError("the model takes tokenizers of up to 65,535 ids")
    encode_fn = partial(
        _encode_batches,
        encoder=broadcast_model(docs.sparkSession, ByteLevelEncoder(tokenizer)),
    )
    rows = prepare_document_texts(docs).mapInArrow(
        encode_fn, "doc_id bigint, ids binary"
    )
    rows = stored(
        rows.withColumn("lot", pmod(xxhash64("doc_id"), lit(LOTS))),
        dictionaries=False,
        by="lot",
    )
    return EncodedCorpus(rows, tokenizer.get_vocab_size())


def train(
    corpus: EncodedCorpus,
    classes: int = 32,
    width: int = 16,
    window: int = 32,
    learning_rate: float = 0.02,
) -> LanguageModel:
    """Train for one epoch over the corpus, with an embedding for every id in the tokenizer's vocabulary.

    An empty corpus produces a valid, untrained model.
    """
    spark = corpus.rows.sparkSession
    shape = ModelShape(corpus.id_count + 1, classes, width, window)
    bigram_model = fit_bigram_model(corpus.rows, shape.symbols, classes)
    parameters = shape.initial()
    num_phases = min(LOTS, 1 << (bigram_model.tokens // SHARD_TOKENS).bit_length())
    for phase in range(num_phases if bigram_model.tokens else 0):
        num_shards = min(
            MAX_SHARDS, math.ceil(bigram_model.tokens / num_phases / SHARD_TOKENS)
        )
        phase_df = corpus.rows.where(col("lot") % num_phases == phase)
        sharded_df = phase_df.repartitionById(
            num_shards, pmod(F.hash("doc_id"), lit(num_shards))
        )
        initial_state = broadcast_model(
            spark, (shape, parameters, bigram_model.class_of_symbol)
        )
        rates = [
            learning_rate * (1 - (phase + progress) / num_phases)
            for progress in (0, 0.95)
        ]
        train_fn = partial(
            _train_shard,
            start=initial_state,
            rates=rates,
            tokens=bigram_model.tokens / num_phases / num_shards,
        )
        sorted_df = sharded_df.sortWithinPartitions(xxhash64("doc_id"), "doc_id")
        updates_df = sorted_df.mapInArrow(train_fn, "row bigint, change array<bigint>")
        sum_exprs = (F.sum(col("change")[i]) for i in range(width))
        row_indices, shard_counts, *delta_sums = (
            updates_df.groupBy("row").agg(count("*"), *sum_exprs).toArrow().columns
        )
        initial_state.destroy()
        parameter_rows = _reshape_to_rows(parameters, width)
        parameter_rows[row_indices.to_numpy()] += (
            np.array(delta_sums).T * _GRAIN / shard_counts.to_numpy()[:, None]
        )
        parameters = parameter_rows.ravel()[: len(parameters)]
    return LanguageModel(shape, parameters, bigram_model)


def score(corpus: EncodedCorpus, model: LanguageModel, overlap: int = 8) -> DataFrame:
    """Return ``(doc_id, n_subwords, score)`` with the log10 probability of each text, including end-of-text.

    Consecutive windows overlap by ``overlap`` positions, which the later window uses only as context, so each token
    is scored once. An empty text gets the probability of an immediate end-of-text symbol.
    """
    if not 0 <= overlap < model.shape.window:
        raise ValueError("the overlap must be shorter than a window")
    executor_model = model._replace(counted=model.counted._replace(rest=None))
    score_fn = partial(
        _score_batches,
        model=broadcast_model(corpus.rows.sparkSession, executor_model),
        overlap=overlap,
    )
    scores = corpus.rows.mapInArrow(
        score_fn, "doc_id bigint, n_subwords bigint, score double"
    )
    if model.counted.rest is None:
        return scores
    scores = scores.join(
        sum_rare_bigram_gains(corpus.rows, model.counted).hint("merge"),
        "doc_id",
        "left",
    )
    return scores.selectExpr(
        "doc_id", "n_subwords", "score + coalesce(gain, 0) / ln(10) AS score"
    )


def build_windows(
    offsets: np.ndarray, length: int, overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split non-empty sequences into sliding windows that never cross a sequence boundary.

    Returns each window's start, first scored position and end, and the offsets of each sequence's windows.
    """
    counts = np.maximum(1, -((overlap - np.diff(offsets)) // (length - overlap)))
    window_indices = concat_ranges(np.zeros_like(counts), counts)
    starts = np.repeat(offsets[:-1], counts) + window_indices * (length - overlap)
    ends = np.minimum(starts + length, np.repeat(offsets[1:], counts))
    return np.stack(
        [starts, starts + overlap * (window_indices > 0), ends], axis=1
    ), lengths_to_offsets(counts)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", LARGE_BATCH_BYTES):
        words = tokenize_whitespace(pc.ascii_lower(batch["text"]))
        prefixed_words = pc.binary_replace_slice(words.vocabulary, 0, 0, " ")
        # Encoding each word as a text splits off its punctuation, which leaves far fewer unseen words.
        word_ids, word_offsets = encoder.value.encode_texts(prefixed_words)
        ids, offsets = unpack_binary(
            pack_binary(word_ids.astype(ID_TYPE), word_offsets).take(words.codes),
            ID_TYPE,
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": pack_binary(ids, offsets[words.offsets])}
        )


def _reshape_to_rows(parameters: np.ndarray, width: int) -> np.ndarray:
    """Return a zero-padded copy of the parameters as rows, one per embedding within the embedding table.

    Each row is averaged only over the shards that updated it.
    """
    return np.pad(parameters, (0, -len(parameters) % width)).reshape(-1, width)


def _iter_window_batches(
    stream: np.ndarray, spans: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the input symbols, target symbols and mask of scored positions for each batch of windows."""
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(stream, (0, length)), length + 1
    )
    prefix_masks = np.tri(length + 1, length, -1, bool)
    for batch_start in range(0, len(spans), WINDOWS_PER_BATCH):
        starts, score_starts, ends = spans[
            batch_start : batch_start + WINDOWS_PER_BATCH
        ].T
        symbols = windows[starts]
        mask = prefix_masks[ends - starts] ^ prefix_masks[score_starts - starts]
        yield symbols[:, :-1].astype(np.intp), symbols[:, 1:].astype(np.intp), mask


def _train_shard(
    batches: Iterator[pa.RecordBatch],
    start: Broadcast,
    rates: list[float],
    tokens: float,
) -> Iterator[pa.RecordBatch]:
    (shape, parameters, class_of_symbol), rng = start.value, np.random.default_rng(0)

    def iter_shuffled_windows() -> Iterator[tuple[np.ndarray, ...]]:
        for batch in split_batches(batches, "ids"):
            stream, offsets = build_symbol_stream(batch["ids"], shape.symbols)
            spans = rng.permutation(build_windows(offsets, shape.window, 0)[0])
            for inputs, targets, mask in _iter_window_batches(
                stream, spans, shape.window
            ):
                yield inputs, class_of_symbol.take(targets), mask

    trained_parameters = train_with_adam(
        shape,
        parameters,
        iter_shuffled_windows(),
        lambda tokens_seen: float(np.interp(tokens_seen, [0, tokens], rates)),
    )
    deltas = np.rint(
        _reshape_to_rows(trained_parameters - parameters, shape.width) / _GRAIN
    ).astype(np.int64)
    updated_rows = np.flatnonzero(deltas.any(axis=1))
    yield pa.record_batch(
        {
            "row": updated_rows,
            "change": to_list_array(
                deltas[updated_rows].ravel(),
                np.arange(len(updated_rows) + 1) * shape.width,
            ),
        }
    )


def _score_batches(
    batches: Iterator[pa.RecordBatch], model: Broadcast, overlap: int
) -> Iterator[pa.RecordBatch]:
    shape, parameters, bigram_model = model.value
    weights = shape.weights(parameters)
    within_class_log_probs = bigram_model.shares()
    for batch in split_batches(batches, "ids", _SCORED_BYTES):
        stream, offsets = build_symbol_stream(batch["ids"], shape.symbols)
        spans, span_offsets = build_windows(offsets, shape.window, overlap)
        window_scores = np.zeros(len(spans))
        context_lengths = spans[:, 1] - spans[:, 0]
        for context_length in np.unique(context_lengths):
            batch_scores = []
            for inputs, targets, mask in _iter_window_batches(
                stream, spans[context_lengths == context_length], shape.window
            ):
                classes = bigram_model.class_of_symbol.take(targets[:, context_length:])
                log_probs = ForwardPass(
                    weights, inputs, context_length
                ).log_probabilities(classes)
                batch_scores.append((log_probs * mask[:, context_length:]).sum(axis=1))
            window_scores[context_lengths == context_length] = np.concatenate(
                batch_scores
            )
        doc_scores = sum_segments(window_scores, span_offsets) + sum_segments(
            within_class_log_probs(stream), offsets
        )
        columns = [batch["doc_id"], np.diff(offsets), doc_scores / math.log(10)]
        yield pa.record_batch(columns, names=["doc_id", "n_subwords", "score"])
