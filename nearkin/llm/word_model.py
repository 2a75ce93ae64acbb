"""Unigram language model used as a baseline for language-model scores."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, log10

from nearkin.llm.batches import (
    LARGE_BATCH_BYTES,
    to_list_array,
    lengths_to_offsets,
    lookup_word_indices,
    sum_segments,
    split_batches,
    tokenize_whitespace,
)
from nearkin.llm.dataflow import (
    prepare_document_texts,
    get_most_frequent_words,
    broadcast_model,
    stored,
)

# Number of most frequent words whose counts are broadcast, enough to cover every hot key. The rest are joined.
FREQUENT_WORDS = 1 << 19


def compute_unigram_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score ``docs`` with a unigram model fitted on all ``training`` documents.

    Returns ``(doc_id, n_tokens, n_known, train_tokens, base_score)``. A text is tokenized into ASCII-lowercased
    words plus one end-of-sequence (EOS) token. Given ``N`` training tokens and a vocabulary of size ``V``, a token
    with count ``c`` contributes ``log10((c + 0.5) / (N + 0.5 (V + 1)))`` and is known if ``c > 0``.

    A null or blank text has only the EOS token. Rows with a null id are dropped, and duplicate ids are deduplicated
    by keeping the maximum text. Other columns are ignored. If ``training`` is empty, no token is known and all
    scores are 0.
    """
    training = prepare_document_texts(training)
    partial_counts = training.select("text").mapInArrow(
        _count_words, "word string, count bigint"
    )
    counts = stored(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    total_words, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    eos_count = training.count()
    denominator = total_words + eos_count + 0.5 * (vocab_size + (eos_count > 0) + 1)

    frequent = broadcast_model(
        docs.sparkSession,
        get_most_frequent_words(counts, FREQUENT_WORDS).toArrow().combine_chunks(),
    )
    schema = (
        "doc_id bigint, words bigint, known bigint, gain double, rare array<string>"
    )
    sum_gains = partial(_sum_frequent_word_gains, frequent=frequent)
    frequent_gains = stored(
        prepare_document_texts(docs).mapInArrow(sum_gains, schema), dictionaries=False
    )
    rare_gains = (
        frequent_gains.select("doc_id", explode("rare").alias("word"))
        .join(counts.hint("merge"), "word")
        .select("doc_id", lit(0), lit(1), log10(2 * col("count") + 1))
    )
    # A token's gain is its score minus the score of an out-of-vocabulary token.
    n_tokens = F.sum("words") + 1
    return (
        frequent_gains.drop("rare")
        .union(rare_gains)
        .groupBy("doc_id")
        .agg(
            n_tokens.alias("n_tokens"),
            (F.sum("known") + int(eos_count > 0)).alias("n_known"),
            lit(total_words + eos_count).cast("bigint").alias("train_tokens"),
            (
                F.sum("gain")
                + math.log10(2 * eos_count + 1)
                + n_tokens * math.log10(0.5 / denominator)
            ).alias("base_score"),
        )
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", LARGE_BATCH_BYTES):
        words = tokenize_whitespace(pc.ascii_lower(batch["text"]))
        yield pa.record_batch(
            {"word": words.vocabulary, "count": np.bincount(words.codes)}
        )


def _sum_frequent_word_gains(
    batches: Iterator[pa.RecordBatch], frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    gain_lookup = np.log10(2 * np.append(frequent.value["count"].to_numpy(), 0) + 1)
    for batch in split_batches(batches, "text", LARGE_BATCH_BYTES):
        words = tokenize_whitespace(pc.ascii_lower(batch["text"]))
        gains = gain_lookup[
            lookup_word_indices(frequent.value["word"], words.vocabulary)
        ][words.codes]
        lengths = np.diff(words.offsets)
        known_counts = sum_segments(gains > 0, words.offsets)
        rare_words = to_list_array(
            words.vocabulary.take(words.codes[gains == 0]),
            lengths_to_offsets(lengths - known_counts),
        )
        columns = [
            batch["doc_id"],
            lengths,
            known_counts,
            sum_segments(gains, words.offsets),
            rare_words,
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "words", "known", "gain", "rare"]
        )
