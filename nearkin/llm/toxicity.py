"""Score toxicity by comparing a text's likelihood under Kneser-Ney models of toxic and non-toxic texts.

Each class has a word bigram model, which captures phrases, and a character n-gram model within words, which
handles inflections and spelling variants. The score is based on the log-likelihood ratio per word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    floor,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from nearkin.llm.batches import (
    BATCH_BYTES,
    TokenizedTexts,
    hash_words,
    lengths_to_offsets,
    tokenize_normalized,
    sum_segments,
    slice_by_size,
    split_batches,
)
from nearkin.llm.dataflow import (
    join_by_size,
    prepare_document_texts,
    deduplicate_by_id,
    broadcast_model,
    stored,
)
from nearkin.llm.kneser_ney import (
    NgramTable,
    count_continuations,
    estimate,
    get_key_columns,
    compute_ngram_keys,
    compute_probabilities,
)
from nearkin.scratch import scratch_scope

_WORD_ORDER, _LETTER_ORDER = 2, 6

# Each text's log-likelihood ratio is normalized to this many words before the prior log-odds are added.
_NORMAL_LENGTH = 50

# Number of equal-width hash buckets used for sampling.
_NUM_SAMPLE_BUCKETS = 1 << 14


class ToxicityModel(NamedTuple):
    words: list[NgramTable]
    letters: list[NgramTable]
    prior_log_odds: float


def fit(
    docs: DataFrame, labels: DataFrame, max_bytes_per_class: int = 1 << 24
) -> ToxicityModel:
    """Fit a model on the documents labeled 0 or 1 in the ``(doc_id, toxic)`` labels.

    The model is broadcast, so it is fitted on a sample of whole documents: at most ``max_bytes_per_class`` of
    text per class, sampled by a hash of the id. Null labels and labels of unknown documents are ignored, and
    a document with conflicting labels is treated as toxic. Without labels, every text scores 0.25.
    """
    valid_labels = labels.where(col("toxic").cast("int").isin(0, 1))
    labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    texts = prepare_document_texts(docs)
    with scratch_scope(docs.sparkSession):
        doc_sizes = stored(
            texts.select("doc_id", (octet_length("text") + 1).alias("bytes")).join(
                labels, "doc_id"
            )
        )
        class_counts = dict(doc_sizes.groupBy("toxic").count().collect())
        sample = stored(
            join_by_size(
                texts, _sample_by_class(doc_sizes, max_bytes_per_class), "doc_id"
            ).select("toxic", "text")
        )
        trigrams = stored(_extract_distinct_trigrams(sample))
        word_tables = estimate(count_continuations(trigrams, _WORD_ORDER), _WORD_ORDER)
        char_tables = estimate(_count_char_ngrams(trigrams), _LETTER_ORDER)
    return ToxicityModel(
        word_tables,
        char_tables,
        math.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 3)),
    )


def score_toxicity(
    spark: SparkSession, model: ToxicityModel, text: Column | str = "text"
) -> Column:
    """Score a whole text from 0 to 1, where 0.5 or more means toxic. Texts without words get the prior."""
    model_bc = broadcast_model(spark, model)

    @arrow_udf("double")
    def kneser_ney_toxicity(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        log_ratios = np.concatenate(
            [
                [],
                *(
                    _compute_log_ratio_per_word(model_bc.value, texts[chunk])
                    for chunk in slice_by_size(texts)
                ),
            ]
        )
        log_odds = _NORMAL_LENGTH * log_ratios + model_bc.value.prior_log_odds
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

    # Mark the UDF nondeterministic, or Spark may re-evaluate it for each use of its result.
    return kneser_ney_toxicity.asNondeterministic()(text)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)`` using :func:`score_toxicity`, without shuffling the texts.

    Null text is treated as empty, and identical texts get the same score. Rows with a null id are dropped, and
    duplicate ids keep the greatest text. Other columns are ignored; empty input gives an empty result.
    """
    return prepare_document_texts(docs).select(
        "doc_id", score_toxicity(docs.sparkSession, model).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that :func:`score_documents` scores below the threshold, with all their columns."""
    return deduplicate_by_id(docs).where(
        score_toxicity(docs.sparkSession, model) < threshold
    )


def _sample_by_class(doc_sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Sample ``(doc_id, toxic)`` by greedily selecting, per class, the hash buckets that fit within ``max_bytes``.

    The buckets cover only about twice the byte budget of each class, so they stay small for any corpus size.
    """
    doc_sizes = doc_sizes.where(col("bytes") <= max_bytes)
    class_bytes = dict(doc_sizes.groupBy("toxic").agg(F.sum("bytes")).collect())
    fractions = lit(
        [min(1.0, 2 * max_bytes / class_bytes.get(toxic, 1)) for toxic in (0, 1)]
    )
    uniform_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    bucketed = doc_sizes.withColumn(
        "lot", floor(_NUM_SAMPLE_BUCKETS * uniform_hash / fractions[col("toxic")])
    ).where(col("lot") < _NUM_SAMPLE_BUCKETS)
    remaining_bytes = [max_bytes, max_bytes]
    selected_keys = []
    for toxic, bucket, bucket_bytes in sorted(
        bucketed.groupBy("toxic", "lot").agg(F.sum("bytes")).collect()
    ):
        if bucket_bytes <= remaining_bytes[toxic]:
            remaining_bytes[toxic] -= bucket_bytes
            selected_keys.append(2 * bucket + toxic)
    selected_buckets = doc_sizes.sparkSession.createDataFrame(
        pa.table({"key": pa.array(selected_keys, pa.int64())})
    )
    return stored(
        bucketed.join(
            broadcast(selected_buckets), expr("key = 2 * lot + toxic")
        ).select("doc_id", "toxic")
    )


def _extract_distinct_trigrams(sample: DataFrame) -> DataFrame:
    """Return each distinct word trigram with its last ``word`` and the class presence flags ``n_0`` and ``n_1``.

    All counts derive from these rows, so duplicates and boilerplate count as a single occurrence.
    """
    key_columns = get_key_columns(_WORD_ORDER + 1)
    trigrams = sample.mapInArrow(
        _extract_word_ngrams,
        ", ".join(
            ["toxic int, word string", *(f"{key} bigint" for key in key_columns)]
        ),
    )
    return trigrams.groupBy("word", *key_columns).agg(
        F.max(1 - col("toxic")).alias("n_0"), F.max("toxic").alias("n_1")
    )


def _count_char_ngrams(trigrams: DataFrame) -> DataFrame:
    key_columns = get_key_columns(_LETTER_ORDER)
    sums = [F.sum(name).alias(name) for name in ("n_0", "n_1")]
    schema = ", ".join(f"{name} bigint" for name in ("n_0", "n_1", *key_columns))
    return (
        trigrams.groupBy("word")
        .agg(*sums)
        .mapInArrow(_extract_char_ngrams, schema)
        .groupBy(*key_columns)
        .agg(*sums)
    )


def _tokenize_with_end_marker(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenized texts, each ending in an empty end-marker token, and the hash of each vocabulary word."""
    tokens = tokenize_normalized(texts)
    vocabulary = pa.concat_arrays(
        [tokens.vocabulary, pa.array([""], tokens.vocabulary.type)]
    )
    codes = np.insert(tokens.codes, tokens.offsets[1:], len(vocabulary) - 1)
    return TokenizedTexts(
        vocabulary, codes, tokens.offsets + np.arange(len(tokens.offsets))
    ), hash_words(vocabulary)


def _to_terminated_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the words, each terminated by a space, and the word offsets."""
    text = " ".join(words.to_numpy(zero_copy_only=False)) + " "
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    return code_points, lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)


def _extract_word_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", BATCH_BYTES // 4):
        tokens, word_hashes = _tokenize_with_end_marker(batch["text"])
        keys = compute_ngram_keys(
            word_hashes[tokens.codes], tokens.offsets, _WORD_ORDER + 1
        )
        toxic = np.repeat(batch["toxic"].to_numpy(), np.diff(tokens.offsets))
        yield pa.record_batch(
            {"toxic": toxic, "word": tokens.vocabulary.take(tokens.codes), **keys}
        )


def _extract_char_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "word", BATCH_BYTES // 16):
        code_points, offsets = _to_terminated_code_points(batch["word"])
        counts = {
            name: np.repeat(batch[name].to_numpy(), np.diff(offsets))
            for name in ("n_0", "n_1")
        }
        yield pa.record_batch(
            counts | compute_ngram_keys(code_points, offsets, _LETTER_ORDER)
        )


def _compute_log_likelihood_ratios(
    ngram_tables: list[NgramTable], symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the toxic minus the non-toxic log-likelihood of each sequence."""
    non_toxic_probs, toxic_probs = compute_probabilities(ngram_tables, symbols, offsets)
    return sum_segments(np.log(toxic_probs / non_toxic_probs), offsets)


def _compute_log_ratio_per_word(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    tokens, word_hashes = _tokenize_with_end_marker(texts)
    chunks = slice_by_size(tokens.vocabulary, BATCH_BYTES // 64)
    char_log_ratios = np.concatenate(
        [
            _compute_log_likelihood_ratios(
                model.letters, *_to_terminated_code_points(tokens.vocabulary[chunk])
            )
            for chunk in chunks
        ]
    )
    log_ratios = _compute_log_likelihood_ratios(
        model.words, word_hashes[tokens.codes], tokens.offsets
    )
    log_ratios += sum_segments(char_log_ratios[tokens.codes], tokens.offsets)
    lengths = np.diff(tokens.offsets)
    return np.where(lengths > 1, log_ratios / lengths, 0)
