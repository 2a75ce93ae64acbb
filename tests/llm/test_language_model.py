import math
import random
from collections import Counter
from functools import partial
from itertools import pairwise

import numpy as np
import pytest

from nearkin.llm import language_model, subword_pairs, word_model
from nearkin.llm.attention import ForwardPass, ModelShape
from nearkin.llm.language_model import score, encode_corpus, train, build_windows
from nearkin.llm.subwords import load_tokenizer, get_tokenizer_path
from nearkin.scratch import run_concurrently
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_edge_case_documents,
    prose,
)

MODEL_DIMS = {"classes": 12, "width": 8, "window": 8}
SMALL_SHAPE = ModelShape(symbols=24, **MODEL_DIMS)

# Synthetic phrases whose last word is determined by the word two positions back, not by the previous word.
PHRASES = ["red and green", "up and down", "salt and pepper", "cat and dog"]


def make_phrase_text(seed):
    return " ".join(random.Random(seed).choices(PHRASES, k=60))


def softmax(logits):
    return np.exp(logits - logits.max()) / np.exp(logits - logits.max()).sum()


def next_symbol_probabilities(model, context):
    """Apply textbook attention at the last position, then split each class's probability by its symbol weights."""
    w = model.shape.weights(model.parameters)
    bigrams = model.counted
    x = w.embedding[context].astype(np.float64)
    attention = softmax(
        (x @ w.key) @ (x[-1] @ w.query) + w.distance_bias[: len(x)][::-1]
    )
    class_probs = softmax(
        w.output @ np.tanh(x[-1] @ w.direct + attention @ (x @ w.value))
        + w.output_bias[:, 0]
    )
    odds = np.exp(bigrams.weights, dtype=np.float64)
    context_mask = bigrams.pairs >> 16 == context[-1]
    odds[bigrams.pairs[context_mask] & 0xFFFF] *= np.exp(
        bigrams.gains[context_mask], dtype=np.float64
    )
    return (
        odds
        * (class_probs / np.bincount(bigrams.class_of_symbol, odds))[
            bigrams.class_of_symbol
        ]
    )


def reference_score(model, ids, overlap):
    """Return the log10 probability of `ids`, using one forward pass per token over the context in its window."""
    symbols = [model.shape.symbols - 1, *ids, model.shape.symbols - 1]
    stride = model.shape.window - overlap
    total = 0
    for position in range(len(ids) + 1):
        context = symbols[
            max(0, (position - overlap) // stride) * stride : position + 1
        ]
        total += math.log10(
            next_symbol_probabilities(model, context)[symbols[position + 1]]
        )
    return total


def subword_ids(tokenizer, text):
    return tokenizer.encode(
        b"".join(b" " + word for word in (text or "").encode().lower().split()).decode()
    ).ids


def reference_bigram_score(training, held_out, vocab_size):
    """Return the log10 probability of the held-out token ID sequences under a Witten-Bell bigram model."""
    bigrams = Counter(pair for ids in training for pair in pairwise([None, *ids, None]))
    counts = Counter(first for first, _ in bigrams.elements())
    followers = Counter(first for first, _ in bigrams)
    total = counts.total() + 0.5 * (vocab_size + 1)
    log_prob = 0
    for first, second in (
        pair for ids in held_out for pair in pairwise([None, *ids, None])
    ):
        backoff = followers[first] or 1
        log_prob += math.log10(
            (bigrams[first, second] + backoff * (counts[second] + 0.5) / total)
            / (counts[first] + backoff)
        )
    return log_prob


def reference_unigram_scores(texts, train_ids):
    tokens = {
        key: [*(text or "").encode().lower().split(), None]
        for key, text in texts.items()
    }
    counts = Counter(token for key in train_ids for token in tokens[key])
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    scores = {
        key: sum(math.log10((counts[token] + 0.5) / denominator) for token in doc)
        for key, doc in tokens.items()
    }
    return {
        key: (
            key,
            len(doc),
            sum(token in counts for token in doc),
            counts.total(),
            pytest.approx(scores[key]),
        )
        for key, doc in tokens.items()
    }


@pytest.fixture(scope="module")
def tokenizer_file():
    return get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def model(documents, tokenizer_file):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_model, "WINDOWS_PER_BATCH", 8)
        return train(
            encode_corpus(
                documents([make_phrase_text(i) for i in range(1500)]), tokenizer_file
            ),
            **MODEL_DIMS,
        )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    parameters = SMALL_SHAPE.initial().astype(np.float64)
    inputs = rng.integers(0, 24, (3, 8))
    targets = rng.integers(0, 8, (3, 8))
    mask = rng.random((3, 8)) < 0.8

    def loss(params):
        return (
            -ForwardPass(SMALL_SHAPE.weights(params), inputs)
            .log_probabilities(targets)[mask]
            .mean()
        )

    expected = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(len(parameters))
    ]
    assert ForwardPass(SMALL_SHAPE.weights(parameters), inputs).gradient(
        targets, mask
    ) == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize("overlap", [0, 3, 7])
def test_windows_score_each_position_once_and_respect_document_boundaries(overlap):
    offsets = np.cumsum([0, 1, 7, 8, 9, 13, 14, 100])
    spans, span_offsets = build_windows(offsets, 8, overlap)
    assert [pos for _, first, end in spans for pos in range(first, end)] == list(
        range(offsets[-1])
    )
    assert (
        list(spans[span_offsets[:-1], 0]) == list(offsets[:-1])
        and (spans[:, 2] - spans[:, 0]).max() == 8
    )


@pytest.mark.parametrize("overlap", [0, 5])
def test_batched_scores_match_per_token_reference(
    documents, tokenizer_file, model, overlap
):
    tokenizer = load_tokenizer(tokenizer_file)
    texts = [*EDGE_CASE_TEXTS, make_phrase_text(-1), make_phrase_text(-1).upper()]
    scores = collect_by_id(
        score(
            encode_corpus(documents(texts).coalesce(2), tokenizer_file), model, overlap
        )
    )
    for key, text in enumerate(texts):
        ids = subword_ids(tokenizer, text)
        assert scores[key] == (
            key,
            len(ids) + 1,
            pytest.approx(reference_score(model, ids, overlap), rel=1e-4),
        )


def test_embeddings_are_unique_and_next_symbol_probabilities_sum_to_one(
    model, tokenizer_file
):
    weights = model.shape.weights(model.parameters)
    bigrams = model.counted
    n_symbols = load_tokenizer(tokenizer_file).get_vocab_size() + 1
    assert len(np.unique(weights.embedding, axis=0)) == n_symbols
    context = np.array([subword_ids(load_tokenizer(tokenizer_file), "up and")])
    class_log_probs = [
        ForwardPass(weights, context).log_probabilities(np.full((1, 2), target))[0, -1]
        for target in range(12)
    ]
    stream = (
        np.column_stack([np.full(n_symbols, context[0, -1]), np.arange(n_symbols)])
        .astype(np.uint16)
        .ravel()
    )
    log_probs = (
        np.take(class_log_probs, bigrams.class_of_symbol)
        + bigrams.shares()(stream)[::2]
    )
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("held", [0, 40, 1 << 22])
def test_scores_use_all_bigrams_regardless_of_slot_and_memory_limits(
    documents, tokenizer_file, monkeypatch, held
):
    monkeypatch.setattr(subword_pairs, "SLOT_BITS", 3)
    monkeypatch.setattr(subword_pairs, "HELD_PAIRS", held)
    tokenizer = load_tokenizer(tokenizer_file)
    texts = [f"{make_phrase_text(i)[:90]} {prose(i, i)}" for i in range(12)]
    corpus = encode_corpus(documents(texts).coalesce(2), tokenizer_file)
    eos_id = tokenizer.get_vocab_size()
    model = train(corpus._replace(rows=corpus.rows.where("doc_id < 10")), **MODEL_DIMS)
    ids = [subword_ids(tokenizer, text) for text in texts]
    counts = Counter(
        pair for sequence in ids[:10] for pair in pairwise([eos_id, *sequence, eos_id])
    )
    assert len(model.counted.pairs) <= held and (model.counted.rest is None) == (
        len(counts) <= held
    )

    followers = Counter(first for first, _ in counts)
    weights = np.exp(model.counted.weights, dtype=np.float64)
    gains = [
        math.log1p(count / (1 + followers[a]) / weights[b])
        for (a, b), count in counts.items()
    ]
    all_bigrams = model.counted._replace(
        pairs=np.array([a << 16 | b for a, b in counts]), gains=np.array(gains)
    )
    scores = collect_by_id(score(corpus, model, overlap=0))
    for key in (0, 9, 11):
        assert scores[key].score == pytest.approx(
            reference_score(model._replace(counted=all_bigrams), ids[key], 0), rel=1e-4
        )


def test_training_is_independent_of_partitioning(
    spark, documents, tokenizer_file, monkeypatch
):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 8000)
    monkeypatch.setattr(language_model, "LOTS", 2)
    corpus = encode_corpus(
        documents([make_phrase_text(i) for i in range(250)]), tokenizer_file
    )
    partitioned_dfs = corpus.rows.coalesce(1), corpus.rows.repartition(16)
    model_a, model_b = run_concurrently(
        spark, *(partial(train, corpus._replace(rows=df)) for df in partitioned_dfs)
    )
    assert (model_a.parameters == model_b.parameters).all() and (
        model_a.parameters != model_a.shape.initial()
    ).any()
    assert all(map(np.array_equal, model_a.counted, model_b.counted))


def test_attention_learns_dependencies_beyond_previous_token(
    documents, tokenizer_file, model
):
    held_out = encode_corpus(
        documents([make_phrase_text(f"new {i}") for i in range(20)]), tokenizer_file
    )
    score_per_phrase = (
        np.mean([row.score for row in score(held_out, model, overlap=4).collect()]) / 60
    )
    # Given only the previous token, the first and last words of a phrase each have probability 1/4.
    assert math.log10(1 / 16) + 0.1 < score_per_phrase < math.log10(1 / 4)


@pytest.mark.parametrize("frequent_words", [0, 30, word_model.FREQUENT_WORDS])
def test_unigram_scores_match_reference(documents, monkeypatch, frequent_words):
    monkeypatch.setattr(word_model, "FREQUENT_WORDS", frequent_words)
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *(prose(i, i).title() for i in range(80))])
    )
    docs = documents(texts)
    actual = collect_by_id(
        word_model.compute_unigram_scores(docs, docs.where("doc_id % 3 > 0"))
    )
    assert actual == reference_unigram_scores(texts, [key for key in texts if key % 3])


def test_handles_edge_case_rows_and_empty_input(spark, tokenizer_file):
    docs, texts = make_edge_case_documents(spark)
    assert collect_by_id(
        word_model.compute_unigram_scores(docs, docs)
    ) == reference_unigram_scores(texts, texts)
    assert collect_by_id(
        word_model.compute_unigram_scores(docs, docs.limit(0))
    ) == reference_unigram_scores(texts, [])
    corpus = encode_corpus(docs, tokenizer_file)
    empty_corpus = encode_corpus(docs.limit(0), tokenizer_file)
    for train_corpus in (corpus, empty_corpus):
        model = train(train_corpus, **MODEL_DIMS)
        scores = collect_by_id(score(corpus, model, overlap=2))
        assert scores.keys() == texts.keys() and all(
            -math.inf < row.score < 0 for row in scores.values()
        )
        assert (
            scores[0][1:] == pytest.approx(scores[3][1:])
            and scores[2**62].n_subwords > 120_000
        )
    assert score(empty_corpus, model, overlap=2).isEmpty()
