import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, count_if, lit

from nearkin.llm import kneser_ney, toxicity
from tests.frames import table
from tests.llm.made_up import (
    collect_by_id,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
    word,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_text(seed, make_insult):
    """Generate a text with one in 40 words replaced by an insult. The insults are synthetic nonsense words."""
    rng = random.Random(seed)
    words = prose(seed, 120).split()
    for i in rng.sample(range(len(words)), 3):
        words[i] = make_insult(rng)
    return " ".join(words)


def any_insult(rng):
    return rng.choice(
        [
            "Blorg!",
            "snarfle",
            f"grix{word(rng.randrange(100))}",
            f"{word(30)} {word(31)}",
        ]
    )


@pytest.fixture(scope="module")
def model(spark, documents):
    # One toxic text is heavily duplicated; the model must not learn its benign words as toxic.
    toxic_texts = [
        *(make_toxic_text(i, any_insult) for i in range(100)),
        *[make_toxic_text(1000, any_insult)] * 300,
    ]
    texts = [*toxic_texts, *(prose(i, 120) for i in range(100, 900))]
    return toxicity.fit(
        documents(texts),
        table(
            spark,
            [(i, int(i < len(toxic_texts))) for i in range(len(texts))],
            LABEL_SCHEMA,
        ),
    )


def flagged_fraction(documents, model, texts):
    return np.mean(
        [
            row.score >= 0.5
            for row in toxicity.score_documents(documents(texts), model).collect()
        ]
    )


def test_classifies_held_out_texts(documents, model):
    assert (
        flagged_fraction(
            documents,
            model,
            [make_toxic_text(i, any_insult) for i in range(2000, 2200)],
        )
        >= 0.98
    )
    assert (
        flagged_fraction(
            documents, model, [prose(i, 5 + i % 300) for i in range(3000, 3500)]
        )
        <= 0.01
    )
    assert (
        flagged_fraction(documents, model, [prose(1000, 120), None, "", " ... "]) == 0
    )


def test_flags_unseen_word_variants_and_toxic_phrases_of_benign_words(documents, model):
    assert (
        flagged_fraction(
            documents,
            model,
            [make_toxic_text(i, lambda _: "GRIXWQY") for i in range(2000, 2050)],
        )
        >= 0.9
    )
    phrase = f"{word(30)} {word(31)}"
    reversed_phrase = f"{word(31)} {word(30)}"
    assert (
        flagged_fraction(
            documents,
            model,
            [make_toxic_text(i, lambda _: phrase) for i in range(2000, 2050)],
        )
        >= 0.9
    )
    assert (
        flagged_fraction(
            documents,
            model,
            [make_toxic_text(i, lambda _: reversed_phrase) for i in range(2000, 2050)],
        )
        <= 0.1
    )


def test_score_does_not_grow_with_text_length(documents, model):
    text = prose(5000, 1000) + " snarfle "
    single, repeated = sorted(
        toxicity.score_documents(documents([text, text * 50]), model).collect()
    )
    assert 0.01 < single.score < 0.9999 and repeated.score == pytest.approx(
        single.score, abs=0.02
    )


def test_class_models_are_normalized_and_differ_only_on_discriminative_ngrams(spark):
    rng = np.random.default_rng(0)
    sequences = [
        rng.integers(2, 12, 5000),
        np.append(rng.integers(2, 12, 1000), [5, 50] * 30),
    ]
    keys = [
        kneser_ney.compute_ngram_keys(seq.astype(np.uint64), np.array([0, len(seq)]), 2)
        for seq in sequences
    ]
    class_dfs = [
        spark.createDataFrame(pa.table(class_keys)).withColumn("marked", lit(c))
        for c, class_keys in enumerate(keys)
    ]
    grouped = class_dfs[0].union(class_dfs[1]).groupBy(*keys[0])
    orders = kneser_ney.estimate(
        grouped.agg(*(count_if(col("marked") == c).alias(f"n_{c}") for c in (0, 1))), 2
    )

    def predict_next_symbol(context):
        bigrams = np.stack(
            [np.full(0x110000, context), np.arange(2, 0x110002)], axis=1
        ).astype(np.uint64)
        return kneser_ney.compute_probabilities(
            orders, bigrams.ravel(), np.arange(0, bigrams.size + 1, 2)
        )[:, 1::2]

    discriminative = predict_next_symbol(5)
    shared = predict_next_symbol(6)
    unseen = predict_next_symbol(999)
    assert np.sum([discriminative, shared, unseen], axis=2) == pytest.approx(1)
    assert discriminative[1, 50 - 2] > 1000 * discriminative[
        0, 50 - 2
    ] > 0 and np.array_equal(*shared)


def test_training_sample_respects_byte_limit(spark):
    columns = (
        "id AS doc_id",
        "int(id < 30) AS toxic",
        "if(id = 7, 10000000, 100) AS bytes",
    )
    sizes_df = spark.range(20_000).selectExpr(*columns)
    sample_counts = dict(
        toxicity._sample_by_class(sizes_df, 50_000).groupBy("toxic").count().collect()
    )
    assert 490 <= sample_counts[0] <= 500 and sample_counts[1] == 29


def test_handles_edge_case_rows_and_empty_input(spark, documents, model):
    docs, texts = make_edge_case_documents(spark)
    docs = docs.unionByName(documents({9: "snarfle blorg"}), allowMissingColumns=True)
    filtered_df = toxicity.drop_toxic(docs, model)
    assert (
        filtered_df.columns == docs.columns
        and collect_by_id(filtered_df).keys() == texts.keys()
    )
    assert toxicity.score_documents(docs.limit(0), model).isEmpty()

    rows = [
        (0, 0),
        (1, None),
        (2, 0),
        (2, 0),
        (9, 0),
        (9, 1),
        (3, 7),
        (77, 1),
        (None, 1),
    ]
    labels = with_clashing_columns(table(spark, rows, LABEL_SCHEMA))
    scores = collect_by_id(toxicity.score_documents(docs, toxicity.fit(docs, labels)))
    assert scores.keys() == texts.keys() | {9} and all(
        0 <= row.score <= 1 for row in scores.values()
    )
    assert scores[0].score == scores[3].score == pytest.approx(2 / 7)
    untrained_scores = toxicity.score_documents(
        docs, toxicity.fit(docs, labels.limit(0))
    ).collect()
    assert [row.score for row in untrained_scores] == pytest.approx(
        [0.25] * len(scores)
    )


def test_probabilities_match_reference_kneser_ney(spark):
    rng = np.random.default_rng(1)
    train_seq = rng.zipf(1.6, 3000) % 40 + 2
    test_seq = rng.integers(2, 50, 400)
    keys = kneser_ney.compute_ngram_keys(
        train_seq.astype(np.uint64), np.array([0, len(train_seq)]), 2
    )
    # Both classes get the same text, so no n-gram is discriminative and all counts are pooled across classes.
    counts = (
        spark.createDataFrame(pa.table(keys))
        .groupBy(*keys)
        .agg(*(count("*").alias(n) for n in ("n_0", "n_1")))
    )
    actual = kneser_ney.compute_probabilities(
        kneser_ney.estimate(counts, 2),
        test_seq.astype(np.uint64),
        np.array([0, len(test_seq)]),
    )

    bigram_counts = defaultdict(Counter)
    continuation_counts = Counter()
    for context, symbol in pairwise([None, *train_seq]):
        continuation_counts[symbol] += 2 * (symbol not in bigram_counts[context])
        bigram_counts[context][symbol] += 2

    def interpolate(freqs, symbol, lower_order_prob):
        return (
            (max(freqs[symbol] - 1, 0) + len(freqs) * lower_order_prob) / freqs.total()
            if freqs
            else lower_order_prob
        )

    bigrams = pairwise([None, *test_seq])
    expected = [
        interpolate(
            bigram_counts[a], b, interpolate(continuation_counts, b, 1 / 0x110000)
        )
        for a, b in bigrams
    ]
    assert actual[0] == pytest.approx(expected) and actual[1] == pytest.approx(expected)
