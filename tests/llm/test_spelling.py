"""All words and misspellings are synthetic test data."""

import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from nearkin.llm import acceptors, dataflow, spelling
from nearkin.llm.acceptors import Acceptor, find_one_edit_pairs
from nearkin.llm.spelling import (
    count_words,
    group_variants,
    find_near_word_pairs,
    extract_word_occurrences,
)
from tests.frames import table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_edge_case_documents,
    with_clashing_columns,
)

VOCABULARY_SCHEMA = "word string, n bigint"


def is_one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def reference_groups(counts, dominance=10):
    neighbors = {word: [] for word in counts}
    for a, b in combinations(counts, 2):
        if is_one_edit_apart(a, b):
            neighbors[a].append(b)
            neighbors[b].append(a)
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= dominance * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return {
        w: (
            w,
            forms.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(forms.get(w)),
        )
        for w, n in counts.items()
    }


def build_acceptor(*word_sets):
    words = [word for word_set in word_sets for word in sorted(word_set)]
    set_offsets = np.cumsum([0, *map(len, word_sets)])[:-1]
    return (
        Acceptor(
            np.array([ord(c) for c in "".join(words)]),
            np.cumsum([0, *map(len, words)]),
            set_offsets,
        ),
        words,
    )


def test_acceptor_has_one_state_per_suffix_set():
    rng = random.Random(0)
    word_sets = [
        {"".join(rng.choices("abc", k=length)) for _ in range(40)}
        for length in (4, 5, 5, 1)
    ]
    prefixes = [
        (words, word[:end])
        for words in word_sets
        for word in words
        for end in range(len(word) + 1)
    ]
    suffix_sets = {
        frozenset(word[len(p) :] for word in words if word.startswith(p))
        for words, p in prefixes
    }
    assert sorted(build_acceptor(*word_sets)[0].words) == sorted(map(len, suffix_sets))


@pytest.mark.parametrize("step_arcs", [acceptors.STEP_ARCS, 5])
def test_composition_accepts_each_one_edit_pair_once(monkeypatch, step_arcs):
    monkeypatch.setattr(acceptors, "STEP_ARCS", step_arcs)
    rng = random.Random(1)
    acceptor, words = build_acceptor(
        *(
            {"".join(rng.choices("abc", k=length)) for _ in range(90)}
            for length in (4, 5)
        )
    )
    upper = acceptor.initial.take([0, 1])
    lower = acceptor.initial.take([0, 0])
    pair_batches = find_one_edit_pairs(
        acceptor, upper, lower, np.ones(len(words), bool)
    )
    actual = [
        (words[min(pair)], words[max(pair)])
        for batch in pair_batches
        for pair in zip(*batch, strict=True)
    ]
    assert sorted(actual) == sorted(
        (a, b)
        for a, b in combinations(words, 2)
        if len(a) == 4 and is_one_edit_apart(a, b)
    )


@pytest.mark.parametrize(
    ("state_words", "dominance"), [(spelling.STATE_WORDS, 10), (30, 10), (1, 2)]
)
def test_groups_match_brute_force_for_any_initial_state_split(
    spark, monkeypatch, state_words, dominance
):
    monkeypatch.setattr(spelling, "STATE_WORDS", state_words)
    if state_words == 30:
        monkeypatch.setattr(spelling, "ACCEPTOR_BYTES", 1)
        monkeypatch.setattr(dataflow, "BROADCAST_BYTES", 0)
    rng = random.Random(2)
    words = (
        "".join(rng.choices("ab é😀", [8, 5, 1, 2, 1], k=rng.randint(1, 9)))
        for _ in range(1200)
    )
    counts = {word: rng.choice([1, 9, 10, 100, 1000]) for word in words}
    expected = reference_groups(counts, dominance)
    assert (
        collect_by_id(
            group_variants(table(spark, counts.items(), VOCABULARY_SCHEMA), dominance)
        )
        == expected
    )
    assert any(form not in (None, root) for _, form, root, *_ in expected.values())


def test_words_with_long_common_prefix_are_split_across_initial_states(
    spark, monkeypatch
):
    monkeypatch.setattr(spelling, "STATE_WORDS", 100)
    vocabulary = table(
        spark,
        [("commonstem" + "".join(suffix), 2) for suffix in product("abcdef", repeat=4)],
        VOCABULARY_SCHEMA,
    )
    assert (
        spelling._assign_initial_states(vocabulary)
        .groupBy("state")
        .count()
        .agg({"count": "max"})
        .first()[0]
        <= 100
    )
    assert find_near_word_pairs(vocabulary).count() == 6**4 * 4 * 5 // 2


def test_word_extraction_takes_maximal_runs_and_lowercases_only_ascii(documents):
    texts = [
        "Évènement ÉVÈNEMENT évènement-Évènement short12letters 3×4×5×6×7 ab×cd÷ef",
        *EDGE_CASE_TEXTS,
    ]
    counts_df = count_words(extract_word_occurrences(documents(texts)), min_count=1)
    runs = (
        run
        for text in texts
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
        if len(run) >= 7
    )
    assert dict(counts_df.collect()) == Counter(
        run.encode().lower().decode() for run in runs
    )
    assert dict(
        count_words(extract_word_occurrences(documents(texts[:1]))).collect()
    ) == {"Évènement": 2}


def test_handles_edge_case_rows_and_empty_input(spark):
    docs, texts = make_edge_case_documents(spark)
    counts = Counter(
        word for text in texts.values() for word in text.split() if len(word) >= 7
    )
    expected = reference_groups({word: n for word, n in counts.items() if n >= 2})
    assert (
        expected
        and collect_by_id(group_variants(count_words(extract_word_occurrences(docs))))
        == expected
    )

    long_word = "".join(random.Random(3).choices("abc", k=5000))
    counts = {
        long_word: 2**62,
        long_word[1:]: 2,
        long_word[:3000] + "x" + long_word[3001:]: 2**62,
        "tie": 7,
        "tia": 70,
        "tib": 70,
    }
    rows = [
        *(counts | {"tie": 3}).items(),
        ("tie", 4),
        ("tie", None),
        (None, 5),
        ("", 5),
        ("tic", 0),
    ]
    vocabulary = with_clashing_columns(
        table(spark, rows, VOCABULARY_SCHEMA)
    ).selectExpr("*", "1 AS state", "2 AS form")
    assert collect_by_id(group_variants(vocabulary)) == reference_groups(counts)
    assert group_variants(
        count_words(extract_word_occurrences(docs.limit(0)))
    ).isEmpty()
