import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nearkin.llm import decontamination
from nearkin.llm.batches import tokenize_normalized
from nearkin.llm.decontamination import (
    find_closest_passage,
    drop_contaminated,
    find_contamination,
)
from tests.frames import table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
)


def distances_by_end(pattern, text, anchored=False):
    """Return the last row of the edit-distance dynamic programming table."""
    row = [end * anchored for end in range(len(text) + 1)]
    for prefix_len, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [prefix_len]
        for end, word in enumerate(text):
            row.append(
                min(
                    prev_row[end] + (word != pattern_word),
                    prev_row[end + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def make_items_df(spark, rows):
    return table(spark, list(rows), "item_id bigint, text string")


@given(
    st.text("abc", min_size=1, max_size=80),
    st.text("abcd", max_size=120),
    st.booleans(),
)
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text, anchored):
    distances = distances_by_end(pattern, text, anchored)
    assert find_closest_passage(pattern, text, anchored) == (
        min(distances),
        distances.index(min(distances)),
    )


@pytest.mark.parametrize(
    ("error_rate", "block_bytes"), [(0.2, 1 << 20), (0.0, 1 << 20), (0.35, 500)]
)
def test_find_contamination_matches_brute_force(
    spark, documents, monkeypatch, error_rate, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(5)
    items = [
        prose(i, size, 30).split()
        for i, size in enumerate([8, 9, 10, 15, 20, 20, 33, 70, 2, 4, 7])
    ]
    items += [items[3], *(items[4][:9] + suffix for suffix in items[:3])]
    texts = []
    for i in range(120):
        passage = list(rng.choice(items))
        for _ in range(rng.randrange(len(passage) // 2)):
            pos = rng.randrange(len(passage))
            passage[pos : pos + rng.randint(0, 1)] = ["other"] * rng.randint(0, 1)
        padding = [
            prose(100 + i + seed_offset, rng.choice([0, 3, 40]), 30).split()
            for seed_offset in (0, 500)
        ]
        texts.append(padding[0] + passage * rng.choice([1, 1, 2]) + padding[1])

    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            distances = distances_by_end(item, text)
            if min(distances) <= round(error_rate * len(item), 9):
                expected[doc_id, item_id] = (
                    min(distances),
                    distances.index(min(distances)),
                )
    benchmark = make_items_df(spark, enumerate(map(" ".join, items)))
    matches = find_contamination(
        documents([" ".join(text) for text in texts]), benchmark, error_rate
    ).collect()
    assert len(matches) == len(expected) > 10
    assert {
        (match.doc_id, match.item_id): (match.distance, match.end_word)
        for match in matches
    } == expected
    for match in matches:
        passage = texts[match.doc_id][match.start_word : match.end_word]
        assert (
            distances_by_end(items[match.item_id], passage, anchored=True)[-1]
            == match.distance
        )


def test_detects_items_regardless_of_case_punctuation_and_script(spark, documents):
    # Both questions are synthetic.
    items = [
        (1, "Which café lies north of the old mill, and why?"),
        (2, "東の山には何がありますか"),
    ]
    texts = [
        "Q:  WHICH café lies\nnorth-of the old mill... and (why)",
        "問：東の山には何がありますか？",
        "which café lies north of",
        "the old mill and why",
        *EDGE_CASE_TEXTS,
    ]
    matches = find_contamination(
        documents(texts).coalesce(1), make_items_df(spark, items)
    )
    assert sorted(
        matches.select("doc_id", "item_id", "distance", "start_word").collect()
    ) == [(0, 1, 0, 1), (1, 2, 0, 1)]


def test_shared_prefix_does_not_make_every_item_a_candidate():
    # Synthetic questions with a shared prefix. Every text has the prefix, but only one contains a full question.
    prefix = "which of the following statements is true"
    questions = [f"{prefix} {prose(f'item {i}', 9 + i % 9)}" for i in range(1000)]
    items = decontamination._deduplicate_items(
        pa.table({"item_id": range(1000), "text": questions}), 0.2
    )
    words = tokenize_normalized(
        pa.array([*(f"{prefix} of text {i}" for i in range(50)), questions[7]])
    )
    automaton = decontamination._build_segment_automaton(items)
    candidates = decontamination._find_candidate_starts(
        automaton, words, words.vocabulary.take(words.codes)
    )
    assert (50, 7) in candidates and len(candidates) < 50


def test_handles_edge_case_rows_and_empty_input(spark):
    docs, texts = make_edge_case_documents(spark)
    suffix = " ".join(texts[2**62].split()[-30:])
    rows = [
        (1, suffix),
        (1, suffix),
        (2, texts[1]),
        (3, None),
        (4, ""),
        (5, "zz"),
        (None, texts[-7]),
    ]
    items = with_clashing_columns(make_items_df(spark, rows))
    expected = [
        (1, 2, 0, 0, 30, 30),
        (2, 5, 0, 0, 1, 1),
        (2**62, 1, 0, 119_970, 120_000, 30),
    ]
    assert sorted(find_contamination(docs, items).collect()) == expected
    clean_df = drop_contaminated(docs, items, min_item_words=2)
    assert clean_df.columns == docs.columns and collect_by_id(
        clean_df
    ).keys() == texts.keys() - {1, 2**62}
    assert (
        find_contamination(docs.limit(0), items).isEmpty()
        and find_contamination(docs, items.limit(0)).isEmpty()
    )
