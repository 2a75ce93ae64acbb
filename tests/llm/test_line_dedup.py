import random

import pytest

from nearkin.llm import dataflow, line_dedup
from nearkin.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_edge_case_documents,
    prose,
    word,
)


def reference_dedup(texts, threshold=0.8):
    seen, rows = [], {}
    for key in sorted(texts):
        lines, removed = (texts[key] or "").split("\n"), []
        for line_no, line in enumerate(lines):
            if words := set(line.lower().encode().split()):
                if any(
                    len(words & other) / len(words | other) >= threshold
                    for other in seen
                ):
                    removed.append(line_no)
                seen.append(words)
        text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        rows[key] = (key, text, len(lines), removed)
    return rows


@pytest.fixture
def tables(monkeypatch):
    """Record the physical plan and line-pair count of every DataFrame that the operator materializes."""
    recorded = []

    def store_and_record(df, **options):
        stored_df = dataflow.stored(df, **options)
        n_pairs = stored_df.count() if "line_no_b" in df.columns else 0
        recorded.append((df._jdf.queryExecution().sparkPlan().toString(), n_pairs))
        return stored_df

    monkeypatch.setattr(line_dedup, "RARITY_BUCKETS", 1 << 12)
    monkeypatch.setattr(line_dedup, "stored", store_and_record)
    return recorded


@pytest.mark.parametrize(
    "threshold, at_scale",
    [(0.8, False), (0.8, True), (0.55, False), (0.5, True), (1.0, False)],
)
def test_removed_lines_match_brute_force(
    documents, monkeypatch, tables, threshold, at_scale
):
    if at_scale:
        monkeypatch.setattr(dataflow, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(line_dedup, "STRIPE_LINES", 8)
        monkeypatch.setattr(line_dedup, "COMMON_WORD_LINES", 32)
        monkeypatch.setattr(line_dedup, "SHORT_LINE_WORDS", 11)
    rng = random.Random(3)
    lines = [
        "",
        " ",
        *(prose(i, rng.choice([1, 2, 5, 6, 12, 30, 400]), 500) for i in range(150)),
    ]
    for _ in range(750):
        words = rng.choice(lines).split()
        for _ in range(rng.choice([0, 1, 1, 2, 5])):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 1)] = [
                word(rng.randrange(500)).upper()
            ] * rng.randint(0, 1)
        lines.append(rng.choice([" ", "\t "]).join(rng.sample(words, len(words))))
    rng.shuffle(lines)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *("\n".join(lines[i : i + 6]) for i in range(0, len(lines), 6)),
            ],
            -20,
        )
    )
    assert collect_by_id(
        remove_repeated_lines(documents(texts), threshold)
    ) == reference_dedup(texts, threshold)
    assert not any(
        node in plan
        for plan, _ in tables
        for node in ("Python", "InArrow", "Cartesian", "NestedLoop")
    )
    # Projecting the word frequency table as a column would copy it into every row.
    assert not any("AS commonness" in plan for plan, _ in tables)


def test_threshold_is_inclusive_and_removed_lines_still_match(documents, tables):
    texts = ["a b c d", "a b c d e\nb c d e", "c d e"]
    assert [
        row.removed_lines
        for row in sorted(remove_repeated_lines(documents(texts)).collect())
    ] == [[], [0, 1], []]


def test_large_near_duplicate_cluster_avoids_quadratic_pairs(documents, tables):
    template = [f"fixed{i}" for i in range(30)]
    texts = [
        " ".join([*template[: i % 30], word(i // 4), *template[i % 30 + 1 :]])
        for i in range(4000)
    ]
    assert remove_repeated_lines(documents(texts)).where("text != ''").select(
        "doc_id"
    ).collect() == [(0,)]
    assert sum(n_pairs for _, n_pairs in tables) < 8 * len(texts)


def test_dissimilar_lines_with_small_vocabulary_yield_few_candidate_pairs(
    documents, monkeypatch, tables
):
    rng = random.Random(4)
    original_screened = line_dedup._screened
    pair_counts = []
    texts = [" ".join(map(word, rng.sample(range(400), 12))) for _ in range(5000)]

    def count_pairs(entries, *args):
        pair_counts.append(
            entries.groupBy("token")
            .count()
            .selectExpr("sum(count * (count - 1) div 2)")
            .first()[0]
        )
        return original_screened(entries, *args)

    monkeypatch.setattr(line_dedup, "COMMON_WORD_LINES", 64)
    monkeypatch.setattr(line_dedup, "_screened", count_pairs)
    assert line_dedup.find_repeated_lines(documents(texts)).isEmpty()
    # With single-word join keys, each line's three prefix words would produce at least five times this many pairs.
    assert pair_counts[0] < 400 * (3 * len(texts) / 400) ** 2 / 2 / 5


def test_handles_edge_case_rows_and_empty_input(spark, documents, tables):
    docs, texts = make_edge_case_documents(spark)
    duplicates = {
        4: f"{texts[1]}\n\nnew",
        5: f"{texts[1]}\n",
        2**62 + 1: texts[2**62] + " more",
    }
    docs = docs.unionByName(documents(duplicates), allowMissingColumns=True)
    assert collect_by_id(remove_repeated_lines(docs)) == reference_dedup(
        texts | duplicates
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert {
        key: row.text for key, row in collect_by_id(deduped_df).items()
    } == texts | {0: None, 4: "\nnew"}
    assert remove_repeated_lines(docs.limit(0)).isEmpty()


def test_splits_on_ascii_whitespace_without_substring_search(documents):
    lines = documents([f"É{space}b" for space in " \t\x0b\f\r"]).repartition(1)
    words = lines.select(line_dedup._split_on_spaces("text"))
    assert [row[0] for row in words.collect()] == [["é", "b"]] * 5
    assert "Contains(" not in words._jdf.queryExecution().optimizedPlan().toString()
