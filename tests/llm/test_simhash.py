import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from nearkin.llm import dataflow, simhash
from tests.frames import table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_edge_case_documents,
    prose,
)


def reference_fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_groups(texts, max_distance=2):
    fingerprints = {key: reference_fingerprint(text) for key, text in texts.items()}
    groups = {key: {key} for key in texts}
    for a, b in combinations(texts, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance and groups[
            a
        ] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {key: (fingerprints[key], min(groups[key])) for key in texts}


def collect_groups(docs, **options):
    rows = collect_by_id(simhash.group_near_duplicates(docs, **options))
    return {
        key: (row.fingerprint % 2**64, row.component_id) for key, row in rows.items()
    }


@pytest.mark.parametrize(
    ("distance", "subtrie_size"), [(0, 64), (1, 5000), (2, 60), (3, 5000), (4, 150)]
)
def test_trie_join_finds_exactly_the_pairs_within_hamming_distance(
    spark, monkeypatch, distance, subtrie_size
):
    monkeypatch.setattr(simhash, "SUBTRIE_SIZE", subtrie_size)
    rng = random.Random(distance)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(500):
        base = rng.choice(values[3:4] if rng.random() < 0.4 else values)
        values.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        )
    signed = sorted({value - 2**64 * (value >> 63) for value in values})
    pairs_df = simhash.find_close_fingerprint_pairs(
        table(spark, [(value,) for value in signed], "fingerprint bigint"), distance
    )
    expected = [
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert sorted(pairs_df.collect()) == expected


@pytest.mark.parametrize("broadcast_bytes", [dataflow.BROADCAST_BYTES, 0])
def test_groups_match_brute_force_with_duplicates_and_chained_edits(
    documents, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(dataflow, "BROADCAST_BYTES", broadcast_bytes)
    words, revisions = prose(0, 600).split(), []
    for step in range(80):
        words[7 * step] = f"Edit{step}"
        revisions.append(" ".join(words))
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *revisions,
                *[prose(1, 50)] * 60,
                *(prose(i, i) for i in range(40)),
            ]
        )
    )
    expected = reference_groups(texts)
    assert (
        len({value for value, _ in expected.values()})
        > len({group for _, group in expected.values()})
        > 40
    )
    assert collect_groups(documents(texts)) == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    docs, texts = make_edge_case_documents(spark)
    assert collect_groups(docs) == reference_groups(texts)
    assert collect_groups(docs.limit(0)) == {}
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and collect_by_id(
        deduped_df
    ).keys() == texts.keys() - {3}
