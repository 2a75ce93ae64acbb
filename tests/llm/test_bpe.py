import struct

import pytest
from tokenizers import Tokenizer, models

from nearkin.llm import bpe
from nearkin.llm.subwords import load_tokenizer, get_tokenizer_path
from tests.frames import table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
)


def assert_matches_tokenizer(docs, texts, tokenizer_path):
    tokenizer = load_tokenizer(tokenizer_path)
    expected_ids = {
        key: tokenizer.encode(text or "", add_special_tokens=False).ids
        for key, text in texts.items()
    }
    encoded = bpe.encode(docs, tokenizer_path)
    assert {key: row.ids for key, row in collect_by_id(encoded).items()} == expected_ids
    decoded = {
        key: row.text
        for key, row in collect_by_id(bpe.decode(encoded, tokenizer_path)).items()
    }
    assert decoded == {
        key: tokenizer.decode(expected_ids[key], skip_special_tokens=False)
        for key in texts
    }
    return decoded


@pytest.mark.parametrize("frequent_words", [0, 40, bpe.FREQUENT_WORDS])
def test_encode_and_decode_match_reference_tokenizer(
    documents, monkeypatch, frequent_words
):
    monkeypatch.setattr(bpe, "FREQUENT_WORDS", frequent_words)
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *(prose(i % 50, i) for i in range(100)), "ka " * 5000]
        )
    )
    assert_matches_tokenizer(
        documents(texts), texts, get_tokenizer_path("word_bpe_49k.json")
    )


def test_byte_level_tokenizer_round_trips(documents, monkeypatch):
    monkeypatch.setattr(bpe, "FREQUENT_WORDS", 40)
    texts = dict(enumerate([*EDGE_CASE_TEXTS[1:], *(prose(i, i) for i in range(50))]))
    assert (
        assert_matches_tokenizer(
            documents(texts), texts, get_tokenizer_path("byte_bpe_50k.json")
        )
        == texts
    )


def test_encode_packs_ids_as_bytes_and_decode_preserves_columns(documents):
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    tokenizer = load_tokenizer(tokenizer_path)
    texts = [None, prose(1, 30)]
    encoded = bpe.encode(
        documents(texts), tokenizer_path, with_bytes=True
    ).withColumnRenamed("id_bytes", "piece")
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    expected = [
        (key, struct.pack(f"<{len(ids)}I", *ids), tokenizer.decode(ids))
        for key, ids in enumerate(expected_ids)
    ]
    assert (
        sorted(bpe.decode(encoded, tokenizer_path, keep=["piece"]).collect())
        == expected
    )


def test_rejects_tokenizer_whose_tokens_may_span_words(documents, tmp_path):
    Tokenizer(models.BPE({"a": 0, "b": 1, "c": 2, " ": 3, "b ": 4}, [("b", " ")])).save(
        str(tmp_path / "own.json")
    )
    with pytest.raises(ValueError, match="white space"):
        bpe.encode(documents(["b c"]), str(tmp_path / "own.json"))


def test_handles_edge_case_rows_and_empty_input(spark, monkeypatch):
    monkeypatch.setattr(bpe, "FREQUENT_WORDS", 500)
    monkeypatch.setattr(bpe, "_PACKED_BYTES", 10)
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    docs, texts = make_edge_case_documents(spark)
    assert_matches_tokenizer(docs, texts, tokenizer_path)
    assert_matches_tokenizer(docs.limit(0), {}, tokenizer_path)
    rows = [(1, None), (1, [0, None, -5, 10**6, 1]), (1, []), (None, [2]), (None, [2])]
    decoded = bpe.decode(
        with_clashing_columns(
            table(spark, rows, "doc_id bigint, ids array<int>")
        ).coalesce(1),
        tokenizer_path,
    )
    assert decoded.collect() == [(1, ""), (1, '! "'), (1, ""), (None, "#"), (None, "#")]
