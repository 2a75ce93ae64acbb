import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from nearkin.llm import pieces
from nearkin.llm.piece_model import SentencePieceModel, apply_bpe_merges
from nearkin.llm.subwords import get_tokenizer_path
from tests.frames import table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
)

# Synthetic fragments that often trigger incorrect longest matches, tied scores and out-of-vocabulary characters.
FRAGMENTS = [*" ▁\r\n\x00\x01=-reé𝔘", "  ", " " * 15, "in", "ing", "the", "<s>"]


@pytest.fixture(scope="module")
def model_file():
    return get_tokenizer_path(pieces.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def model(model_file):
    return SentencePieceModel(model_file)


@settings(max_examples=300, deadline=None)
@given(word=st.text("theinrasg =-", max_size=60))
def test_backtracking_matches_bpe_merges(model, word):
    ids, _ = model.encode_words([word])
    assert [model.texts[piece_id] for piece_id in ids] == apply_bpe_merges(
        word, model.scores
    )


def test_search_stays_linear_when_backtracking(model, monkeypatch):
    checks, compatible = [], model._compatible
    monkeypatch.setattr(
        model,
        "_compatible",
        lambda *pair: checks.append(compatible(*pair)) or checks[-1],
    )
    text = "".join(
        random.Random(0).choices(["the", "in", "r", "ea", "st", "=" * 7], k=20_000)
    )
    model.encode_words([text])
    assert len(text) // 20 < checks.count(False) and len(checks) < 3 * len(text)


def test_reencodes_words_after_cache_eviction(library, model, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_BYTES", 3000)
    encoder = pieces._PieceEncoder(model)
    cache_sizes = []
    for text in (prose(seed, 60) for seed in range(12)):
        assert encoder.encode(pa.array([text]))[0].tolist() == library.encode(text)
        cache_sizes.append(len(encoder.words))
    assert cache_sizes != sorted(cache_sizes) and max(cache_sizes) > 60


def test_encode_and_decode_match_sentencepiece(documents, model_file, library, model):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(1500)),
    ]
    texts += [
        " " * count + suffix for count in range(70) for suffix in ("", "a", "\r", "1")
    ]
    texts += [
        "".join(rng.choices(model.texts, k=rng.randrange(1, 30))) for _ in range(1500)
    ]
    expected = [
        library.encode(text or "", add_bos=True, add_eos=True) for text in texts
    ]
    actual = collect_by_id(
        pieces.decode(pieces.encode(documents(texts), model_file), model_file)
    )
    assert actual == {
        key: (key, ids, library.decode(ids)) for key, ids in enumerate(expected)
    }


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model_file, library):
    rng = random.Random(2)
    tokens = (
        "<unk> <s> </s> ▁ ▁▁ ▁a b <0x20> <0xE2> <0x96> <0x81> <0xED> <0xA0>".split()
    )
    id_lists = [
        library.piece_to_id(rng.choices(tokens, k=rng.randrange(1, 7)))
        for _ in range(3000)
    ]
    actual = collect_by_id(
        pieces.decode(
            table(spark, enumerate(id_lists), "key bigint, ids array<int>"), model_file
        )
    )
    assert [actual[key].text for key in range(len(id_lists))] == [
        library.decode(ids) for ids in id_lists
    ]


def test_rejects_non_bpe_model(model_file, tmp_path):
    # Deliberately alter the model by appending a second trainer message that sets the model type to unigram.
    (tmp_path / "unigram.model").write_bytes(
        Path(model_file).read_bytes() + bytes([0x12, 2, 0x18, 1])
    )
    with pytest.raises(ValueError, match="not a model with merges"):
        SentencePieceModel(tmp_path / "unigram.model")


def test_handles_edge_case_rows_and_empty_input(spark, documents, model_file, library):
    docs, texts = make_edge_case_documents(spark)
    encoded = pieces.encode(docs, model_file, with_ends=False)
    assert collect_by_id(encoded) == {
        key: (key, library.encode(text)) for key, text in texts.items()
    }
    assert collect_by_id(pieces.encode(documents([None, ""]), model_file)) == {
        0: (0, [1, 2]),
        1: (1, [1, 2]),
    }
    invalid_utf8_df = pieces.encode(
        spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text"), model_file
    )
    assert (
        pieces.decode(invalid_utf8_df, model_file).first().text
        == "a\N{REPLACEMENT CHARACTER}"
    )

    rows = [
        (None, "old"),
        ([], None),
        ([None, -1, 32000], ""),
        ([264], ""),
        ([264], ""),
    ]
    ids_df = with_clashing_columns(table(spark, rows, "ids array<bigint>, text string"))
    decoded = pieces.decode(ids_df, model_file)
    assert decoded.columns == ids_df.columns
    assert [row.text for row in decoded.collect()] == [
        "",
        "",
        library.decode([0] * 3),
        "a",
        "a",
    ]
    assert pieces.decode(pieces.encode(docs.limit(0), model_file), model_file).isEmpty()
