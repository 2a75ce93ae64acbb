"""Validate the corpus queries on the sample tables against SQL, Python reference implementations or labels."""

import hashlib
import html
import math
import re
import unicodedata
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece

from nearkin.llm import queries
from nearkin.llm.pieces import PIECE_MODEL
from nearkin.llm.subwords import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    load_tokenizer,
    get_tokenizer_path,
)
from tests.brute_force import TokenSetStore, normalize_rows
from tests.llm.test_decontamination import distances_by_end
from tests.llm.test_language_model import (
    reference_bigram_score,
    reference_unigram_scores,
    subword_ids,
)
from tests.llm.test_simhash import reference_groups
from tests.llm.test_token_files import expected_rows
from tests.llm.test_vector_codes import reference_codes

SCHEMAS = {
    queries.deduplicated_lines: "doc_id:bigint,text:string,n_lines:int,removed_lines:array<int>",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.language_model_scores: (
        "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double,n_subwords:bigint"
    ),
    queries.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.page_main_texts: "page_id:bigint,url:string,text:string,n_chars:bigint,has_template:boolean",
    queries.top_inner_products: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    queries.warc_round_trip: (
        "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to:bigint"
    ),
    queries.token_file_round_trip: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.benchmark_leaks: "doc_id:bigint,item_id:bigint,distance:int,start_word:int,end_word:int,item_words:int",
    queries.piece_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.embedding_codes: "vec_id:bigint,code:string,error:bigint,label_error:bigint,codebooks_sha256:string",
}


@pytest.fixture(scope="module")
def folder(request, data_root):
    return data_root / request.config.getoption("--tables")


@pytest.fixture(scope="module")
def result(spark, folder):
    """Return a lookup of sorted rows by query. Queries run concurrently, as each underuses the cores on small tables."""

    def run_query(query):
        df = query(spark, str(folder))
        assert df.schema.simpleString() == f"struct<{SCHEMAS[query]}>"
        return sorted(df.collect())

    with ThreadPoolExecutor(4) as pool:
        futures = {query: pool.submit(run_query, query) for query in SCHEMAS}
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def texts(folder):
    return column(folder, "documents", "text")


def column(folder, table_name, wanted):
    table = pq.read_table(folder / f"{table_name}.parquet")
    return dict(
        sorted(zip(table[0].to_pylist(), table[wanted].to_pylist(), strict=True))
    )


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("query", [queries.top_inner_products, queries.warc_round_trip])
def test_query_matches_reference_sql(result, folder, query):
    with duckdb.connect() as conn:
        for name in ("embeddings", "pages"):
            conn.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
        expected = conn.execute(
            getattr(queries, f"{query.__name__.upper()}_SQL")
        ).fetchall()
    assert expected and normalize_rows(result(query)) == normalize_rows(expected)


def test_main_texts_match_article_elements(result, folder):
    def extract_article(page):
        inner_html = (page or "").partition("<article>")[2].partition("</article>")[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (key, text := extract_article(page), len(text))
        for key, page in column(folder, "pages", "html").items()
    ]
    assert [
        (row.page_id, row.text, row.n_chars) for row in result(queries.page_main_texts)
    ] == expected


def test_language_model_outperforms_bigram_baseline_on_held_out_texts(result, texts):
    rows = result(queries.language_model_scores)
    train_ids = [key for key in texts if zlib.crc32(str(key).encode()) % 5 != 1]
    assert {
        row.doc_id: (row.doc_id, *row[2:6]) for row in rows
    } == reference_unigram_scores(texts, train_ids)
    assert [row.doc_id for row in rows if not row.held_out] == train_ids
    held_out = [row for row in rows if row.held_out]
    assert (
        0.8
        < sum(row.score for row in held_out) / sum(row.base_score for row in held_out)
        < 1.1
    )
    tokenizer = load_tokenizer(get_tokenizer_path(BYTE_TOKENIZER))
    splits = (
        [
            subword_ids(tokenizer, texts[row.doc_id])
            for row in rows
            if row.held_out == split
        ]
        for split in (0, 1)
    )
    assert sum(row.score for row in held_out) > reference_bigram_score(
        *splits, tokenizer.get_vocab_size()
    )


def test_token_files_match_tokenizer_ids(result, texts):
    expected = expected_rows(load_tokenizer(get_tokenizer_path(BYTE_TOKENIZER)), texts)
    assert result(queries.token_file_round_trip) == [
        (*row[:3], zlib.crc32(pack_token_ids(row[3]))) for row in expected
    ]


def test_removes_near_duplicates_of_earlier_lines(result, texts):
    seen, removed = TokenSetStore(), set()
    for key, text in texts.items():
        for line_no, line in enumerate((text or "").split("\n")):
            words = frozenset(line.lower().encode().split())
            # Prefix filter: a match lacks at most a fifth of the words, so it must overlap any larger subset.
            prefix = sorted(words, key=lambda word: len(seen.by_token[word]))[
                : len(words) // 5 + 1
            ]
            candidates = (
                seen.sets[other] for word in prefix for other in seen.by_token[word]
            )
            if any(
                5 * len(words & other) >= 4 * len(words | other) for other in candidates
            ):
                removed.add((key, line_no))
            seen.put((key, line_no), words)
    rows = result(queries.deduplicated_lines)
    assert [row.doc_id for row in rows] == list(texts)
    assert {
        (row.doc_id, line_no) for row in rows for line_no in row.removed_lines
    } == removed


def test_simhash_groups_match_brute_force(result, texts):
    expected = [
        (key, f"{fingerprint:016x}", group)
        for key, (fingerprint, group) in reference_groups(texts).items()
    ]
    assert result(queries.simhash_groups) == expected


def test_toxicity_predicts_held_out_labels(result, folder, texts):
    labels = column(folder, "labels", "toxic")
    rows = result(queries.toxicity_scores)
    assert [row[:2] for row in rows] == [
        (key, zlib.crc32(str(key).encode()) % 5 == 0) for key in texts
    ]
    positive_rate = {
        c: np.mean(
            [r.predicted for r in rows if r.held_out and labels.get(r.doc_id) == c]
        )
        for c in (0, 1)
    }
    assert positive_rate[0] <= 0.02 and positive_rate[1] >= 0.8


def test_bpe_digests_match_tokenizer(result, texts):
    tokenizer = load_tokenizer(get_tokenizer_path(WORD_TOKENIZER))
    expected = []
    for key, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (
                key,
                len(ids),
                hashlib.sha256(pack_token_ids(ids)).hexdigest(),
                hashlib.sha256(decoded).hexdigest(),
            )
        )
    assert result(queries.bpe_round_trip) == expected


def test_benchmark_leaks_match_brute_force(result, folder, texts):
    items = column(folder, "benchmark", "text")
    verbatim = {
        (key, item_id)
        for key, text in texts.items()
        for item_id, item in items.items()
        if item in (text or "")
    }
    assert verbatim and verbatim <= {
        row[:2] for row in result(queries.benchmark_leaks) if row.distance == 0
    }

    def tokenize(text):
        return re.findall(
            r"(?:[^\W_]|[\u0300-\u036f])+",
            unicodedata.normalize("NFKD", text or "").lower(),
        )

    expected = []
    tokenized_items = {item_id: tokenize(item) for item_id, item in items.items()}
    for key, text in texts.items():
        doc_vocab = set(text := tokenize(text))
        for item_id, item in tokenized_items.items():
            if sum(word not in doc_vocab for word in item) <= len(item) // 5:
                distance = min(distances_by_end(item, text))
                expected += [(key, item_id, distance)] * (distance <= len(item) // 5)
    assert [row[:3] for row in result(queries.benchmark_leaks)] == expected


def test_piece_digests_match_sentencepiece(result, texts):
    processor = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_MODEL)
    )
    expected = []
    for key, text in texts.items():
        ids = processor.encode(text or "", add_bos=True, add_eos=True)
        decoded = processor.decode(ids).encode()
        expected.append(
            (
                key,
                len(ids),
                hashlib.sha256(pack_token_ids(ids)).hexdigest(),
                hashlib.sha256(decoded).hexdigest(),
            )
        )
    assert result(queries.piece_round_trip) == expected


def test_embedding_codes_match_brute_force(result, folder):
    embeddings, labels = (
        column(folder, "embeddings", name) for name in ("embedding", "label")
    )
    vectors = {
        key: [math.floor(256 * x) for x in embedding]
        for key, embedding in embeddings.items()
    }
    codebooks, codes = reference_codes(vectors, 16, 64, 2)
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    error_by_label = Counter()
    for key, _, error in codes.values():
        error_by_label[labels[key]] += error
    expected = [
        (key, code.hex(), error, error_by_label[labels[key]], digest)
        for key, code, error in codes.values()
    ]
    assert result(queries.embedding_codes) == expected
