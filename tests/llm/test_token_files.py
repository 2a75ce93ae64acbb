import pyarrow as pa
import pyarrow.orc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearkin.llm.subwords import ByteLevelEncoder, load_tokenizer, get_tokenizer_path
from nearkin.llm.token_files import read_token_files, write_token_files
from tests.frames import count_scanned_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, make_edge_case_documents, prose

FRAGMENTS = [
    *" \n\t  \u0085　  \x1c",
    " ",
    " ",
    "a",
    "é",
    "—",
    "'s",
    "7",
    ".",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return ByteLevelEncoder(load_tokenizer(tokenizer_file))


def expected_rows(tokenizer, texts):
    rows, offset = [], 0
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        rows.append((doc_id, offset, len(ids), ids))
        offset += len(ids)
    return rows


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode_texts(pa.array(["skipped", *texts])[1:])
    actual = [ids[offsets[i] : offsets[i + 1]].tolist() for i in range(len(texts))]
    assert actual == [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def assert_encodes_like(tokenizer, texts):
    ids, offsets = ByteLevelEncoder(tokenizer).encode_texts(pa.array(texts))
    actual = [ids[offsets[i] : offsets[i + 1]].tolist() for i in range(len(texts))]
    assert actual == [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_encoding_matches_tokenizer_at_word_and_line_boundaries(tokenizer_file):
    texts = [
        f"ab\n{c}{c}ed a{c}.. {c},\n{c}\n\n{c} {c}'s\n" for c in map(chr, range(0x3100))
    ]
    assert_encodes_like(load_tokenizer(tokenizer_file), texts)


def test_recognizes_added_token_inside_word(tokenizer_file):
    tokenizer = load_tokenizer(tokenizer_file)
    tokenizer.add_tokens(["kalomi"])
    assert_encodes_like(tokenizer, ["ne kalomi rukalomisa"])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelEncoder(load_tokenizer(get_tokenizer_path("word_bpe_49k.json")))


def test_writes_all_token_ids_in_document_order(
    spark, documents, tmp_path, tokenizer_file, encoder
):
    texts = {
        (i * 37) % 211: text
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, *(prose(i % 90, i) for i in range(190))]
        )
    }
    write_token_files(
        documents(texts),
        str(tmp_path / "out"),
        tokenizer_file,
        end_id=2,
        text_bytes_per_file=5000,
    )
    expected = expected_rows(encoder.tokenizer, texts)
    assert sorted(read_token_files(spark, str(tmp_path / "out")).collect()) == expected
    orc_tables = [
        pyarrow.orc.read_table(file)
        for file in sorted((tmp_path / "out" / "tokens").glob("*.orc"))
    ]
    assert len(orc_tables) > 10 and pa.concat_tables(orc_tables)["ids"].to_pylist() == [
        row[3] for row in expected
    ]


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(
    spark, tmp_path, tokenizer_file
):
    num_docs = 10_000 * spark.sparkContext.defaultParallelism
    docs = spark.range(num_docs).selectExpr(
        "2 * id AS doc_id", "concat(id % 97, ' ', id % 89) AS text"
    )
    write_token_files(
        docs, str(tmp_path / "out"), tokenizer_file, end_id=2, stripe_bytes=1 << 14
    )
    file = min((tmp_path / "out" / "tokens").glob("*.orc"))
    assert (
        pyarrow.orc.ORCFile(file).nstripes > 2
        and pyarrow.orc.ORCFile(file).row_index_stride == 1000
    )

    small_split_session = spark.newSession()
    small_split_session.conf.set(
        "spark.sql.files.maxPartitionBytes", file.stat().st_size // 4
    )
    assert (
        small_split_session.read.orc(str(file))
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 2
    )

    tokens_df = spark.read.orc(str(file.parent))
    assert 0 < count_scanned_rows(tokens_df.where("doc_id = 5000")) <= 1024
    # Odd ids fall within a row group's min/max range, so only its Bloom filter can rule them out.
    assert (
        sum(
            count_scanned_rows(tokens_df.where(f"doc_id = {odd_id}")) == 0
            for odd_id in range(5001, 5021, 2)
        )
        >= 9
    )
    lookup_df = read_token_files(spark, str(tmp_path / "out")).where("doc_id = 5000")
    assert "EqualTo(doc_id,5000)" in lookup_df._jdf.queryExecution().toString()


def test_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, tokenizer_file, encoder
):
    docs, texts = make_edge_case_documents(spark)
    write_token_files(docs, str(tmp_path / "odd"), tokenizer_file, end_id=2)
    assert sorted(
        read_token_files(spark, str(tmp_path / "odd")).collect()
    ) == expected_rows(encoder.tokenizer, texts)
    write_token_files(docs.limit(0), str(tmp_path / "empty"), tokenizer_file, end_id=2)
    assert read_token_files(spark, str(tmp_path / "empty")).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
