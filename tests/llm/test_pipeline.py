"""End-to-end pipeline tests on a synthetic corpus with an injected test case for each stage."""

import pytest

import corpus_pipeline
from nearkin.llm import line_dedup
from nearkin.llm.subwords import WORD_TOKENIZER, load_tokenizer, get_tokenizer_path
from nearkin.llm.tables import SCHEMAS
from nearkin.scratch import run_concurrently
from tests.frames import table
from tests.llm.made_up import collect_by_id, make_edge_case_documents, prose
from tests.llm.test_toxicity import make_toxic_text
from tests.test_scale import losing_shuffle_output

ITEM = prose("item", 30)
SHORT_ITEM = prose("short item", 7)
PASSAGE = prose("passage", 60)
CLEAN_DOCS = {key: prose(key, 80) for key in range(200)} | {
    200: None,
    201: f"{PASSAGE}\nfirst own line",
    202: "la " * 99,
}
TOXIC_DOCS = {key: make_toxic_text(key, lambda _: "snarfle") for key in range(300, 330)}
# A repeated passage, an exact duplicate, a near-duplicate with new words, a second empty text, and two benchmark leaks.
PLANTED_DOCS = {
    400: f"second text\n{PASSAGE} extra",
    401: CLEAN_DOCS[7],
    402: "la " * 98 + "di da",
    403: "",
    404: f"{prose(404, 50)} {ITEM.replace(' ', ' edit ', 2)}",
    405: f"{prose(405, 50)} {SHORT_ITEM}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rows_by_table = {
        "documents": [
            (key, text, "xx", None, len(text or ""))
            for key, text in (CLEAN_DOCS | TOXIC_DOCS | PLANTED_DOCS).items()
        ],
        "labels": [
            (key, 1, int(key in TOXIC_DOCS)) for key in [*CLEAN_DOCS, *TOXIC_DOCS][:-5]
        ],
        "benchmark": [(0, ITEM), (1, SHORT_ITEM)],
    }
    for name, rows in rows_by_table.items():
        table(spark, rows, SCHEMAS[name]).coalesce(2).write.parquet(
            str(folder / f"{name}.parquet")
        )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(line_dedup, "RARITY_BUCKETS", 1 << 12)
        yield str(folder)


def test_removes_injected_cases_and_encodes_clean_documents_despite_executor_loss(
    spark, folder
):
    tokenizer = load_tokenizer(get_tokenizer_path(WORD_TOKENIZER))
    expected = {
        key: tokenizer.encode(text or "").ids
        for key, text in (CLEAN_DOCS | {400: "second text"}).items()
    }
    with losing_shuffle_output(spark, losses=30, every_seconds=1):
        encoded = collect_by_id(corpus_pipeline.run(spark, folder))
    assert encoded == {key: (key, ids, len(ids)) for key, ids in expected.items()}


def test_all_stages_handle_edge_case_rows_and_empty_input(spark, folder):
    docs, texts = make_edge_case_documents(spark)
    docs = docs.selectExpr("*", "bigint(NULL) AS n_chars")

    def check_stage(name, stage):
        result = stage(spark, docs, folder)
        assert result.dtypes == docs.dtypes or name == "bpe_encoding"
        rows = collect_by_id(result)
        assert rows.keys() == texts.keys() - (
            {3} if name == "simhash_near_dedup" else set()
        )
        assert name != "line_dedup" or rows[1].n_chars == len(texts[1])
        assert stage(spark, docs.limit(0), folder).isEmpty()

    run_concurrently(
        spark,
        *(lambda stage=stage: check_stage(*stage) for stage in corpus_pipeline.STAGES),
    )
