"""Queries that run each corpus operator on a full table in a data directory, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    try_sum,
)

from nearkin.llm import (
    bpe,
    decontamination,
    html_templates,
    language_model,
    line_dedup,
    pieces,
    simhash,
    token_files,
    toxicity,
    vector_codes,
    vector_search,
    warc,
    word_model,
)
from nearkin.llm.dataflow import join_by_size, stored
from nearkin.llm.subwords import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    pack_token_ids,
    get_tokenizer_path,
)
from nearkin.llm.tables import read_corpus_table
from nearkin.scratch import new_scratch_path


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors by inner product for every 50th embedding, with vectors quantized to 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", vector_search.quantize(col("embedding"), 256).alias("vector")
    )
    return vector_search.find_top_inner_products(
        vectors.where("vec_id % 50 = 0"), vectors, k=5
    )


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_inner_product(q.vector, d.vector)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id != d.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using its host's HTML template."""
    texts = html_templates.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "has_template",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under attention and unigram models trained on four of five folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1)
    unigram_scores = stored(
        word_model.compute_unigram_scores(docs, training=docs.where(~held_out))
    )
    corpus = language_model.encode_corpus(docs, get_tokenizer_path(BYTE_TOKENIZER))
    model = language_model.train(corpus._replace(rows=corpus.rows.where(~held_out)))
    scores = unigram_scores.join(
        language_model.score(corpus, model).hint("merge"), "doc_id"
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        *unigram_scores.columns[1:],
        "score",
        "n_subwords",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read back each page's payload size, digest and revisit target."""
    output_dir = new_scratch_path(spark, "archives")
    warc.write_pages(read_corpus_table(spark, data_dir, "pages"), output_dir)
    records = warc.read_records(spark, output_dir).where("record_type != 'warcinfo'")
    record_stats = records.selectExpr(
        "record_type",
        "record_id",
        "refers_to",
        "bigint(headers['page-id']) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
    )
    return warc.resolve_revisits(
        stored(record_stats), ["page_id", "payload_bytes", "payload_digest"]
    ).selectExpr(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        "if(record_type = 'revisit', original.page_id, NULL) AS refers_to",
    )


WARC_ROUND_TRIP_SQL = """
WITH originals AS (
    SELECT page_id, coalesce(html, '') AS payload,
           if(strlen(html) >= 1000, max(page_id) OVER (PARTITION BY html), page_id) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(original = page_id, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM originals
"""


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each document's start offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, get_tokenizer_path(BYTE_TOKENIZER), end_id=2
    )
    tokenized_docs = token_files.read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32(pack_token_ids("ids")).alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line, at a word-level Jaccard threshold of 0.8."""
    return line_dedup.remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents"), threshold=0.8
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its near-duplicate group at Hamming distance <= 2."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = simhash.group_near_duplicates(docs, shingle_words=3, max_distance=2)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using models trained on the labels of four of five folds."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0)
    scores = toxicity.score_documents(docs, toxicity.fit(docs, labels.where(~held_out)))
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with BPE, returning digests of the token ids and the decoded text."""
    tokenizer_file = get_tokenizer_path(WORD_TOKENIZER)
    encoded = bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_file, with_bytes=True
    )
    summary_columns = {
        "n_tokens": size("ids").cast("bigint"),
        "ids_sha256": sha2("id_bytes", 256),
    }
    decoded = bpe.decode(
        encoded.withColumns(summary_columns), tokenizer_file, keep=list(summary_columns)
    )
    return decoded.select(
        "doc_id", *summary_columns, sha2("text", 256).alias("decoded_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document, with the match position and edit distance."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, items)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and decode each document's SentencePiece ids, returning digests of the ids and the decoded text."""
    model_file = get_tokenizer_path(pieces.PIECE_MODEL)
    encoded = stored(
        pieces.encode(read_corpus_table(spark, data_dir, "documents"), model_file)
    )
    return pieces.decode(encoded, model_file).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(pack_token_ids("ids"), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to a 16-byte code, with its error, its label's total error and the codebook digest."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vector = vector_search.quantize(col("embedding"), 256).alias("vector")
    vectors = vector_codes.prepare_valid_vectors(
        embeddings.select("vec_id", vector, "label")
    )
    codebooks = vector_codes.fit_codebooks(vectors, parts=16, entries=64, iterations=2)
    labels = vectors.select("vec_id", "label").hint("merge")
    codes = stored(vector_codes.encode(vectors, codebooks).join(labels, "vec_id"))
    label_error = coalesce(try_sum("error"), lit(vector_codes.LARGEST_ERROR)).alias(
        "label_error"
    )
    label_totals = stored(codes.groupBy(col("label").alias("summed")).agg(label_error))
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()
    return join_by_size(codes, label_totals, expr("label <=> summed")).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def _in_fold(fold: int) -> Column:
    """Return whether a document's id hashes to the given fold, out of five."""
    return crc32(col("doc_id").cast("string")) % 5 == fold
