"""Corpus pipeline: filter toxic text, deduplicate lines and documents, decontaminate, then encode as token ids.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes
the full output of the previous stage. All stages except the last preserve their input columns.

Every stage treats null text as empty, never truncates text, drops rows with a null id, and deduplicates by id,
keeping the row with the maximum text value. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, size

from nearkin.llm import bpe, decontamination, line_dedup, simhash, toxicity
from nearkin.llm.batches import release_memory
from nearkin.llm.subwords import WORD_TOKENIZER, get_tokenizer_path
from nearkin.llm.tables import read_corpus_table
from nearkin.scratch import new_scratch_path, scratch_scope
from nearkin.sources.folders import Folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents, using models trained on the labelled documents in ``sf_dir``."""
    training_dfs = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    non_toxic_df = toxicity.drop_toxic(docs, toxicity.fit(*training_dfs))
    # The models are already broadcast, so free the memory used for training; later stages need it.
    release_memory()
    return non_toxic_df


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left with no words as a result.

    If an ``n_chars`` column exists, it is updated to the length of the remaining text.
    """
    deduped = line_dedup.drop_repeated_lines(docs, threshold=0.8)
    if "n_chars" not in deduped.columns:
        return deduped
    return deduped.withColumn(
        "n_chars",
        coalesce(length("text").cast(deduped.schema["n_chars"].dataType), "n_chars"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash cluster. All texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and return ``(doc_id, ids, n_tokens)``."""
    return bpe.encode(docs, get_tokenizer_path(WORD_TOKENIZER)).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output = Folder(spark, new_scratch_path(spark, name))
        with scratch_scope(spark):
            docs = output.write(stage(spark, docs, sf_dir))
    return docs
