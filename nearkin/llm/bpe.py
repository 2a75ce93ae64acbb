"""BPE encoding via a lookup table of a corpus's distinct words, and decoding via a lookup table of tokens.

Spark splits the texts into words and counts them, so each distinct word is tokenized only once. The token ids
are then joined back to the word positions. A bounded number of frequent words, including every hot key, are
broadcast and joined map-side; the remaining rare words go through a shuffle join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    lit,
    posexplode_outer,
    replace,
    sort_array,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.decoders import Decoder

from nearkin.llm.batches import (
    BATCH_BYTES,
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    release_memory,
    lookup_word_indices,
    split_batches,
    flatten_lists,
    unpack_binary,
)
from nearkin.llm.dataflow import (
    prepare_document_texts,
    get_most_frequent_words,
    broadcast_model,
    stored,
    materialize_and_clean_up,
)
from nearkin.llm.subwords import ID_DTYPE, encode_words, is_byte_level, load_tokenizer

FREQUENT_WORDS = 1 << 19

# Approximate bytes of compressed ranks a task unpacks at a time. They expand to five times as many bytes of ids.
_PACKED_BYTES = 1 << 19


def encode(docs: DataFrame, tokenizer_file: str, with_bytes: bool = False) -> DataFrame:
    """Return ``(doc_id, ids)``, matching the tokenizer's output for each full text without added special tokens.

    The tokenizer must be byte-level or discard whitespace. Null or empty texts produce no token ids. Rows with a
    null ``doc_id`` are dropped, and duplicates of a ``doc_id`` keep the maximum text. Other columns are ignored,
    and empty input gives empty output. ``with_bytes`` adds ``id_bytes``, the ids as little-endian 32-bit integers.
    """
    spark = docs.sparkSession
    tokenizer = load_tokenizer(tokenizer_file)
    texts, (words_array_col, task_words_col) = prepare_document_texts(
        docs
    ), _pretokenize(tokenizer)
    doc_words = texts.select("doc_id", task_words_col.alias("words"))
    word_counts = (
        texts.select(explode_outer(words_array_col).alias("word"))
        .groupBy("word")
        .count()
    )
    tokenize = partial(
        _encode_distinct_words, tokenizer=broadcast_model(spark, tokenizer)
    )
    encoded_words = stored(
        word_counts.mapInArrow(tokenize, "word string, count bigint, ids binary")
    )
    frequent = (
        get_most_frequent_words(encoded_words, FREQUENT_WORDS)
        .toArrow()
        .sort_by([("count", "descending")])
    )
    frequent_words_bc = broadcast_model(spark, frequent["word"])

    rare_words = doc_words.mapInArrow(
        partial(_extract_rare_words, frequent=frequent_words_bc),
        "doc_id bigint, position int, word string",
    )
    rare_word_ids = materialize_and_clean_up(
        spark, lambda: _collect_rare_word_ids(rare_words, encoded_words)
    )
    # Each document enters the join as the compressed ranks of its frequent words, with 0 in place of each rare word.
    packed_ranks = doc_words.mapInArrow(
        partial(_pack_ranks, frequent=frequent_words_bc), "doc_id bigint, ranks binary"
    )
    assemble_ids = partial(
        _assemble_token_ids,
        frequent=broadcast_model(spark, frequent["ids"].combine_chunks()),
        with_bytes=with_bytes,
    )
    schema = "doc_id bigint, ids array<int>" + (
        ", id_bytes binary" if with_bytes else ""
    )
    return packed_ranks.join(rare_word_ids.hint("merge"), "doc_id", "left").mapInArrow(
        assemble_ids, schema
    )


def decode(
    encoded_df: DataFrame, tokenizer_file: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row into ``(doc_id, *keep, text)``, including special tokens.

    Every input row produces one output row, regardless of its ``doc_id``. Null and unknown token ids are skipped,
    and a null list decodes to an empty string. Columns named in ``keep`` are passed through; others are ignored.
    """
    tokenizer = load_tokenizer(tokenizer_file)
    vocabulary = tokenizer.get_vocab()
    token_table = pa.table(
        {"id": pa.array(vocabulary.values(), pa.int32()), "piece": list(vocabulary)}
    )
    # Join each distinct id once per document. A header row with a null id carries the id sequence and passthrough columns.
    distinct_ids = concat(array(lit(None)), array_distinct(coalesce("ids", array())))
    passthrough = struct(col("doc_id").cast("bigint").alias("doc_id"), *keep).alias(
        "own"
    )
    exploded = encoded_df.select(passthrough, "ids").select(
        "own", "ids", posexplode_outer(distinct_ids).alias("number", "id")
    )
    is_header = col("number") == 0
    id_sequence = when(is_header, coalesce("ids", array())).alias("ids")
    exploded = exploded.select(
        when(is_header, col("own")).alias("own"), id_sequence, "id"
    )
    with_tokens = exploded.join(
        broadcast(encoded_df.sparkSession.createDataFrame(token_table)), "id", "left"
    )
    concat_tokens = partial(
        _concat_decoded_tokens,
        id_count=max(vocabulary.values()) + 1,
        decoder=tokenizer.decoder,
    )
    schema = StructType([exploded.schema["own"]]).add("text", "string")
    return with_tokens.mapInArrow(concat_tokens, schema).select("own.*", "text")


def _collect_rare_word_ids(
    rare_words: DataFrame, encoded_words: DataFrame
) -> DataFrame:
    """Return ``(doc_id, rare)`` with the packed token ids of each document's rare words, ordered by position."""
    joined = stored(
        rare_words.join(encoded_words.hint("merge"), "word").select(
            "doc_id", "position", "ids"
        )
    )
    ordered_ids = sort_array(collect_list(struct("position", "ids")))["ids"]
    return joined.repartition("doc_id").groupBy("doc_id").agg(ordered_ids.alias("rare"))


def _pretokenize(tokenizer: Tokenizer) -> tuple[Column, Column]:
    """Split ``text`` into one or more words at boundaries no token spans. Return an array column and a task input column.

    Words without spaces are much faster to transfer to a task as a single space-delimited string.
    """
    if is_byte_level(tokenizer):
        return (split("text", "(?<=[!-~])(?= )"),) * 2
    sample_encoding = tokenizer.encode(
        " a\t\n\x0b\x0c\r b c ", add_special_tokens=False
    )
    if (
        sample_encoding.ids
        != tokenizer.encode(
            list("abc"), is_pretokenized=True, add_special_tokens=False
        ).ids
    ):
        raise ValueError("the tokenizer neither is byte-level nor drops white space")
    space_delimited = replace("text", lit("\n"), lit(" "))
    return split(space_delimited, " "), space_delimited


def _encode_distinct_words(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "word"):
        yield batch.append_column(
            "ids", encode_words(tokenizer.value, batch["word"].to_pylist())
        )


def _lookup_word_ranks(
    batches: Iterator[pa.RecordBatch], frequent: Broadcast
) -> Iterator[tuple]:
    """Yield document ids, flattened words, 1-based frequency ranks (0 for rare words) and document offsets."""
    for batch in split_batches(batches, "words", 2 * BATCH_BYTES):
        column = batch["words"]
        words, offsets = flatten_lists(
            column if pa.types.is_list(column.type) else pc.split_pattern(column, " ")
        )
        dict_encoded = words.dictionary_encode()
        ranks = lookup_word_indices(frequent.value, dict_encoded.dictionary) + 1
        yield batch["doc_id"], words, ranks[dict_encoded.indices.to_numpy()], offsets


def _extract_rare_words(
    batches: Iterator[pa.RecordBatch], frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    for doc_ids, words, ranks, offsets in _lookup_word_ranks(batches, frequent):
        rare_indices = np.flatnonzero(ranks == 0)
        doc_indices = offsets.searchsorted(rare_indices, "right") - 1
        positions = (rare_indices - offsets[doc_indices]).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "position": positions,
                "word": words.take(rare_indices),
            }
        )


def _pack_ranks(
    batches: Iterator[pa.RecordBatch], frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Compress each document's word ranks, split into byte planes so the high-order bytes compress well."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for doc_ids, _, ranks, offsets in _lookup_word_ranks(batches, frequent):
        byte_planes = ranks.view(np.uint8).reshape(-1, 4).T
        packed = [
            compress(byte_planes[:, start:stop].tobytes())
            for start, stop in pairwise(offsets)
        ]
        yield pa.record_batch({"doc_id": doc_ids, "ranks": packed})


def _assemble_token_ids(
    batches: Iterator[pa.RecordBatch], frequent: Broadcast, with_bytes: bool
) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in split_batches(batches, "ranks", _PACKED_BYTES):
        byte_planes = [
            np.frombuffer(decompress(packed), np.uint8).reshape(4, -1)
            for packed in batch["ranks"].to_pylist()
        ]
        word_indices = np.hstack(byte_planes).T.ravel().view(np.int32) - 1
        rare_ids = flatten_lists(batch["rare"])[0]
        word_indices[word_indices < 0] = len(frequent.value) + np.arange(len(rare_ids))
        ids, word_offsets = unpack_binary(
            pa.concat_arrays([frequent.value, rare_ids]).take(word_indices), ID_DTYPE
        )
        offsets = word_offsets[
            lengths_to_offsets([doc_planes.shape[1] for doc_planes in byte_planes])
        ]
        result = pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": to_list_array(ids, offsets)}
        )
        yield (
            result.append_column("id_bytes", pack_binary(ids, offsets))
            if with_bytes
            else result
        )


def _align_batches_to_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the joined rows so that no document spans two batches.

    A broadcast join preserves partitioning and row order, so regrouping needs neither a shuffle nor a sort.
    """
    buffered = []
    for batch in batches:
        if buffered and (start := pc.index(batch["ids"].is_valid(), True).as_py()) >= 0:
            yield pa.concat_batches([*buffered, batch[:start]])
            buffered, batch = [], batch[start:]
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def _concat_decoded_tokens(
    batches: Iterator[pa.RecordBatch], id_count: int, decoder: Decoder | None
) -> Iterator[pa.RecordBatch]:
    def to_lookup_indices(ids: pa.Array) -> np.ndarray:
        """Map token ids to lookup array indices. Null and out-of-range ids share the last slot."""
        return ids.fill_null(-1).to_numpy().clip(-1, id_count)

    id_to_row = np.zeros(id_count + 1, np.int32)
    for batch in _align_batches_to_documents(batches):
        documents = batch.filter(batch["ids"].is_valid())
        ids, offsets = flatten_lists(documents["ids"])
        id_to_row[to_lookup_indices(batch["id"])] = np.arange(len(batch))
        tokens = batch["piece"].take(id_to_row[to_lookup_indices(ids)])
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        token_lists = to_list_array(tokens, offsets)
        texts = (
            pc.binary_join(token_lists, " ")
            if decoder is None
            else list(map(decoder.decode, token_lists.to_pylist()))
        )
        yield pa.record_batch({"own": documents["own"], "text": texts})
    release_memory()
