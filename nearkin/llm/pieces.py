"""Encode texts to SentencePiece ids and decode them, exactly matching the SentencePiece library for BPE models.

BPE never merges across two bytes that are not adjacent in any piece, such as a letter followed by a space. Each task
splits its texts into *words* at these boundaries, encodes the words that are not in its cache, and concatenates the
ids. Only the model is broadcast and nothing is shuffled, so duplicate texts and frequent words increase cache hits
instead of causing skew.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from nearkin.llm.batches import (
    to_list_array,
    pack_binary,
    lookup_word_indices,
    slice_by_size,
    split_batches,
    flatten_lists,
    unpack_binary,
)
from nearkin.llm.dataflow import prepare_document_texts, broadcast_model
from nearkin.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARKER,
    UNKNOWN,
    SentencePieceModel,
)

PIECE_MODEL = "piece_bpe_32k.model"

# Bytes of words passed to the automaton per call, limited because it reports several matches per character.
SEARCH_BYTES = 1 << 17

# Approximate size limit, in bytes, of each worker's cache of words and their ids.
REMEMBERED_BYTES = 1 << 25

# Number of ids decoded per chunk.
_DECODED_IDS = 1 << 20

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode(docs: DataFrame, model_file: str, with_ends: bool = True) -> DataFrame:
    """Return ``(doc_id, ids)`` for each text, adding the model's BOS and EOS ids if ``with_ends`` is set.

    A null text is treated as empty and has no ids besides BOS and EOS. Control piece names are encoded as ordinary
    text, and invalid UTF-8 is replaced with U+FFFD. Rows with a null ``doc_id`` are dropped, and the rest are
    deduplicated by ``doc_id``, keeping the maximum text. Other columns are ignored; empty input produces empty output.
    """
    model = SentencePieceModel(model_file)
    if with_ends and None in (model.begin_id, model.end_id):
        raise ValueError(f"{model_file} has no ids for the begin and the end")
    texts = prepare_document_texts(docs).withColumn("text", make_valid_utf8("text"))
    encode_fn = partial(
        _encode_batches,
        encoder=broadcast_model(docs.sparkSession, _PieceEncoder(model)),
        with_ends=with_ends,
    )
    return texts.mapInArrow(encode_fn, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing column of that name.

    Control ids produce no text, and each invalid UTF-8 byte becomes U+FFFD. A null list is treated as empty.
    Null and out-of-vocabulary ids decode as the unknown piece. All rows are kept, including duplicates.
    """
    byte_table = broadcast_model(
        encoded.sparkSession, _PieceByteTable(SentencePieceModel(model_file))
    )

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                byte_table.value.texts(id_lists[chunk])
                for chunk in slice_by_size(id_lists, _DECODED_IDS)
            ]
        )

    return encoded.withColumn("text", decode_ids("ids"))


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, with_ends: bool
) -> Iterator[pa.RecordBatch]:
    bos_eos_ids = encoder.value.model.begin_id, encoder.value.model.end_id
    for batch in split_batches(batches, "text"):
        ids, offsets = encoder.value.encode(batch["text"])
        if with_ends:
            ids = np.insert(
                ids, np.repeat(offsets, 2)[1:-1], np.tile(bos_eos_ids, len(batch))
            )
            offsets += 2 * np.arange(len(offsets))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": to_list_array(ids, offsets)}
        )


class _PieceEncoder:
    """Encoder that caches recent words, splitting texts between bytes never adjacent within a piece or character."""

    def __init__(self, model: SentencePieceModel) -> None:
        self.model = model
        self.words = pa.array([], pa.binary())
        self.ids = pa.array([], pa.list_(pa.int32()))
        self.is_cut = np.ones((256, 256), bool)
        self.is_cut[:, 0x80:0xC0] = False
        self.is_cut[
            *np.transpose(
                [pair for text in model.scores for pair in pairwise(text.encode())]
            )
        ] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened piece ids and per-text offsets."""
        words, word_offsets = self._cut(texts)
        cache_indices = lookup_word_indices(self.words, words.dictionary)
        uncached_words = words.dictionary.filter(cache_indices < 0)
        id_chunks = [self.ids]
        for chunk in slice_by_size(uncached_words, SEARCH_BYTES):
            ids, offsets = self.model.encode_words(
                uncached_words[chunk].cast(pa.string()).to_numpy(zero_copy_only=False)
            )
            id_chunks.append(to_list_array(np.array(ids, np.int32), offsets))
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(
            len(uncached_words)
        )
        self.words, self.ids = pa.concat_arrays(
            [self.words, uncached_words]
        ), pa.concat_arrays(id_chunks)
        batch_word_ids = self.ids.take(cache_indices)
        if self.words.nbytes + self.ids.nbytes > REMEMBERED_BYTES:
            self.words, self.ids = words.dictionary, batch_word_ids
        ids, offsets = flatten_lists(batch_word_ids.take(words.indices))
        return ids.to_numpy(), offsets[word_offsets]

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into words and return them with per-text offsets. Non-empty texts are prefixed with a space."""
        prefixed_texts = pc.binary_replace_slice(
            pc.replace_substring(texts, SPACE_MARKER, " "), 0, 0, " "
        )
        data, offsets = unpack_binary(
            pc.if_else(pc.equal(texts, ""), texts, prefixed_texts), np.uint8
        )
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = self.is_cut.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        return pack_binary(data, starts).dictionary_encode(), starts.searchsorted(
            offsets
        )


class _PieceByteTable:
    """Lookup table from piece id to decoded bytes."""

    def __init__(self, model: SentencePieceModel) -> None:
        special_texts = {CONTROL: "", UNKNOWN: model.unknown_text}
        piece_bytes = [
            special_texts.get(kind, text).encode()
            for kind, text in zip(model.kinds, model.texts, strict=True)
        ]
        for byte, piece_id in enumerate(model.byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        # Strip the leading space that encoding adds to the first piece of a text.
        first_piece_bytes = [
            text.removeprefix(b" ") if model.kinds[i] == NORMAL else text
            for i, text in enumerate(piece_bytes)
        ]
        self.surfaces = pa.array([*piece_bytes, *first_piece_bytes], pa.binary())
        self.kinds = model.kinds
        self.unknown_id = int(np.argmax(model.kinds == UNKNOWN))

    def texts(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.kinds)), ids, self.unknown_id)
        kinds = self.kinds[ids]
        non_control_positions = np.append(np.flatnonzero(kinds != CONTROL), len(ids))
        first_positions = non_control_positions[
            non_control_positions.searchsorted(offsets[:-1])
        ]
        ids[first_positions[first_positions < offsets[1:]]] += len(self.kinds)
        surfaces = self.surfaces.take(ids)

        # A multi-byte character cannot span two texts or a control id.
        after_control = np.flatnonzero((kinds == BYTE) & np.roll(kinds == CONTROL, 1))
        segment_offsets = np.union1d(offsets, after_control)
        segments = pc.binary_join(to_list_array(surfaces, segment_offsets), b"")
        try:
            segments = segments.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                segment.decode(errors="surrogateescape")
                for segment in segments.to_pylist()
            )
            segments = pa.array(
                [
                    _ESCAPED_BYTE.sub("\N{REPLACEMENT CHARACTER}", segment)
                    for segment in escaped
                ]
            )
        return pc.binary_join(
            to_list_array(segments, segment_offsets.searchsorted(offsets)), ""
        )
