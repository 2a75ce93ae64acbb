"""Subword tokenization from a ``tokenizers`` library file, computed per word instead of per text."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer, models, pre_tokenizers

from nearkin.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    pack_binary,
    flatten_lists,
    unpack_binary,
)

# File names of the public tokenizers used by the built-in queries.
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Packed ids are little-endian 32-bit integers.
ID_DTYPE = "<i4"

# An encoder's word-to-ids cache stops growing at this size. Frequent words appear early, so no eviction is needed.
CACHE_BYTES = 1 << 26

_WORDS_PER_CALL = 512
_WORDS_PER_MERGE = 128

# Latin and Cyrillic characters that are letters in every Unicode version, and a lookup of byte pairs ending in one.
_LETTERS = "".join(
    filter(
        str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x180), *range(0x400, 0x460)])
    )
)
_ENDS_IN_LETTER = np.isin(
    np.arange(1 << 16), [int.from_bytes(letter.encode()) for letter in _LETTERS]
).reshape(256, -1)
_ENDS_IN_LETTER |= _ENDS_IN_LETTER[0]

# Byte-level vocabularies map visible bytes to themselves and the rest to consecutive code points from U+0100.
_NEEDS_REMAPPING = np.array(
    [byte == ord(" ") or not chr(byte).isprintable() for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _NEEDS_REMAPPING, 0xFF + np.cumsum(_NEEDS_REMAPPING), np.arange(256)
).astype("<u2")

# The null byte serves as a word separator, provided the vocabulary never merges it.
_SEPARATOR_CHAR = chr(_BYTE_TO_UNICODE[0])

# Possible first and second-to-last bytes of non-ASCII whitespace characters in UTF-8.
_IS_SPACE_LEAD_BYTE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_IS_SPACE_PENULTIMATE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. It is shipped to the tasks, so executors do not need the file."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def is_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokens reproduce a text's bytes exactly, with each space attached to the following word."""
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    spans_boundaries = any(
        token.lstrip or token.rstrip or set(token.content) & set(" \n.,")
        for token in added_tokens
    )
    return is_plain_byte_level and tokenizer.normalizer is None and not spans_boundaries


def encode_words(tokenizer: Tokenizer, words: Sequence[str]) -> pa.Array:
    """Encode each word independently and return its packed token ids."""
    ids, lengths = [], []
    for batch in batched(words, _WORDS_PER_CALL):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        lengths += np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(batch)
        ).tolist()
    return pack_binary(np.array(ids, ID_DTYPE), lengths_to_offsets(lengths))


def pack_token_ids(ids: Column | str) -> Column:
    """Pack an array column of token ids into bytes, the format used for checksums."""

    @arrow_udf("binary")
    def pack_little_endian(id_lists: pa.Array) -> pa.Array:
        values, offsets = flatten_lists(id_lists)
        return pack_binary(values.to_numpy().astype(ID_DTYPE, copy=False), offsets)

    return pack_little_endian(ids)


class ByteLevelEncoder:
    """Caching encoder that produces the same ids as a byte-level tokenizer, calling it only for uncached words."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        if not is_byte_level(tokenizer):
            raise ValueError("a byte-level tokenizer without a normalizer is needed")
        self.tokenizer = tokenizer
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids with per-text offsets."""
        data, text_offsets = unpack_binary(texts, "u1")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[_find_token_boundaries(data)] = is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_binary(data, boundaries).view(pa.string()).dictionary_encode()
        return self.encode(
            TokenizedTexts(
                words.dictionary,
                words.indices.to_numpy(),
                boundaries.searchsorted(text_offsets),
            )
        )

    def encode(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`encode_texts`, for texts that are already split into words."""
        vocabulary = words.vocabulary.cast(pa.string())
        vocab_indices = pc.index_in(self._known["word"], vocabulary)
        cache_hits = vocab_indices.drop_null().to_numpy()
        is_new = np.ones(len(vocabulary), bool)
        is_new[cache_hits] = False
        new_entries = self._ask(vocabulary.filter(is_new))
        packed = pa.concat_arrays(
            [
                *self._known["ids"].filter(vocab_indices.is_valid()).chunks,
                *new_entries["ids"].chunks,
            ]
        )
        if self._known.nbytes < CACHE_BYTES:
            self._known = pa.concat_tables([self._known, new_entries])

        packed_indices = np.empty(len(vocabulary), np.int32)
        packed_indices[np.concatenate([cache_hits, np.flatnonzero(is_new)])] = (
            np.arange(len(vocabulary))
        )
        ids, offsets = unpack_binary(
            packed.take(packed_indices).take(words.codes), ID_DTYPE
        )
        return ids, offsets[words.offsets]

    @cached_property
    def _merger(self) -> Tokenizer | None:
        """A BPE-only tokenizer without pre-tokenization, or None if separator-joined words could encode differently."""
        model = self.tokenizer.model
        if not isinstance(model, models.BPE):
            return None
        needs_word_boundaries = (
            model.ignore_merges
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        separator_never_merged = [
            token
            for token in self.tokenizer.get_vocab(False)
            if _SEPARATOR_CHAR in token
        ] == [_SEPARATOR_CHAR]
        has_alpha_added_token = any(
            token.content.isalpha()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        return (
            Tokenizer(model)
            if separator_never_merged
            and not needs_word_boundaries
            and not has_alpha_added_token
            else None
        )

    def _ask(self, words: pa.Array) -> pa.Table:
        """Tokenize words into a ``(word, ids)`` table.

        Pre-tokenization is slower than BPE merging, so it is skipped where possible for runs of letters, which
        do not need it.
        """
        if self._merger is None:
            return pa.table(
                {"word": words, "ids": encode_words(self.tokenizer, words.to_pylist())}
            )
        is_alpha = pc.match_substring_regex(words, f"^ ?[{_LETTERS}]+$")
        packed = pc.replace_with_mask(
            words.cast(pa.binary()), is_alpha, self._merge(words.filter(is_alpha))
        )
        non_alpha_ids = encode_words(
            self.tokenizer, words.filter(pc.invert(is_alpha)).to_pylist()
        )
        return pa.table(
            {
                "word": words,
                "ids": pc.replace_with_mask(packed, pc.invert(is_alpha), non_alpha_ids),
            }
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        """Return packed ids for runs of letters, applying BPE merges in batches with a separator after each word."""
        data, offsets = unpack_binary(words, "u1")
        byte_level_text = (
            _BYTE_TO_UNICODE[np.insert(data, offsets[1:], 0)]
            .tobytes()
            .decode("utf-16-le")
        )
        batch_offsets = [
            *(offsets + np.arange(len(offsets)))[::_WORDS_PER_MERGE],
            len(byte_level_text),
        ]
        encodings = (
            self._merger.encode_batch_fast([byte_level_text[start:stop]])[0]
            for start, stop in pairwise(batch_offsets)
        )
        ids = np.concatenate(
            [np.array(encoding.ids, ID_DTYPE) for encoding in encodings]
        )
        separator_indices = np.flatnonzero(
            ids == self._merger.token_to_id(_SEPARATOR_CHAR)
        )
        return pack_binary(
            np.delete(ids, separator_indices),
            np.append(0, separator_indices - np.arange(len(separator_indices))),
        )


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return byte offsets in UTF-8 text that no byte-level token spans.

    Boundaries fall before a space or newline that follows non-whitespace, after such a newline unless the next
    character could be whitespace, and before a period or comma that follows a letter.
    """
    candidates = np.flatnonzero(data[2:] <= ord(".")) + 2
    current_byte = data[candidates]
    prev_byte = data[candidates - 1]
    second_prev_byte = data[candidates - 2]
    follows_non_space = (prev_byte > ord(" ")) & ~(
        (prev_byte >= 0x80) & _IS_SPACE_PENULTIMATE_BYTE[second_prev_byte]
    )
    spaces, newlines = (
        candidates[follows_non_space & (current_byte == ord(char))] for char in " \n"
    )
    next_byte = data.take(newlines + 1, mode="clip")
    line_starts = newlines[(next_byte > ord(" ")) & ~_IS_SPACE_LEAD_BYTE[next_byte]] + 1
    punctuation = candidates[(current_byte == ord(".")) | (current_byte == ord(","))]
    return np.concatenate(
        [
            spaces,
            newlines,
            line_starts,
            punctuation[_ENDS_IN_LETTER[data[punctuation - 2], data[punctuation - 1]]],
        ]
    )
