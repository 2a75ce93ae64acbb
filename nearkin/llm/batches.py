"""Arrow and NumPy helpers for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A task works on about this many bytes of text at a time, which bounds its memory. A step that keeps little per
# word affords the larger batch, in which more words repeat.
BATCH_BYTES = 1 << 22
LARGE_BATCH_BYTES = 1 << 24

_NON_WORD_PATTERN = r"[^\pL\pM\pN]+"
_UNSPACED_SCRIPTS_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"


class TokenizedTexts(NamedTuple):
    """The words of some texts. Those of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def slice_by_size(column: pa.Array, size: int = BATCH_BYTES) -> Iterator[slice]:
    """Cut a column into runs of about ``size`` bytes, or elements if it holds lists. No value is ever cut."""
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    starts = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1]
    cuts = np.flatnonzero(np.diff(starts // size, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*cuts.tolist(), len(column)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in non-empty batches, cut by :func:`slices` of ``column``. Memory is released after the last."""
    for batch in batches:
        yield from (batch[run] for run in slice_by_size(batch[column], size))
    release_memory()


def release_memory() -> None:
    """Give freed memory back to the system at the end of a task, since its worker may then lie idle for long."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of values, in 64 bits; 0 for an empty run."""
    filled = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=sums.dtype)
    return sums


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The elements of a list column and the offsets of its rows; a null list is an empty one."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column with the bytes of one run of ``values`` in each row."""
    bounds = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(values)]
    )


def unpack_binary(
    column: pa.Array, dtype: str | np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of :func:`pack`, for a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data[bounds[0] : bounds[-1]] if data else b"", dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def hash_words(words: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each word."""
    return np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            words.cast(pa.binary()).to_numpy(zero_copy_only=False),
        ),
        np.uint64,
    )


def lookup_word_indices(
    table: pa.Array | pa.ChunkedArray, vocabulary: pa.Array
) -> np.ndarray:
    """Where each of some distinct words stands in a broadcast table, or -1. The smaller side is the one hashed."""
    places = pc.index_in(table, vocabulary).fill_null(-1).to_numpy()
    rows = np.full(len(vocabulary) + 1, -1, np.int32)
    rows[places] = np.arange(len(places))
    return rows[:-1]


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """The runs of characters between ASCII white space."""
    chunks, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
    filled = pc.binary_length(chunks).to_numpy() > 0
    if not filled.all():
        chunks = chunks.filter(filled)
        offsets = lengths_to_offsets(sum_segments(filled, offsets))
    encoded = chunks.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """The runs of letters and digits, in lower case and compatibility form, whatever separates them.

    In scripts that are written without spaces, each character is a word.
    """
    chunks = tokenize_whitespace(texts)
    folded = pc.utf8_lower(pc.utf8_normalize(chunks.vocabulary, "NFKD"))
    mixed = pc.invert(pc.ascii_is_alnum(folded))
    separated = pc.replace_substring_regex(folded.filter(mixed), _NON_WORD_PATTERN, " ")
    separated = pc.replace_substring_regex(
        separated, _UNSPACED_SCRIPTS_PATTERN, r" \1 "
    )
    inner = tokenize_whitespace(pc.replace_with_mask(folded, mixed, separated))
    lengths = np.diff(inner.offsets)[chunks.codes]
    codes = inner.codes[concat_ranges(inner.offsets[chunks.codes], lengths)]
    return TokenizedTexts(
        inner.vocabulary,
        codes,
        lengths_to_offsets(sum_segments(lengths, chunks.offsets)),
    )
