"""Detect benchmark contamination in documents using approximate word-level matching.

An item that allows ``k`` word edits is split into ``k + 1`` segments, so any match contains at least one segment
exactly (the pigeonhole principle). An Aho-Corasick automaton finds the segments, and Myers's bit-parallel
algorithm (1999) computes the edit distance around each hit that contains enough of the item's words. Matching
only scans the documents and never shuffles them.

Items often share a phrase such as "which of the following". Segment boundaries are chosen so that every segment
includes words specific to its item. Otherwise each occurrence of the phrase would be a candidate for all those items.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from nearkin.llm.batches import (
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    tokenize_normalized,
    split_batches,
)
from nearkin.llm.dataflow import (
    prepare_document_texts,
    deduplicate_by_id,
    stored,
    exclude_documents,
)

# Large benchmarks are broadcast in blocks of about this many bytes. Each block costs one scan of the documents.
BLOCK_BYTES = 1 << 22

# Length of the word n-grams used to detect phrases shared between items.
_PHRASE_WORDS = 3

_LEAK = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "distance": pa.int32(),
        "start_word": pa.int32(),
        "end_word": pa.int32(),
        "item_words": pa.int32(),
    }
)


class _BenchmarkItem(NamedTuple):
    words: tuple[str, ...]
    budget: int
    item_ids: list[int]


def find_contamination(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.2
) -> DataFrame:
    """Find approximate matches of ``(item_id, text)`` benchmark items in documents.

    Returns ``(doc_id, item_id, distance, start_word, end_word, item_words)``, one row per matching pair. An item
    matches if its word-level edit distance to a passage of the document is at most ``error_rate`` times its word
    count, ignoring case, punctuation and whitespace. The closest passage is reported as a half-open range of word
    positions, with ties broken by the earliest end.

    All items with at least one word are searched. Very short items can match by chance; use ``item_words`` to filter
    them. Null and empty documents never match. In both inputs, rows with a null id are dropped, duplicate ids keep the
    lexicographically greatest text, and other columns are ignored. The result is empty if either input is empty.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be in [0, 1)")
    texts = prepare_document_texts(docs)
    items = deduplicate_by_id(
        items.select(col("item_id").cast("bigint"), "text"), "item_id"
    ).dropna()
    num_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1) / BLOCK_BYTES
    )

    match_dfs = []
    for block_id in range(num_blocks):
        block_items = items.where(
            pmod(xxhash64("item_id"), lit(num_blocks)) == block_id
        )
        broadcast_items = docs.sparkSession.sparkContext.broadcast(
            block_items.toArrow()
        )
        scan = partial(
            _scan_for_contamination, shipped=broadcast_items, error_rate=error_rate
        )
        match_dfs.append(stored(texts.mapInArrow(scan, from_arrow_schema(_LEAK))))
        broadcast_items.destroy()
    return reduce(DataFrame.union, match_dfs)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.2, min_item_words: int = 1
) -> DataFrame:
    """Drop documents that match an item of at least ``min_item_words`` words, preserving all columns.

    See :func:`find_contamination` for the matching rules.
    """
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs,
        find_contamination(docs, items, error_rate).where(
            col("item_words") >= min_item_words
        ),
    )


def find_closest_passage(
    pattern: Sequence[str], text: Sequence[str], anchored: bool = False
) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any passage of ``text``, and the earliest end of such a passage.

    If ``anchored``, the passage must be a prefix of ``text``. Following Myers's algorithm, each column of the distance
    matrix is encoded as two bit vectors: ``vp`` and ``vn`` mark the rows with a vertical delta of +1 and -1.
    Likewise, ``hp`` and ``hn`` mark the horizontal deltas, and ``d0`` marks a diagonal delta of zero.
    """
    word_masks: dict[str, int] = defaultdict(int)
    for row, word in enumerate(pattern):
        word_masks[word] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << (len(pattern) - 1)
    vp, vn, distance = full_mask, 0, len(pattern)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        match_mask = word_masks.get(word, 0)
        d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & last_bit) - bool(hn & last_bit)
        hp = hp << 1 | anchored
        vp = (hn << 1 | ~(d0 | hp)) & full_mask
        vn = hp & d0 & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _scan_for_contamination(
    batches: Iterator[pa.RecordBatch], shipped: Broadcast, error_rate: float
) -> Iterator[pa.RecordBatch]:
    items = [
        item for item in _deduplicate_items(shipped.value, error_rate) if item.words
    ]
    if not items:
        return
    automaton = _build_segment_automaton(items)
    for batch in split_batches(batches, "text"):
        tokenized = tokenize_normalized(batch["text"])
        words = tokenized.vocabulary.take(tokenized.codes)
        matches = []
        for (row, item_index), starts in _find_candidate_starts(
            automaton, tokenized, words
        ).items():
            item, doc_words = (
                items[item_index],
                words[tokenized.offsets[row] : tokenized.offsets[row + 1]],
            )
            if passage := _verify_candidates(item, doc_words, starts):
                doc_id = batch["doc_id"][row].as_py()
                matches += [
                    (doc_id, item_id, *passage, len(item.words))
                    for item_id in item.item_ids
                ]
        if matches:
            yield pa.record_batch(
                [list(column) for column in zip(*matches, strict=True)], schema=_LEAK
            )


def _deduplicate_items(table: pa.Table, error_rate: float) -> list[_BenchmarkItem]:
    tokenized = tokenize_normalized(table["text"].combine_chunks())
    word_lists = to_list_array(
        tokenized.vocabulary.take(tokenized.codes), tokenized.offsets
    ).to_pylist()
    ids_by_words = defaultdict(list)
    for item_id, words in zip(table["item_id"].to_pylist(), word_lists, strict=True):
        ids_by_words[tuple(words)].append(item_id)
    return [
        _BenchmarkItem(words, math.floor(round(error_rate * len(words), 9)), item_ids)
        for words, item_ids in ids_by_words.items()
    ]


def _build_segment_automaton(items: list[_BenchmarkItem]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that maps each segment to its ``(item index, end word offset)`` postings."""
    segment_index = defaultdict(list)
    phrase_counts = Counter(
        phrase for item in items for phrase in set(_hash_phrases(item.words))
    )
    for item_index, item in enumerate(items):
        for start, end in pairwise(_compute_segment_bounds(item, phrase_counts)):
            segment_index[" ".join(item.words[start:end])].append((item_index, end))
    automaton = ahocorasick.Automaton()
    for segment, postings in segment_index.items():
        automaton.add_word(f" {segment} ", postings)
    automaton.make_automaton()
    return automaton


def _hash_phrases(words: tuple[str, ...]) -> list[int]:
    return [
        hash(words[i : i + _PHRASE_WORDS])
        for i in range(len(words) - _PHRASE_WORDS + 1)
    ]


def _compute_segment_bounds(
    item: _BenchmarkItem, phrase_counts: Counter[int]
) -> list[int]:
    """Return the boundaries of segments of roughly equal weight, down-weighting words in phrases that many items share."""
    num_words = len(item.words)
    num_segments = item.budget + 1
    frequencies = [phrase_counts[phrase] for phrase in _hash_phrases(item.words)]
    weights = (
        1 / max(frequencies[max(0, i + 1 - _PHRASE_WORDS) : i + 1], default=1)
        for i in range(num_words)
    )
    prefix_sums = [0, *accumulate(weights)]
    min_length = min(2, num_words // num_segments)
    bounds = [0]
    for segment in range(1, num_segments):
        target = bisect_left(prefix_sums, prefix_sums[-1] * segment / num_segments)
        bounds.append(
            min(
                max(target, bounds[-1] + min_length),
                num_words - (num_segments - segment) * min_length,
            )
        )
    return [*bounds, num_words]


def _find_candidate_starts(
    automaton: ahocorasick.Automaton, tokenized: TokenizedTexts, words: pa.Array
) -> dict[tuple[int, int], set[int]]:
    """Map each ``(document row, item index)`` to the item start positions implied by exact segment matches."""
    text = pc.binary_join(
        to_list_array(words, np.array([0, len(words)])), pa.scalar(" ", words.type)
    )[0].as_py()
    space_offsets = lengths_to_offsets(
        pc.utf8_length(tokenized.vocabulary).to_numpy()[tokenized.codes] + 1
    )
    candidates = defaultdict(set)
    for end_char, postings in automaton.iter(f" {text} "):
        end_word = space_offsets.searchsorted(end_char)
        row = int(tokenized.offsets.searchsorted(end_word)) - 1
        for item_index, segment_end in postings:
            candidates[row, item_index].add(
                int(end_word - tokenized.offsets[row]) - segment_end
            )
    return candidates


def _verify_candidates(
    item: _BenchmarkItem, doc_words: pa.Array, starts: Iterable[int]
) -> tuple[int, int, int] | None:
    """Return ``(distance, start, end)`` of the closest passage near ``starts``, or None if it exceeds the edit budget."""
    windows: list[list[int]] = []
    for start in sorted(starts):
        low = max(0, start - item.budget)
        high = start + len(item.words) + item.budget
        if windows and low <= windows[-1][1]:
            windows[-1][1] = high
        else:
            windows.append([low, high])
    distance = item.budget + 1
    end = 0
    item_vocabulary = set(item.words)
    for low, high in windows:
        window_words = doc_words[low:high].to_pylist()
        # Prefilter: each item word missing from the window costs at least one edit.
        if (
            sum(word in item_vocabulary for word in window_words)
            >= len(item.words) - item.budget
        ):
            window_distance, end_offset = find_closest_passage(item.words, window_words)
            distance, end = min((distance, end), (window_distance, low + end_offset))
    if distance > item.budget:
        return None
    preceding_words = doc_words[
        max(0, end - len(item.words) - distance) : end
    ].to_pylist()
    return (
        distance,
        end
        - find_closest_passage(item.words[::-1], preceding_words[::-1], anchored=True)[
            1
        ],
        end,
    )
