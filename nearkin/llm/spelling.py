"""Group rare spelling variants under a frequent word at edit distance 1.

Word pairs are found by composing the vocabulary's minimal acceptor with a one-edit transducer and with itself.
A web-scale vocabulary does not fit on one machine, so the full acceptor is never built. The composition has one
initial state per word length. Spark partitions by initial state, and each task builds only the part reachable from
its own states.

A state with too many words is split into two kinds of smaller states, since a single edit leaves one half of a word
intact (Mihov and Schulz 2004): one per prefix, which reads the suffixes, and one per suffix, which reads the
prefixes. Every pair is accepted from exactly one initial state.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    length,
    lit,
    regexp_extract_all,
    translate,
)

from nearkin.llm.acceptors import Acceptor, find_one_edit_pairs
from nearkin.llm.batches import lengths_to_offsets, release_memory, unpack_binary
from nearkin.llm.dataflow import join_by_size, prepare_document_texts, stored
from nearkin.operators.components import find_roots

# Regex character ranges for words: ASCII letters and the upper quarter of Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"

# An initial state is split while it exceeds either limit: its word count, or the unread letters per word.
STATE_WORDS = 1 << 12
STATE_LETTERS = 1 << 10

# Approximate size in bytes of the input rows used to build one acceptor.
ACCEPTOR_BYTES = 1 << 22


def extract_word_occurrences(
    docs: DataFrame, min_length: int = 7, letters: str = LETTERS
) -> DataFrame:
    """Return ``(doc_id, word)`` for every maximal run of at least ``min_length`` letters, with A-Z lowercased.

    Null and empty texts produce no words. Rows with a null id are dropped, and duplicate ids keep the maximum
    text. Other columns are ignored; empty input gives an empty result.
    """
    matches = regexp_extract_all(
        "text", lit(f"[{letters}]{{{max(1, min_length)},}}+"), 0
    )
    words = (
        prepare_document_texts(docs)
        .select("doc_id", explode_outer(matches).alias("word"))
        .dropna()
    )
    return words.withColumn("word", translate("word", ascii_uppercase, ascii_lowercase))


def count_words(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return ``(word, n)`` counts for words that meet ``min_length`` and ``min_count``. Null words are dropped."""
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    return counts.where((length("word") >= min_length) & (col("n") >= min_count))


def find_near_word_pairs(vocabulary: DataFrame) -> DataFrame:
    """Return ``(word_a, n_a, word_b, n_b)`` for word pairs at Levenshtein distance 1, measured in code points.

    ``vocabulary`` must be a materialized table of distinct, non-empty words and their counts. Each pair appears once.
    """
    entries = _assign_initial_states(vocabulary).selectExpr(
        "state",
        "length(word) > length AS is_longer",
        "substring(word, head + 1, length(word) - head - tail) AS unread",
        "tail = 0 AS may_grow",
        "word",
        "n",
    )
    partitioned = entries.repartition("state").sortWithinPartitions(
        "state", "is_longer", "unread"
    )
    find_pairs = partial(_find_pairs_in_batches, acceptor_bytes=ACCEPTOR_BYTES)
    return partitioned.mapInArrow(
        find_pairs, "word_a string, n_a bigint, word_b string, n_b bigint"
    )


def group_variants(vocabulary: DataFrame, min_frequency_ratio: int = 10) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each word in a ``(word, n)`` table.

    A word's ``form`` is its most frequent neighbor at edit distance 1, with ties broken by code-point order. It is
    null unless that neighbor is at least ``min_frequency_ratio`` times as frequent as the word. ``root`` is the
    word reached by following ``form`` links transitively.

    Rows without a word or a positive count are dropped, and counts for duplicate words are summed. Words may have
    any length. Other columns are ignored; empty input gives an empty result.
    """
    if min_frequency_ratio < 2:
        raise ValueError("a form has to be at least twice as frequent as its variants")
    valid_rows = vocabulary.where("word != '' AND n > 0")
    words = stored(
        valid_rows.groupBy("word").agg(F.sum("n").cast("bigint").alias("n")),
        dictionaries=False,
    )
    edge_structs = ", ".join(
        f"struct(word_{a} AS word, word_{b} AS near, n_{b} AS near_n)"
        for a, b in ("ab", "ba")
    )
    neighbors = (
        find_near_word_pairs(words)
        .selectExpr(f"inline(array({edge_structs}))")
        .groupBy("word")
    )
    top_neighbors = neighbors.agg(
        count("*").alias("n_near"), expr("min(struct(-near_n AS rarity, near)) AS best")
    )
    meets_ratio = f"-best.rarity div {min_frequency_ratio} >= n"
    with_forms = stored(
        words.join(top_neighbors.hint("merge"), "word", "left").selectExpr(
            "word",
            f"if({meets_ratio}, best.near, NULL) AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            f"if({meets_ratio}, -best.rarity, NULL) AS form_n",
        )
    )
    roots = find_roots(with_forms.select("word", "form").dropna()).selectExpr(
        "id AS word", "root"
    )
    with_roots = with_forms.join(roots.hint("merge"), "word", "left")
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _assign_initial_states(vocabulary: DataFrame) -> DataFrame:
    """Return one row per word and initial state it is read from, splitting oversized states.

    A state covers the pairs whose shorter word has a given ``length`` and that share a given prefix of ``head``
    letters and suffix of ``tail`` letters.
    """
    state_key = expr(
        "concat_ws(' ', length, head, tail, left(word, head) || right(word, tail))"
    )
    entries = vocabulary.selectExpr(
        "word",
        "n",
        "explode(array(length(word), length(word) - 1)) AS length",
        "0 AS head",
        "0 AS tail",
    )
    n_unread = "(length - head - tail)"
    split_structs = f"struct(head + int({n_unread} div 2) AS head, tail), struct(head, tail + int(({n_unread} + 1) div 2) AS tail)"
    finalized_entries = []
    while True:
        entries = entries.withColumn("state", state_key)
        state_sizes = entries.groupBy("state").agg(
            count("*").alias("words"), expr(f"max({n_unread}) AS letters")
        )
        # A single unread letter cannot be split further; the alphabet size then bounds the word count.
        is_oversized = (
            f"letters > 1 AND words > if(letters > {STATE_LETTERS}, 1, {STATE_WORDS})"
        )
        oversized_states = stored(state_sizes.where(is_oversized).select("state"))
        if oversized_states.isEmpty():
            return reduce(DataFrame.unionByName, finalized_entries, entries)
        finalized_entries.append(
            join_by_size(entries, oversized_states, "state", "left_anti")
        )
        entries_to_split = join_by_size(entries, oversized_states, "state", "left_semi")
        entries = stored(
            entries_to_split.selectExpr(
                "word", "n", "length", f"inline(array({split_structs}))"
            ),
            dictionaries=False,
        )


def _find_pairs_in_batches(
    batches: Iterator[pa.RecordBatch], acceptor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for rows in _align_batches_to_states(batches, acceptor_bytes):
        state_ids = rows["state"].dictionary_encode().indices.to_numpy()
        in_multiword_state = np.bincount(state_ids)[state_ids] > 1
        if not in_multiword_state.any():
            continue
        rows = rows.filter(in_multiword_state)
        state_ids = state_ids[in_multiword_state]
        # Within a state, the shorter and longer words form two consecutive groups.
        group_starts = np.flatnonzero(
            np.diff(
                2 * state_ids + rows["is_longer"].to_numpy(zero_copy_only=False),
                prepend=-1,
            )
        )
        code_points = np.frombuffer(
            unpack_binary(rows["unread"], np.uint8)[0]
            .tobytes()
            .decode()
            .encode("utf-32-le"),
            "<u4",
        )
        acceptor = Acceptor(
            code_points,
            lengths_to_offsets(pc.utf8_length(rows["unread"]).to_numpy()),
            group_starts,
        )

        shorter_groups = np.flatnonzero(pc.invert(rows["is_longer"].take(group_starts)))
        groups_with_longer = np.flatnonzero(np.diff(state_ids[group_starts]) == 0)
        upper, lower = (
            acceptor.initial.take(
                np.append(shorter_groups, groups_with_longer + offset)
            )
            for offset in (1, 0)
        )
        word_counts = rows.select(["word", "n"])
        may_grow = rows["may_grow"].to_numpy(zero_copy_only=False)
        for a, b in find_one_edit_pairs(acceptor, upper, lower, may_grow):
            if len(a):
                columns = [*word_counts.take(a).columns, *word_counts.take(b).columns]
                yield pa.record_batch(columns, names=["word_a", "n_a", "word_b", "n_b"])
    release_memory()


def _align_batches_to_states(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``state`` to about ``target_bytes`` each, never splitting a state across batches."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(chunk.nbytes for chunk in buffered) >= target_bytes:
            rows = pa.concat_batches(buffered)
            last_state_start = pc.index(rows["state"], rows["state"][-1]).as_py()
            yield rows[:last_state_start]
            buffered = [rows[last_state_start:]]
    if buffered:
        yield pa.concat_batches(buffered)
