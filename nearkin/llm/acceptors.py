"""Minimal finite-state acceptor for sets of words, and its composition with a one-edit transducer and itself.

Each set has its own initial state and contains words of a single length. Equivalent states are merged bottom-up
from the final state (Revuz 1992). A merged state no longer identifies the word that led to it, so each arc stores
the number of words it skips, and the sum along a path is the word's index (Lucchesi and Kowaltowski 1993).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from nearkin.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    sum_segments,
    unpack_binary,
)

FINAL = 0

# Approximate limit on the number of arc pairs expanded in one composition step.
STEP_ARCS = 1 << 19

_LOW_HALF = (1 << 32) - 1


class AcceptorPaths(NamedTuple):
    """Paths through an acceptor: each path's current state and the index of the first word reachable from it."""

    state: np.ndarray
    word: np.ndarray

    def take(self, indices: np.ndarray | slice) -> AcceptorPaths:
        return AcceptorPaths(self.state[indices], self.word[indices])


class Acceptor:
    """Minimal acceptor for the words ``code_points[offsets[i]:offsets[i + 1]]``.

    ``set_starts`` holds the index of each set's first word. Words in a set must be distinct, sorted and of equal length.
    """

    def __init__(
        self, code_points: np.ndarray, offsets: np.ndarray, set_starts: np.ndarray
    ) -> None:
        lengths = np.diff(offsets)
        differs_from_previous = (
            code_points
            != code_points[np.arange(len(code_points)) - np.repeat(lengths, lengths)]
        )
        mismatches = np.append(np.flatnonzero(differs_from_previous), len(code_points))
        common_prefix_len = (
            mismatches[mismatches.searchsorted(offsets[:-1])] - offsets[:-1]
        )
        common_prefix_len[set_starts] = -1

        word_states = np.full(len(lengths), FINAL)
        self.words = np.ones(1, np.int64)
        arcs = [np.empty(0, np.int64)]
        degrees = [np.zeros(1, np.int64)]
        for height in range(1, lengths.max() + 1):
            # Each trie arc and node is represented by the first word that passes through it.
            depth = lengths - height
            arc_words = np.flatnonzero((depth >= 0) & (common_prefix_len <= depth))
            nodes = np.flatnonzero(common_prefix_len[arc_words] < depth[arc_words])
            outgoing = (
                code_points[offsets[arc_words] + depth[arc_words]].astype(np.int64)
                << 32
                | word_states[arc_words]
            )
            states = pack_binary(
                outgoing, np.append(nodes, len(arc_words))
            ).dictionary_encode()
            word_states[arc_words[nodes]] = len(self.words) + states.indices.to_numpy()
            merged_arcs, arc_offsets = unpack_binary(states.dictionary, np.int64)
            self.words = np.append(
                self.words,
                sum_segments(self.words[merged_arcs & _LOW_HALF], arc_offsets),
            )
            arcs.append(merged_arcs)
            degrees.append(np.diff(arc_offsets))

        self.initial = AcceptorPaths(word_states[set_starts], set_starts)
        self.height = np.repeat(np.arange(len(degrees)), list(map(len, degrees)))
        self.degree = np.concatenate(degrees)
        self.first_arc = lengths_to_offsets(self.degree)[:-1]
        self.label, self.target = np.divmod(np.concatenate(arcs), 1 << 32)
        cumulative_words = lengths_to_offsets(self.words[self.target])
        self.skipped = cumulative_words[:-1] - np.repeat(
            cumulative_words[self.first_arc], self.degree
        )
        self._keys = (
            np.repeat(np.arange(len(self.degree)), self.degree) << 32 | self.label
        )

    def arcs_from(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all outgoing arcs of ``states`` and, for each arc, the index of its source in ``states``."""
        degree = self.degree[states]
        return concat_ranges(self.first_arc[states], degree), np.repeat(
            np.arange(len(states)), degree
        )

    def arcs_for(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the arc for each (state, label) pair. Return the arcs found and the indices of the matching pairs."""
        lookup_keys = states << 32 | labels
        arcs = self._keys.searchsorted(lookup_keys)
        found = np.flatnonzero(self._keys.take(arcs, mode="clip") == lookup_keys)
        return arcs[found], found

    def along(
        self, paths: AcceptorPaths, arcs: np.ndarray, path_indices: np.ndarray
    ) -> AcceptorPaths:
        return AcceptorPaths(
            self.target[arcs], paths.word[path_indices] + self.skipped[arcs]
        )


def find_one_edit_pairs(
    acceptor: Acceptor,
    upper: AcceptorPaths,
    lower: AcceptorPaths,
    can_append: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of word pairs that are one edit apart, starting from the given pairs of initial states.

    Lazily composes the acceptor, a one-edit transducer and the acceptor again. The transducer copies characters from
    the upper to the lower word, substitutes or deletes one, and copies the rest. Each pair has exactly one path: a
    character is substituted only by a greater one, and deleted only if a different one follows, or at the end if
    ``can_append`` is set for the lower word. Insertions are covered as deletions from the other word.
    """
    stack = [(upper, lower)]
    while stack:
        upper, lower = stack.pop()
        if (
            len(upper.state) > 1
            and acceptor.degree[upper.state] @ acceptor.degree[lower.state] > STEP_ARCS
        ):
            stack += [
                (upper.take(half), lower.take(half))
                for half in (slice(0, None, 2), slice(1, None, 2))
            ]
            continue
        upper_arcs, path_idx = acceptor.arcs_from(upper.state)
        upper, lower, upper_label = (
            acceptor.along(upper, upper_arcs, path_idx),
            lower.take(path_idx),
            acceptor.label[upper_arcs],
        )
        at_end = (lower.state == FINAL) & can_append[lower.word]
        yield upper.word[at_end], lower.word[at_end]

        lower_arcs, path_idx = acceptor.arcs_from(lower.state)
        upper, lower = upper.take(path_idx), acceptor.along(lower, lower_arcs, path_idx)
        upper_label = upper_label[path_idx]
        lower_label = acceptor.label[lower_arcs]
        is_longer = acceptor.height[upper.state] > acceptor.height[lower.state]
        substituted = ~is_longer & (upper_label < lower_label)
        yield from _match_suffixes(
            acceptor, upper.take(substituted), lower.take(substituted)
        )
        deleted = np.flatnonzero(is_longer & (upper_label != lower_label))
        next_arcs, found = acceptor.arcs_for(upper.state[deleted], lower_label[deleted])
        yield from _match_suffixes(
            acceptor,
            acceptor.along(upper, next_arcs, deleted[found]),
            lower.take(deleted[found]),
        )

        copied = (upper_label == lower_label) & (
            is_longer | (acceptor.words[upper.state] > 1)
        )
        if copied.any():
            stack.append((upper.take(copied), lower.take(copied)))


def _match_suffixes(
    acceptor: Acceptor, upper: AcceptorPaths, lower: AcceptorPaths
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word pairs with equal suffixes after an edit. Paths that reach the same state need no further traversal."""
    while len(upper.state):
        converged = upper.state == lower.state
        suffix_counts = acceptor.words[upper.state[converged]]
        yield concat_ranges(upper.word[converged], suffix_counts), concat_ranges(
            lower.word[converged], suffix_counts
        )
        upper = upper.take(~converged)
        lower = lower.take(~converged)
        upper_arcs, path_idx = acceptor.arcs_from(upper.state)
        lower_arcs, found = acceptor.arcs_for(
            lower.state[path_idx], acceptor.label[upper_arcs]
        )
        upper = acceptor.along(upper, upper_arcs[found], path_idx[found])
        lower = acceptor.along(lower, lower_arcs, path_idx[found])
