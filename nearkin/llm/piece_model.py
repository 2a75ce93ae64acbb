"""Load a SentencePiece BPE model and encode text with a backtracking search.

BPE repeatedly merges the adjacent pair with the highest score, breaking ties from the left. A sequence of pieces
is the BPE encoding if and only if every adjacent pair is *compatible*: applying BPE to their concatenation returns
the same two pieces. The encoding can therefore be found from left to right, by trying the longest match first and
backtracking when no compatible piece follows (van Antwerpen and Neubeck 2024). A position that fails once always
fails, so memoizing failures keeps the search linear.
"""

from __future__ import annotations

import math
import struct
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, lru_cache
from io import BytesIO
from itertools import chain, count, pairwise
from pathlib import Path

import ahocorasick
import numpy as np

# Piece types in a model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

# Each setting maps to (protobuf message number, field number, default value, required value).
_REQUIRED_MODEL_SETTINGS = {
    "merges": (2, 3, 1, 2),
    "spaces in front of words": (2, 24, 0, 0),
    "byte fallback": (2, 35, 0, 1),
    "no normalization rules": (3, 2, b"", b""),
    "a dummy prefix": (3, 3, 1, 1),
    "extra white space kept": (3, 4, 1, 0),
    "escaped white space": (3, 5, 1, 1),
    "no denormalization rules": (5, 2, b"", b""),
}

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Maximum number of pair compatibility results cached per worker.
PAIR_CACHE_SIZE = 1 << 18


class SentencePieceModel:
    """The pieces of a model file, indexed by id, with the space marker replaced by a plain space."""

    def __init__(self, model_file: str) -> None:
        model_proto = _fields(Path(model_file).read_bytes())
        settings = {
            field_number: _fields(b"".join(model_proto[field_number]))
            for field_number in (2, 3, 5)
        }
        for name, (
            message,
            field,
            default,
            required,
        ) in _REQUIRED_MODEL_SETTINGS.items():
            if settings[message].get(field, [default])[-1] != required:
                raise ValueError(f"{model_file} is not a model with {name}")
        pieces = [_fields(piece) for piece in model_proto[1]]
        self.texts = [
            piece[1][0].decode().replace(SPACE_MARKER, " ") for piece in pieces
        ]
        self.kinds = np.array([piece.get(3, [NORMAL])[0] for piece in pieces], np.int8)
        scores = [
            struct.unpack("<f", piece.get(2, [bytes(4)])[0])[0] for piece in pieces
        ]
        self.scores = {
            self.texts[piece_id]: scores[piece_id]
            for piece_id in np.flatnonzero(self.kinds == NORMAL)
        }
        if not set(self.kinds) <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError(f"{model_file} has user-defined or unused pieces")
        if not self.scores.keys() >= set("".join(self.scores)):
            raise ValueError(
                f"{model_file} has pieces with characters that are no pieces themselves"
            )

        piece_to_id = {text: piece_id for piece_id, text in enumerate(self.texts)}
        self.unknown_text = (
            settings[2].get(44, [" \N{DOUBLE QUESTION MARK} ".encode()])[0].decode()
        )
        self.begin_id = piece_to_id.get(settings[2].get(46, [b"<s>"])[0].decode())
        self.end_id = piece_to_id.get(settings[2].get(47, [b"</s>"])[0].decode())
        self.byte_ids = [piece_to_id[f"<0x{byte:02X}>"] for byte in range(256)]

        # A piece that BPE does not produce from its own text cannot appear in any encoding.
        reachable = {
            text: piece_to_id[text]
            for text in self.scores
            if len(apply_bpe_merges(text, self.scores)) == 1
        }
        self._lengths = [len(text) for text in self.texts]
        self._next_shorter = [-1] * len(self.texts)
        # The automaton scans the reversed text, so it reports the multi-character pieces that start at each position.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._of_character = np.full(
            max(map(ord, "".join(reachable))) + 2, -1, np.int32
        )
        for text, piece_id in reachable.items():
            if len(text) == 1:
                self._of_character[ord(text)] = piece_id
                continue
            prefixes = (text[:length] for length in range(len(text) - 1, 0, -1))
            self._next_shorter[piece_id] = next(
                reachable[prefix] for prefix in prefixes if prefix in reachable
            )
            self._automaton.add_word(text[::-1], len(text) * len(self.texts) + piece_id)
        self._automaton.make_automaton()
        self._separator = next(
            character
            for character in map(chr, count(1))
            if character not in self.scores
        )

    def encode_words(self, words: Sequence[str]) -> tuple[list[int], list[int]]:
        """Return the flattened piece ids and per-word offsets. Characters without a piece use byte fallback."""
        text = self._separator.join([*words, ""])
        longest_matches = self._longest_matches(text)
        failed_bitset = bytearray(len(text) // 8 + 1)
        ids, offsets, pos = [], [0], 0
        for word in words:
            end = pos + len(word)
            while pos < end:
                if longest_matches[pos] >= 0:
                    pos = self._backtrack(pos, longest_matches, failed_bitset, ids)
                else:
                    ids += [self.byte_ids[byte] for byte in text[pos].encode()]
                    pos += 1
            offsets.append(len(ids))
            pos += 1
        return ids, offsets

    def _longest_matches(self, text: str) -> list[int]:
        """Return the id of the longest piece starting at each position, or -1 if there is none."""
        matches = np.fromiter(
            chain.from_iterable(self._automaton.iter(text[::-1])), np.int32
        )
        best_matches = self._of_character.take(
            np.frombuffer(text.encode("utf-32-le"), "<u4")[::-1], mode="clip"
        )
        np.maximum.at(best_matches, matches[::2], matches[1::2])
        return np.where(best_matches < 0, -1, best_matches % len(self.texts))[
            ::-1
        ].tolist()

    def _backtrack(
        self,
        start: int,
        longest_matches: list[int],
        failed_bitset: bytearray,
        ids: list[int],
    ) -> int:
        """Append piece ids from ``start`` up to the next character without a piece, and return its position."""
        lengths = self._lengths
        next_shorter = self._next_shorter
        is_compatible = self._compatible
        pos, piece_id = start, longest_matches[start]
        while piece_id >= 0:
            end = pos + lengths[piece_id]
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and (
                pos == start or is_compatible(ids[-1], piece_id)
            ):
                ids.append(piece_id)
                pos, piece_id = end, longest_matches[end]
            elif (piece_id := next_shorter[piece_id]) < 0:
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                piece_id = ids.pop()
                pos -= lengths[piece_id]
        return pos

    @cached_property
    def _compatible(self) -> Callable[[int, int], bool]:
        @lru_cache(PAIR_CACHE_SIZE)
        def is_compatible(left: int, right: int) -> bool:
            pair = [self.texts[left], self.texts[right]]
            return apply_bpe_merges("".join(pair), self.scores) == pair

        return is_compatible


def apply_bpe_merges(text: str, scores: Mapping[str, float]) -> list[str]:
    """Apply BPE merges to the characters of a short text and return the resulting pieces."""
    symbols = list(text)
    pair_scores = [
        scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
    ]
    while (best_score := max(pair_scores, default=-math.inf)) > -math.inf:
        pos = pair_scores.index(best_score)
        symbols[pos] += symbols.pop(pos + 1)
        del pair_scores[pos]
        for neighbour in range(max(0, pos - 1), min(pos + 1, len(pair_scores))):
            pair_scores[neighbour] = scores.get(
                symbols[neighbour] + symbols[neighbour + 1], -math.inf
            )
    return symbols


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values by field number: integers for varints, raw bytes otherwise."""
    stream = BytesIO(message)
    fields = defaultdict(list)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        fields[field_number].append(
            stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
            if wire_type
            else read_varint()
        )
    return fields
