"""Brute-force reference implementations in plain Python."""

import re
from collections import Counter, defaultdict
from itertools import combinations

PRIME = 2**31 - 1


def words(text):
    return [word for word in re.split("[ \t\n\v\f\r]", text or "") if word]


def tokenize(text, stop_words):
    return [word for word in words(text and text.lower()) if word not in stop_words]


def drop_null_tokens(tokens):
    return [token for token in tokens or [] if token is not None]


def token_sets(posts):
    """Return ``{id: token set}`` for the ``(id, tokens)`` pairs with at least one non-null token."""
    return {
        key: frozenset(drop_null_tokens(tokens))
        for key, tokens in posts
        if drop_null_tokens(tokens)
    }


def jaccard(a, b):
    a, b = set(a), set(b)
    return len(a & b) / len(a | b) if a or b else 0.0


def bag_overlap(a, b):
    return (Counter(a) & Counter(b)).total() / (len(a) + len(b)) if a or b else 0.0


def signature(hashes, coefficients):
    return [min((a * x + b) % PRIME for x in hashes) for a, b in coefficients]


def bands(values, width):
    return {
        (start, tuple(values[start : start + width]))
        for start in range(0, len(values), width)
    }


class TokenSetStore:
    """In-memory token sets keyed by id, with upserts and similarity search over an inverted index."""

    def __init__(self, sets=()):
        self.sets = {}
        self.by_token = defaultdict(set)
        for key, tokens in dict(sets).items():
            self.put(key, tokens)

    def put(self, key, tokens):
        for token in self.sets.get(key, ()):
            self.by_token[token].discard(key)
        self.sets[key] = frozenset(tokens)
        for token in tokens:
            self.by_token[token].add(key)

    def scores(self, tokens, exclude_id=None):
        """Return ``{id: Jaccard similarity}`` for every set that shares a token, except ``exclude_id``."""
        tokens = set(tokens)
        overlaps = Counter()
        for token in tokens:
            overlaps.update(self.by_token[token])
        return {
            key: n / (len(tokens) + len(self.sets[key]) - n)
            for key, n in overlaps.items()
            if key != exclude_id
        }


def rank_matches(scores):
    """Return ``(id, similarity)`` pairs by descending similarity, breaking ties by lowest id."""
    return sorted(scores.items(), key=lambda item: (-item[1], item[0]))


def best_match(scores):
    return min(
        scores.items(), key=lambda item: (-item[1], item[0]), default=(None, None)
    )


def similar_pairs(sets, threshold):
    """Return ``{(lower id, higher id): similarity}`` for pairs at or above the threshold."""
    if threshold == 0:
        return {
            (a, b): jaccard(sets[a], sets[b]) for a, b in combinations(sorted(sets), 2)
        }
    store = TokenSetStore(sets)
    return {
        (a, b): sim
        for a in sets
        for b, sim in store.scores(sets[a]).items()
        if a < b and sim >= threshold
    }


def connected_components(nodes, edges):
    """Map each node to the ``(lowest node, size)`` of its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((components[a], components[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {
        node: (min(component), len(component)) for node, component in components.items()
    }


def normalize_rows(rows):
    """Convert rows to a multiset of tuples, rounding floats to nine decimal places."""

    def normalize_value(value):
        if isinstance(value, float):
            return round(value, 9)
        return (
            tuple(map(normalize_value, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(normalize_value(row) for row in rows)


def assert_rows_equal(df, expected):
    assert normalize_rows(df.collect()) == normalize_rows(expected)
