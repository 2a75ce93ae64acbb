import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearkin.llm import vector_codes
from nearkin.llm.box_trees import KDTree, assign_nearest_centroids
from nearkin.llm.vector_codes import (
    decode,
    encode,
    fit_codebooks,
    prepare_valid_vectors,
)
from tests.frames import table
from tests.llm.made_up import collect_by_id, with_clashing_columns

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"
POINT_STRATEGY = st.tuples(st.integers(-4, 4), st.integers(-4, 4))


def find_nearest_centroid(point, codebook):
    """Return the squared distance to the nearest centroid and its index."""
    return min(
        (sum((x - y) ** 2 for x, y in zip(point, centroid, strict=True)), i)
        for i, centroid in enumerate(codebook)
    )


def reference_codes(vectors, num_subspaces, num_centroids, iterations):
    """Run brute-force product quantization and return the codebooks and ``(vec_id, code, error)`` keyed by id."""
    width = max(1, -(-max(map(len, vectors.values())) // num_subspaces))
    padded = {
        vec_id: vectors[vec_id] + [0] * (num_subspaces * width - len(vectors[vec_id]))
        for vec_id in sorted(vectors)
    }
    codebooks, assignments = [], []
    for start in range(0, num_subspaces * width, width):
        subvectors = [vector[start : start + width] for vector in padded.values()]
        codebook = subvectors[:num_centroids]
        for _ in range(iterations):
            clusters = [[] for _ in codebook]
            for subvector in subvectors:
                clusters[find_nearest_centroid(subvector, codebook)[1]].append(
                    subvector
                )
            means = [
                [sum(column) // len(cluster) for column in zip(*cluster, strict=True)]
                for cluster in clusters
            ]
            codebook = [
                mean or centroid for mean, centroid in zip(means, codebook, strict=True)
            ]
        codebooks.append(codebook)
        assignments.append(
            [find_nearest_centroid(subvector, codebook) for subvector in subvectors]
        )
    rows = zip(padded, zip(*assignments, strict=True), strict=True)
    codes = {
        vec_id: (
            vec_id,
            bytes(i for _, i in nearest),
            min(sum(d for d, _ in nearest), 2**63 - 1),
        )
        for vec_id, nearest in rows
    }
    return codebooks, codes


def fit_and_encode(df, *fit_args):
    vectors = prepare_valid_vectors(df)
    codebooks = fit_codebooks(vectors, *fit_args)
    return codebooks.tolist(), collect_by_id(encode(vectors, codebooks))


@settings(deadline=None)
@given(
    st.lists(POINT_STRATEGY, min_size=1, max_size=150),
    st.lists(POINT_STRATEGY, min_size=1, max_size=11),
    st.integers(1, 4),
)
def test_kd_tree_assignment_matches_brute_force_including_ties(
    points, codebook, leaf_size
):
    assignment = assign_nearest_centroids(
        KDTree(np.array(points), leaf_size), np.array(codebook)
    )
    expected = np.array([find_nearest_centroid(point, codebook)[1] for point in points])
    assert assignment.entries().tolist() == expected.tolist()
    counts, sums = assignment.totals(len(codebook))
    assert counts.tolist() == np.bincount(expected, minlength=len(codebook)).tolist()
    assert sums.tolist() == [
        np.array(points)[expected == i].sum(axis=0).tolist()
        for i in range(len(codebook))
    ]


def test_most_clustered_points_are_assigned_at_node_level():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (64, 4))
    points = centroids[rng.integers(0, 64, 20_000)] + rng.integers(-30, 30, (20_000, 4))
    assignment = assign_nearest_centroids(KDTree(points), centroids)
    assert (
        len(assignment.places) < len(points) / 10
        and len(assignment.nodes) < len(points) / 20
    )
    assert (
        assignment.entries()
        == ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    ).all()


@pytest.mark.parametrize(
    ("shape", "block"),
    [((4, 13, 3), 1 << 20), ((3, 64, 2), 500), ((1, 256, 0), 1 << 20)],
)
def test_codes_and_codebooks_match_brute_force(spark, monkeypatch, shape, block):
    monkeypatch.setattr(vector_codes, "BLOCK_COMPONENTS", block)
    rng = random.Random(1)
    vectors = {
        7 * i - 99: [rng.randint(-5, 4) for _ in range(12)] if i % 3 else [1] * 12
        for i in range(600)
    }
    assert fit_and_encode(
        table(spark, list(vectors.items())[::-1], VECTOR_SCHEMA), *shape
    ) == reference_codes(vectors, *shape)


def test_error_is_squared_distance_to_decoded_vector(spark):
    points = np.random.default_rng(2).integers(-50, 50, (200, 6))
    vectors = prepare_valid_vectors(
        table(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    )
    codebooks = fit_codebooks(vectors, parts=3, entries=8)
    rows = collect_by_id(decode(encode(vectors, codebooks), codebooks))
    assert len(rows) == 200 and all(
        row.error == ((points[vec_id] - row.vector) ** 2).sum()
        for vec_id, row in rows.items()
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    vectors = {
        1: [1, 2, 3],
        2: [],
        3: [-(2**63), 2**63 - 1, 5, 5, 5],
        4: [9],
        5: [2**63 - 1] * 2,
        6: [2**63 - 1, 7],
    }
    rows = [
        *vectors.items(),
        (1, [1, 2, 3]),
        (4, [8]),
        (4, [10, None]),
        (7, None),
        (8, [0, None]),
        (None, [1]),
    ]
    edge_case_df = with_clashing_columns(table(spark, rows, VECTOR_SCHEMA)).selectExpr(
        "*", "1 AS code", "2 AS error", "3 AS cell"
    )
    for num_centroids in (2, 64):
        assert fit_and_encode(edge_case_df, 2, num_centroids, 2) == reference_codes(
            vectors, 2, num_centroids, 2
        )
    assert fit_and_encode(edge_case_df.limit(0), 2, 64, 2) == ([[], []], {})
