import random
from itertools import pairwise

import pytest

from nearkin.operators import components
from nearkin.operators.numbering import take_first_posts, add_row_numbers
from tests import brute_force as brute
from tests.brute_force import assert_rows_equal
from tests.frames import table


def test_connected_components_merge_chains_and_stars_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(components, "CHUNK_EDGES", 64)
    rng = random.Random(0)
    nodes = [-(2**63), 2**63 - 1, *range(2000)]
    edges = [
        *pairwise(nodes[:1000]),
        *((1000, leaf) for leaf in range(1001, 1500)),
        (1999, 1999),
    ]
    edges += [
        (rng.randrange(1500, 1999), rng.randrange(1500, 1999)) for _ in range(250)
    ]
    nodes_df = table(spark, [(node, 1) for node in nodes], "node bigint, weight bigint")
    components_df = components.find_connected_components(
        nodes_df, table(spark, edges, "u bigint, v bigint")
    )
    assert_rows_equal(
        components_df,
        [
            (node, *component)
            for node, component in brute.connected_components(nodes, edges).items()
        ],
    )


def test_find_roots_resolves_long_parent_chains(spark):
    parents = [(n, n - 1) for n in range(1, 200)] + [(n, 500) for n in range(501, 600)]
    roots_df = components.find_roots(table(spark, parents, "id bigint, parent bigint"))
    assert_rows_equal(
        roots_df,
        [(n, 0, n) for n in range(1, 200)] + [(n, 500, 1) for n in range(501, 600)],
    )


def test_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(0, 300_000, 1, 5).selectExpr(
        "id * 7919 % 300000 AS key", "md5(string(id)) AS ballast"
    )
    numbered_df = add_row_numbers(df, ["key"], "number", start=2**40)
    assert len(numbered_df.inputFiles()) > 1
    assert numbered_df.where(f"number = key + {2**40}").count() == 300_000


def test_strings_are_numbered_in_code_point_order(spark):
    names = ["😀", "￮", "b", "B", "", "é"]
    numbered_df = add_row_numbers(
        table(spark, [(name,) for name in names], "name string"), ["name"], "number"
    )
    assert_rows_equal(
        numbered_df, [(name, number) for number, name in enumerate(sorted(names))]
    )


@pytest.mark.parametrize("count", [0, 1, 777, 10**6])
def test_take_first_posts_returns_lowest_ids(spark, count):
    df = spark.range(0, 50_000, 1, 4).selectExpr("id * 7919 % 50000 * 3 - 9 AS id")
    assert_rows_equal(
        take_first_posts(df, count),
        [(3 * n - 9, n + 1) for n in range(min(count, 50_000))],
    )
