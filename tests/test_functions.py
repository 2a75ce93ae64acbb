import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array

from nearkin import HashFamily, LshSetting
from nearkin.functions.hashing import compute_set_key, token_hashes
from nearkin.functions.messages import parse_message
from nearkin.functions.minhash import (
    band_hashes,
    get_band_layout,
    count_matching_positions,
    minhash,
)
from nearkin.functions.similarity import bag_overlap, jaccard
from nearkin.functions.text import (
    number_token_occurrences,
    split_words,
    to_token_list,
    to_token_set,
    tokenize,
)
from nearkin.sources.schemas import COMMENT_MESSAGE, POST_MESSAGE
from tests import brute_force as brute
from tests.frames import get_executed_plan, table

LIST_PAIR_SCHEMA = "a array<string>, b array<string>"


def evaluate_column(spark, column, values, schema):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [row[0] for row in table(spark, rows, schema).select(column).collect()]


def test_tokenize_splits_only_on_ascii_whitespace(spark):
    cases = {
        None: [],
        " \t\r\n": [],
        "The OF the": [],
        "dog,  Dog\vDOG\fthe. the": ["dog,", "dog", "dog", "the."],
        "no break em space": ["no break", "em space"],
        "É É ПРИВЕТ 日本 😀": ["é", "é", "привет", "日本", "😀"],
    }
    assert evaluate_column(
        spark, tokenize("text", ["the", "of"]), cases, "text string"
    ) == list(cases.values())
    assert evaluate_column(spark, tokenize("text"), ["The end"], "text string") == [
        ["the", "end"]
    ]
    assert evaluate_column(
        spark, split_words("text"), [" The\nEnd "], "text string"
    ) == [["The", "End"]]


def test_lists_sets_and_bags_drop_nulls_but_keep_empty_strings(spark):
    token_lists = [None, [None], ["b", "", None, "b", "a", "b"]]
    assert evaluate_column(
        spark, to_token_list("a"), token_lists, "a array<string>"
    ) == [[], [], ["b", "", "b", "a", "b"]]
    assert evaluate_column(
        spark, to_token_set("a"), token_lists, "a array<string>"
    ) == [[], [], ["", "a", "b"]]
    numbered = evaluate_column(
        spark, number_token_occurrences("a"), token_lists, "a array<string>"
    )
    assert numbered == [[], [], ["1:", "1:a", "1:b", "2:b", "3:b"]]


def test_set_keys_are_distinct_for_ambiguous_concatenations(spark):
    token_sets = [
        ["a", "b"],
        ["ab"],
        ["a b"],
        ["a,b"],
        ["", "ab"],
        ["a\x00b"],
        ["a\xffb"],
        ["a�b"],
        [""],
    ]
    assert len(
        {
            bytes(key)
            for key in evaluate_column(
                spark, compute_set_key("a"), token_sets, "a array<string>"
            )
        }
    ) == len(token_sets)


TOKENS_STRATEGY = st.none() | st.lists(
    st.sampled_from(["x", "y", "z", "X", "", None]), max_size=7
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(TOKENS_STRATEGY, TOKENS_STRATEGY), min_size=30, max_size=60))
def test_similarity_scores_match_brute_force(spark, pairs):
    scores = evaluate_column(
        spark, array(jaccard("a", "b"), bag_overlap("a", "b")), pairs, LIST_PAIR_SCHEMA
    )
    cleaned_pairs = [
        (brute.drop_null_tokens(a), brute.drop_null_tokens(b)) for a, b in pairs
    ]
    assert scores == [
        [brute.jaccard(a, b), brute.bag_overlap(a, b)] for a, b in cleaned_pairs
    ]


def test_minhash_does_not_overflow_or_truncate_input(spark):
    rng = random.Random(0)
    coefficients = [(2**63 - 1, 2**63 - 1), (brute.PRIME, 0), (1, brute.PRIME - 1)]
    coefficients += [(rng.getrandbits(63), rng.getrandbits(63)) for _ in range(97)]
    hash_lists = [[-(2**63)], [2**63 - 1, 0], [-1, -1], [brute.PRIME]]
    hash_lists += [
        [rng.getrandbits(64) - 2**63 for _ in range(length)]
        for length in [3000] + [3] * 300
    ]
    signatures = evaluate_column(
        spark, minhash("x", HashFamily.of(coefficients)), hash_lists, "x array<bigint>"
    )
    assert signatures == [
        brute.signature(hashes, coefficients) for hashes in hash_lists
    ]


def test_band_hashes_depend_on_values_order_and_band(spark):
    signatures = [[1, 2, 1, 2], [1, 2, 2, 1], [2, 1, 1, 2]]
    first, second, third = evaluate_column(
        spark, band_hashes("s", LshSetting(4, 2)), signatures, "s array<int>"
    )
    assert first[0] == second[0] and first[1] == third[1]
    assert len({*first, second[1], third[0]}) == 4


def test_combined_band_hashes_match_per_setting_hashes(spark):
    lsh_settings = [LshSetting(6, 3), LshSetting(4, 2), LshSetting(6, 2)]
    columns = array(
        band_hashes("s", *lsh_settings),
        *(band_hashes("s", setting) for setting in lsh_settings),
    )
    [[combined, *per_setting]] = evaluate_column(
        spark, columns, [[5, 4, 3, 2, 1, 0]], "s array<int>"
    )
    hash_by_band = dict(zip(get_band_layout(lsh_settings), combined, strict=True))
    assert per_setting == [
        [hash_by_band[setting.r, band] for band in range(setting.bands)]
        for setting in lsh_settings
    ]


def test_minhash_and_banding_share_one_arrow_eval_node(spark):
    column = band_hashes(minhash("x", HashFamily.seeded(4)), LshSetting(4, 2))
    assert (
        get_executed_plan(
            table(spark, [([1],)], "x array<bigint>").select(column)
        ).count("ArrowEvalPython")
        == 1
    )


def test_hashes_used_by_persisted_tables_are_stable(spark):
    assert evaluate_column(spark, token_hashes("t"), [["fox"]], "t array<string>") == [
        [558467290421758165]
    ]
    [key] = evaluate_column(
        spark, compute_set_key("t"), [["brown", "fox"]], "t array<string>"
    )
    assert key.hex() == "a8ee183e4cf5101d50e27e94029e4968"
    bands = evaluate_column(
        spark, band_hashes("s", LshSetting(4, 2)), [[1, 2, 3, 4]], "s array<int>"
    )
    assert bands == [[-5424756958247322269, -4259336185225576358]]


def test_matching_positions_are_counted_per_prefix(spark):
    pair = ([1, 2, 3, 4], [1, 0, 3, 4])
    assert evaluate_column(
        spark,
        count_matching_positions("a", "b", [1, 2, 4]),
        [pair],
        "a array<int>, b array<int>",
    ) == [[1, 1, 3]]


def test_only_well_formed_messages_are_parsed(spark):
    well_formed = {
        ' {"text": ["a", "", "a"], "more": {"index": "x"}, "index": -1}\n': (
            -1,
            ["a", "", "a"],
        ),
        '{"index": 9223372036854775807, "text": ["\\ud83d\\ude00\\"\\\\"]}': (
            2**63 - 1,
            ['😀"\\'],
        ),
        '{"index": 0, "text": []}': (0, []),
        '{"index": 1, "text": ["a"], "more": {"key": 1, "key": 2}}': (1, ["a"]),
    }
    # Synthetic malformed payloads.
    malformed = [
        None,
        "",
        " ",
        "ping",
        "7",
        "null",
        "{}",
        '{"index": 1}',
        "{'index': 1, 'text': ['a']}",
    ]
    valid = '{"index": 1, "text": ["a"]}'
    malformed += [
        valid[:-1],
        valid + "x",
        valid + valid,
        f"{valid},{valid}",
        f"[{valid}]",
        valid + "]",
        valid + ",1]",
    ]
    malformed += [
        valid[:-1] + suffix
        for suffix in (', "more": }', ', "more": [1,]}', ', "more": NaN}', ",}")
    ]
    malformed += [
        valid.replace("1", index)
        for index in ('"1"', "1.0", "1e2", "null", "true", "01", str(2**63))
    ]
    malformed += [
        valid.replace('["a"]', text)
        for text in ('"a"', "null", "[1]", '["a", 1]', '["a", null]', "[null]")
    ]
    parsed = evaluate_column(
        spark, parse_message("p", POST_MESSAGE), [*well_formed, *malformed], "p string"
    )
    assert parsed == [*well_formed.values(), *[None] * len(malformed)]

    comments = [
        '{"link_id": "p", "body": ""}',
        '{"link_id": 5, "body": "x"}',
        '{"link_id": "p", "body": ["x"]}',
    ]
    assert evaluate_column(
        spark, parse_message("p", COMMENT_MESSAGE), comments, "p string"
    ) == [("p", ""), None, None]


@pytest.mark.parametrize("k, r", [(400, 7), (10, 20), (10, 0), (0, 1), (-4, -2)])
def test_band_width_must_divide_hash_count(k, r):
    with pytest.raises(ValueError, match="divide"):
        LshSetting(k, r)


def test_lsh_threshold_and_hash_family_prefixes():
    assert LshSetting(400, 10).threshold == pytest.approx(0.6915, abs=1e-4)
    assert (
        HashFamily.seeded(50).first(10)
        == HashFamily.seeded(10)
        != HashFamily.seeded(10, seed=1)
    )
    with pytest.raises(ValueError, match="only 10"):
        HashFamily.seeded(10).first(11)
