"""Synthetic test data for a small forum site: posts, comments and malformed messages.

Every table is skewed: a third of its rows share one text, thread or bucket. The rest cover edge cases the schemas allow.
"""

import json
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us", tz="UTC")
ENVELOPE_FIELDS = {
    "msg_seq": LONG,
    "shard": pa.int32(),
    "shard_offset": LONG,
    "sent_at": TIME,
    "payload": TEXT,
}
SCHEMAS = {
    "submissions": {
        **dict.fromkeys(("post_id", "title", "selftext", "forum"), TEXT),
        **dict.fromkeys(("author_id", "score"), LONG),
        **dict.fromkeys(("created_at", "fetched_at"), TIME),
        **dict.fromkeys(("post_year", "post_month"), pa.int32()),
    },
    "post_comments": {
        "comment_id": TEXT,
        "link_id": TEXT,
        "author_id": LONG,
        "body": TEXT,
        "created_at": TIME,
    },
    "post_tokens": {"post_index": LONG, "post_id": TEXT, "filtered": pa.list_(TEXT)},
    "hashed_posts": {"post_index": LONG, "hashes": pa.list_(LONG)},
    "band_groups": {
        "band_key": pa.struct({"band": LONG, "band_hash": LONG}),
        "members": pa.list_(LONG),
    },
    "post_feed": ENVELOPE_FIELDS,
    "comment_feed": ENVELOPE_FIELDS,
    "documents": {"doc_id": LONG, "text": TEXT},
    "stop_words": {"word": TEXT},
    "hash_family": dict.fromkeys(("fn_no", "coef_a", "coef_b"), LONG),
}

START_TIME = datetime(2015, 2, 8, tzinfo=timezone.utc)
COMMON_TITLE_TOKENS = ["free", "stuff", "here", "today", "only"]
EDGE_CASE_TOKEN_LISTS = [
    None,
    [],
    [None],
    [""],
    ["", None, ""],
    ["a b"],
    ["a", "b"],
    ["ab"],
    ['"', "\\", "é", "é", "😀", "日本"],
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "The OF the",
    "[deleted]",
    "[Deleted]",
    "[deleted] ",
    "a b ÉCOLE\vПривет\fdog,",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "ping",
    "[1]",
    "null",
    '{"index": 1, "text": ["cut',
    '{"index": 1, "text": ["a"]} x',
]


def make_token_lists(count, seed):
    """Generate token lists: a common title, near-duplicates of it, templates, sliding windows, long and random lists."""
    rng = random.Random(seed)

    def sample_words(length):
        return [f"w{int(rng.paretovariate(0.5))}" for _ in range(length)]

    generators = [
        lambda n: rng.sample(COMMON_TITLE_TOKENS, len(COMMON_TITLE_TOKENS))
        + COMMON_TITLE_TOKENS[: n % 2],
        lambda n: rng.sample(COMMON_TITLE_TOKENS, len(COMMON_TITLE_TOKENS)),
        lambda n: list(COMMON_TITLE_TOKENS),
        lambda n: rng.sample(COMMON_TITLE_TOKENS, 4) + sample_words(n % 3),
        lambda n: ["dear", "user", "you", "won", "prize"][: 1 + n % 5]
        + [f"{seed}-{n}"] * (1 + n % 2),
        lambda n: [f"link{n // 9 + step}" for step in range(6)],
        lambda n: (
            [f"w{i}" for i in range(30 + n % 70) if rng.random() < 0.93]
            if n % 2
            else sample_words(1)
        ),
        lambda n: sample_words(rng.randint(2, 12)),
        lambda n: sample_words(rng.randint(2, 6)),
    ]
    return [
        generators[n % len(generators)](n) for n in range(count)
    ] + EDGE_CASE_TOKEN_LISTS


def write_site(folder, size):
    """Write all tables as Parquet with about ``size`` rows each. With size 0, only the static lookup tables have rows."""
    rng = random.Random(7)
    tables = {
        "stop_words": [("the",), ("of",), ("don't",)],
        "hash_family": [
            (fn_no, rng.getrandbits(63) | 1, rng.getrandbits(63))
            for fn_no in reversed(range(1000))
        ],
    }
    if size:
        tables |= (
            _make_archive_tables(rng, size)
            | _make_raw_tables(rng, size)
            | _make_feed_tables(rng, size)
        )
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return folder


def _make_texts(size, seed):
    return [
        " ".join(tokens).title() for tokens in make_token_lists(size, seed)[:size]
    ] + EDGE_CASE_TEXTS


def _maybe_null(rng, value):
    return None if rng.random() < 0.05 else value


def _make_archive_tables(rng, size):
    token_lists = make_token_lists(size, 1)
    indexes = [
        0,
        -5,
        2**40,
        2**63 - 1,
        -(2**63),
        *rng.sample(range(1, 2 * len(token_lists)), len(token_lists) - 5),
    ]
    token_hashes = {
        None: None,
        "free": -(2**63),
        "stuff": 2**63 - 1,
        "a": 5,
        "ab": 5 + 2**31 - 1,
        "a b": 5,
    }
    hash_lists = [
        tokens
        and [
            token_hashes.setdefault(token, rng.getrandbits(64) - 2**63)
            for token in tokens
        ]
        for tokens in token_lists
    ]
    buckets = [
        ((band, 9), indexes[start : size // 3 : 2])
        for band in range(3)
        for start in (0, 1, 1)
    ]
    buckets += [
        ((n % 40, n // 2), [1000 + n, 1001 + n, 1000 + n]) for n in range(size // 2)
    ]
    buckets += [
        ((5, 5), None),
        ((5, 6), []),
        ((5, 7), [None]),
        ((None, 1), [1, 2]),
        ((1, None), [3]),
    ]
    buckets += [((6, -1), [7777])]
    return {
        "post_tokens": [
            (index, f"a{index % 50}", tokens)
            for index, tokens in zip(indexes, token_lists, strict=True)
        ],
        "hashed_posts": list(zip(indexes, hash_lists, strict=True)),
        "band_groups": buckets,
        "documents": list(enumerate(_make_texts(size, 2))),
    }


def _make_raw_tables(rng, size):
    def sample_timestamp():
        return _maybe_null(
            rng, START_TIME + timedelta(minutes=rng.randrange(size // 2))
        )

    def make_post(index, title, body, fetch_day):
        year_month = rng.choice(
            [(2014, 11), (2014, 12), (2014, 12), (2015, 1), (2015, 1)]
        )
        created_at = (
            START_TIME + timedelta(minutes=index)
            if "Link" in (title or "")
            else sample_timestamp()
        )
        forum = _maybe_null(rng, rng.choice(["news", "news", "News", "öko", ""]))
        author = _maybe_null(rng, rng.randrange(9))
        return (
            f"p{index}",
            title,
            body,
            forum,
            author,
            1,
            created_at,
            START_TIME + timedelta(days=fetch_day),
            *year_month,
        )

    titles = _make_texts(size, 3)
    bodies = _make_texts(size, 4)
    rng.shuffle(bodies)
    posts = [
        make_post(index, *texts, 0)
        for index, texts in enumerate(zip(titles, bodies, strict=True))
    ]
    posts += [
        make_post(index, rng.choice([titles[index], *titles[-9:]]), "", 1)
        for index in range(0, size, 6)
    ]
    thread_ids = (
        ["p0"] * size
        + [f"p{index}" for index in range(size)]
        + ["p1", "p3", "unknown"] * (size // 3)
    )
    comments = [
        (
            f"c{index}",
            _maybe_null(rng, rng.choice(thread_ids)),
            _maybe_null(rng, rng.randrange(40) // 3),
            body,
            sample_timestamp(),
        )
        for index, body in enumerate(_make_texts(2 * size, 5))
    ]
    return {
        "submissions": posts + posts[::17],
        "post_comments": comments + comments[::13],
    }


def _make_feed_tables(rng, size):
    def make_feed_rows(payloads):
        rng.shuffle(payloads)
        time_offsets = [0] * 8 + [-600, -50 * 365 * 86400]
        rows = [
            (
                7 * n,
                n % 3,
                2 * (n // 4),
                _maybe_null(
                    rng, START_TIME + timedelta(seconds=n + rng.choice(time_offsets))
                ),
                payload,
            )
            for n, payload in enumerate(payloads)
        ]
        return rng.sample(rows, len(rows)) + rows[::11]

    indexes = [0, 2**63 - 1, 77] * (size // 6) + list(range(3 * size))
    posts = [
        json.dumps(
            {"text": tokens, "index": rng.choice(indexes), "x": {}},
            ensure_ascii=n % 2 == 0,
        )
        + "\n" * (n % 2)
        for n, tokens in enumerate(make_token_lists(size, 6))
    ]
    invalid_posts = [
        {"index": index, "text": ["a"]} for index in ("7", 1.5, None, 2**63, True)
    ]
    invalid_posts += [{"index": 7, "text": text} for text in ("a", ["a", 1], [["a"]])]
    comments = [
        {"link_id": _maybe_null(rng, f"p{n % 3}"), "body": body}
        for n, body in enumerate(_make_texts(size, 8))
    ]
    comments += [{"link_id": 5, "body": "x"}, {"body": "x"}]
    return {
        "post_feed": make_feed_rows(
            posts
            + [json.dumps(message) for message in invalid_posts]
            + MALFORMED_PAYLOADS
        ),
        "comment_feed": make_feed_rows(
            [json.dumps(message) for message in comments] + MALFORMED_PAYLOADS
        ),
    }
