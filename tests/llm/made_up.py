"""Synthetic texts and rows for the tests. None of this is real content."""

import random

from pyspark.sql.functions import lit

from tests.frames import table

SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "ze", "pu", "dä", "ño"]

# Synthetic tokenizer edge cases: blank texts, repeated and unusual whitespace, combining marks, case, special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "a",
    "  two  spaces   and\ttabs\t\n\nnew lines \n ",
    "no break   space  em　  wide\u0085 next  line   x   y \x1c \x00 z",
    "It's THEY'RE we'll 'tis don't 1234 5.6e7 ...!?",
    "café café ́accent İstanbul ΟΔΟΣ ǅ ß J̌",
    "日本語のテキスト、空白なし。 Привет 🙂👩‍💻",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> a <|endoftext|> b",
    "x" * 3000,
]

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "row word words count position key ids tokens score size block line line_no label host template removed "
    "fingerprint component_id shard offset payload original copies content n_tokens toxic rank n_lines"
).split()


def prose(seed, num_words, vocab_size=2000):
    """Generate text from synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    return " ".join(word(int(vocab_size ** rng.random())) for _ in range(num_words))


def word(number):
    return (
        word(number // len(SYLLABLES)) if number >= len(SYLLABLES) else ""
    ) + SYLLABLES[number % len(SYLLABLES)]


def with_clashing_columns(df):
    return df.select(
        "*",
        *(lit(name).alias(name) for name in CLASHING_COLUMNS if name not in df.columns),
    )


def make_edge_case_documents(spark):
    """Return documents with nulls, duplicates, a very long text and clashing columns, plus the expected ``{id: text}``."""
    texts = {
        -7: prose(1, 40),
        0: "",
        1: prose(2, 30),
        2: "zz " + prose(3, 20),
        3: "",
        2**62: prose(4, 120_000),
    }
    rows = [(key, text) for key, text in texts.items() if key != 0]
    rows += [
        (0, None),
        (1, texts[1]),
        (2, "aa loses to the greater text"),
        (2, None),
        (None, "no id"),
        (None, None),
    ]
    return (
        with_clashing_columns(table(spark, rows, "doc_id bigint, text string")),
        texts,
    )


def collect_by_id(df):
    """Collect rows into a dict keyed by the first column, asserting that it is unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
