"""Hash functions for tokens and token sets, deterministic across runs and machines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    sha2,
    substring,
    transform,
    unhex,
    xxhash64,
)

# Stored with each index so that it is never queried with tokens or sets hashed by a different algorithm.
TOKEN_HASH_ALGORITHM = "xxhash64"
SET_KEY_ALGORITHM = "first half of sha256 of the sorted tokens joined by 0xFF"


def token_hash(token: Column | str) -> Column:
    """Return the 64-bit hash of the full token, without normalization."""
    return xxhash64(token)


def token_hashes(tokens: Column | str) -> Column:
    """Hash each token, preserving order."""
    return transform(tokens, token_hash)


def compute_set_key(sorted_tokens: Column | str) -> Column:
    """Return a 128-bit digest that identifies a non-empty token set across batches and runs.

    The separator byte never occurs in UTF-8, so different sets cannot concatenate to the same string.
    """
    joined = call_function("concat_ws", expr("cast(X'FF' AS string)"), sorted_tokens)
    return unhex(substring(sha2(joined, 256), 1, 32))
