"""Two interpolated Kneser-Ney models, one per class, that pool the counts of all but discriminative n-grams.

Independently estimated models differ by chance on every rare n-gram, and in a long text that noise outweighs
the few informative phrases. Here an n-gram keeps its per-class counts only if they are significantly skewed toward
one class. All other n-grams use their pooled count in both models, so both have the same backoff mass.

Symbols and n-grams are 64-bit hashes. Class 0 is the negative class and class 1 is the positive class.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, log, when

from nearkin.llm.dataflow import stored

# With this discount, singleton n-grams get no probability mass of their own and can be pruned from the model.
DISCOUNT = 1.0

# An n-gram is discriminative if it favours a class by more than MIN_RATIO, with a log-likelihood ratio >= MIN_EVIDENCE.
MIN_RATIO = 2.0
MIN_EVIDENCE = 5.0

# The lowest order backs off to a uniform distribution over all Unicode code points.
_NUM_CODE_POINTS = 0x110000

_START_SYMBOL = np.uint64(1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class NgramTable(NamedTuple):
    """Model parameters for one n-gram order. Each array has one row per class and a final column for unseen keys."""

    grams: pd.Index
    probability: np.ndarray
    contexts: pd.Index
    backoff: np.ndarray


def get_key_columns(max_order: int) -> list[str]:
    """Return the column names produced by :func:`compute_ngram_keys`."""
    return [
        f"{kind}_{n}" for n in range(1, max_order + 1) for kind in ("context", "gram")
    ]


def compute_ngram_keys(
    symbols: np.ndarray, offsets: np.ndarray, max_order: int
) -> dict[str, np.ndarray]:
    """Compute the n-gram hash keys at each position of the non-empty sequences delimited by ``offsets``.

    ``gram_n`` hashes the ``n`` symbols ending at the position, and ``context_n`` hashes all but the last of them.
    """
    keys = {}
    context = np.zeros(len(symbols), np.uint64)
    for n in range(1, max_order + 1):
        gram = context * _HASH_MULTIPLIER + symbols
        keys |= {
            f"context_{n}": context.view(np.int64),
            f"gram_{n}": gram.view(np.int64),
        }
        context = np.roll(gram, 1)
        context[offsets[:-1]] = _START_SYMBOL
    return keys


def count_continuations(higher_order_counts: DataFrame, n: int) -> DataFrame:
    """Count the distinct symbols preceding each n-gram, per class, as ``n_0`` and ``n_1``. Input rows must be distinct."""
    return higher_order_counts.groupBy(*get_key_columns(n)).agg(
        *(count_if(col(name) > 0).alias(name) for name in ("n_0", "n_1"))
    )


def estimate(counts: DataFrame, max_order: int) -> list[NgramTable]:
    """Fit both models and return one table per n-gram order, lowest order first.

    ``counts`` holds distinct rows of :func:`compute_ngram_keys` with their class counts ``n_0`` and ``n_1``. The
    tables are collected to the driver, so the counts must come from a bounded amount of text.
    """
    counts = stored(counts)
    lower_orders = (
        estimate(count_continuations(counts, max_order - 1), max_order - 1)
        if max_order > 1
        else []
    )
    class_totals = [
        (total or 0) + 1 for total in counts.agg(F.sum("n_0"), F.sum("n_1")).first()
    ]
    pooled_count = col("n_0") + col("n_1")
    is_discriminative = _passes_likelihood_ratio_test(
        "n_0", "n_1", class_totals[0] / class_totals[1]
    ) | _passes_likelihood_ratio_test("n_1", "n_0", class_totals[1] / class_totals[0])
    # Rescale per-class counts to the pooled total so that they are comparable with the pooled counts.
    effective_counts = [
        when(
            is_discriminative, col(f"n_{c}") * (sum(class_totals) / class_totals[c])
        ).otherwise(pooled_count)
        for c in (0, 1)
    ]
    discounted_counts = [
        greatest(count - DISCOUNT, lit(0.0)) for count in effective_counts
    ]

    context = col(f"context_{max_order}")
    grams = counts.where(pooled_count > DISCOUNT).select(
        f"gram_{max_order}", context, *discounted_counts
    )
    contexts = counts.groupBy(context).agg(
        F.max(pooled_count).alias("largest"),
        *map(F.sum, [*effective_counts, *discounted_counts]),
    )
    gram_keys, gram_contexts, *gram_mass = _collect_numpy_columns(grams)
    context_keys, *context_sums = _collect_numpy_columns(
        contexts.where(col("largest") > DISCOUNT).drop("largest")
    )
    context_totals = np.array(context_sums[:2])
    context_index = pd.Index(context_keys)
    inverse_totals = np.divide(
        1, context_totals, out=np.zeros_like(context_totals), where=context_totals > 0
    )
    probability = (
        gram_mass * inverse_totals[:, context_index.get_indexer(gram_contexts)]
    )
    backoff = 1 - _append_zero_column(context_sums[2:] * inverse_totals)
    return [
        *lower_orders,
        NgramTable(
            pd.Index(gram_keys),
            _append_zero_column(probability),
            context_index,
            backoff,
        ),
    ]


def compute_probabilities(
    tables: list[NgramTable], symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the probability of each symbol given the preceding symbols in its sequence, with one row per class."""
    keys = compute_ngram_keys(symbols, offsets, len(tables))
    probabilities = np.full((2, len(symbols)), 1 / _NUM_CODE_POINTS)
    for n, table in enumerate(tables, 1):
        probabilities *= table.backoff.take(
            table.contexts.get_indexer(keys[f"context_{n}"]), axis=1
        )
        probabilities += table.probability.take(
            table.grams.get_indexer(keys[f"gram_{n}"]), axis=1
        )
    return probabilities


def _passes_likelihood_ratio_test(
    target_column: str, other_column: str, expected_odds: float
) -> Column:
    """Run a one-sided likelihood-ratio test that the target-to-other odds exceed :data:`MIN_RATIO` times ``expected_odds``."""
    null_proportion = 1 / (1 + 1 / (MIN_RATIO * expected_odds))
    pooled_count = col(target_column) + col(other_column)
    terms = [
        col(name) * log(greatest(name, lit(1)) / (pooled_count * p))
        for name, p in (
            (target_column, null_proportion),
            (other_column, 1 - null_proportion),
        )
    ]
    return (col(target_column) > pooled_count * null_proportion) & (
        terms[0] + terms[1] >= MIN_EVIDENCE
    )


def _collect_numpy_columns(df: DataFrame) -> list[np.ndarray]:
    return [
        column.to_numpy()
        for column in df.toDF(*map(str, range(len(df.columns)))).toArrow().columns
    ]


def _append_zero_column(values: np.ndarray) -> np.ndarray:
    return np.pad(values, [(0, 0), (0, 1)])
