"""Skew-resistant joins and window functions for data in which one key holds a large share of all rows.

Adaptive query execution (AQE) detects skew by size in bytes. That suits a lookup join, but not a many-to-many
join, where a bucket of a few megabytes yields billions of pairs. Such hot keys are detected up front and salted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    lead,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    size,
    when,
)

from nearkin.operators import packing
from nearkin.scratch import materialize

# Target rows per side for one salt pair (tile) of a many-to-many join, and rows per key that a window task may sort.
TILE_ROWS = 1024
WINDOW_ROWS = 1 << 16

# Maximum number of key-only rows, a few dozen bytes each, to broadcast.
BROADCAST_ROWS = 1 << 20

# Maximum number of hot keys to collect to the driver and broadcast.
FEW_HOT_KEYS = 1 << 16

# Expected number of sampled rows for a key at the size limit. Determines the sampling fraction.
_ROWS_SEEN_AT_LIMIT = 32

# Capped because every row of a hot key is compared with all range boundaries.
_MAX_RANGES = 256


def get_parallelism(spark: SparkSession) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a materialized table that has only a few small files, so that costly per-row work uses all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    has_few_files = (
        df.rdd.getNumPartitions() <= num_cores and 2 * len(df.inputFiles()) <= num_cores
    )
    return df.repartition(num_cores) if has_few_files else df


def add_column_suffix(
    df: DataFrame, suffix: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Append ``suffix`` to all column names except those in ``keep``."""
    return df.toDF(*(name if name in keep else name + suffix for name in df.columns))


def skew_safe_join(
    facts: DataFrame, aggregated: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows with a possibly hot key to an aggregate that has one row per key.

    AQE splits a skewed join only if both sides come directly from a shuffle, which an aggregate
    on the join key does not. The rebalance hint adds that shuffle.
    """
    return facts.join(aggregated.hint("rebalance"), on, how)


def semi_join(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of a large table that match one of the keys.

    Keys read from a materialized table are broadcast if its files are small, which avoids the shuffle.
    """
    return table.join(keys, keys.columns, "left_semi")


def hint_join_by_row_count(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a materialized table of narrow rows has few enough rows, otherwise a sort-merge join.

    Spark estimates the size of exploded rows from their source file, so without a hint it may broadcast those instead.
    """
    return df.hint("broadcast" if df.count() <= BROADCAST_ROWS else "merge")


def find_hot_keys(rows: DataFrame, key: Sequence[str], limit: int) -> DataFrame | None:
    """Return the keys with well over ``limit`` rows and their salt count ``stripes``, or ``None`` if there are none."""
    return _materialize_hot_keys(_estimate_salt_counts(rows, key, limit))


def find_large_keys(
    rows: DataFrame, key: Sequence[str], min_rows: int, limit: int
) -> DataFrame | None:
    """Return the keys estimated to have over ``min_rows`` rows, or ``None`` if no key is well over ``limit``."""
    return _keys_if_skewed(
        _estimate_key_sizes(rows, key, limit).where(col("size") > min_rows), limit
    )


def find_large_hash_prefixes(
    rows: DataFrame, count: int, min_rows: int, limit: int
) -> DataFrame | None:
    """Like :func:`find_large_keys` for about ``count`` rows with a 64-bit hash ``key``. Return :func:`hash_prefix` values."""
    expected_samples = min(limit, _ROWS_SEEN_AT_LIMIT)
    num_shards = count * expected_samples // limit // packing.SHARD_MARKS + 1
    prefixes = (
        rows.select("key")
        .sample(expected_samples / limit, seed=1)
        .select(packing.shard_for_key(num_shards), hash_prefix())
    )
    frequent_prefixes = packing.find_repeated_marks(
        prefixes.toDF("shard", "mark"),
        num_shards,
        min_rows * expected_samples // limit + 1,
    )
    sizes = frequent_prefixes.groupBy(col("mark").alias("start")).agg(
        (F.count("*") * limit / expected_samples).alias("size")
    )
    return _keys_if_skewed(sizes, limit)


def hash_prefix() -> Column:
    """Return the top 40 bits of ``key``, which are enough to distinguish the few large keys from the rest."""
    return shiftrightunsigned("key", 24).alias("start")


def salted_self_join(
    entries: DataFrame,
    key: Sequence[str],
    order_col: str,
    condition: Column | None = None,
    may_be_hot: bool = True,
) -> DataFrame:
    """Self-join entries on ``key``, lower ``order_col`` first. Non-key columns get the suffixes ``_a`` and ``_b``."""
    hot_keys = find_hot_keys(entries, key, TILE_ROWS) if may_be_hot else None
    if hot_keys is not None:
        hot_keys = hot_keys.selectExpr(
            *key, "stripes AS stripes_a", "stripes AS stripes_b"
        )
    pairs = _join_with_salt(
        add_column_suffix(entries, "_a", key),
        add_column_suffix(entries, "_b", key),
        key,
        hot_keys,
    )
    is_ordered = col(f"{order_col}_a") < col(f"{order_col}_b")
    return pairs.where(is_ordered if condition is None else is_ordered & condition)


def salted_inner_join(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Inner join on ``key``, salting the keys that are hot on either or both sides."""
    return _join_with_salt(
        left, right, key, _find_hot_keys_on_either_side(left, right, key, TILE_ROWS)
    )


def salt_both_sides(
    left: DataFrame, right: DataFrame, key: Sequence[str], limit: int
) -> list[DataFrame]:
    """Add the salts ``stripe_a`` and ``stripe_b`` to both sides. Rows sharing a key match on exactly one salt pair."""
    if (hot_keys := _find_hot_keys_on_either_side(left, right, key, limit)) is None:
        return [
            rows.selectExpr("*", "0 AS stripe_a", "0 AS stripe_b")
            for rows in (left, right)
        ]
    return [
        _add_salt(left, key, hot_keys, "a", "b"),
        _add_salt(right, key, hot_keys, "b", "a"),
    ]


def with_next_value(rows: DataFrame, key: str, order_col: str) -> DataFrame:
    """Add ``next``, the following value of the integer ``order_col`` among the rows with the same key.

    Hot keys are range-partitioned by ``order_col``. The last row of a range gets the first value of the next range.
    """
    hot_keys = find_hot_keys(rows, [key], WINDOW_ROWS)
    if hot_keys is None:
        return rows.withColumn(
            "next", lead(order_col).over(Window.partitionBy(key).orderBy(order_col))
        )

    flagged = rows.join(hot_keys, key, "left")
    is_hot = col("stripes").isNotNull()
    num_ranges = min(get_parallelism(rows.sparkSession), _MAX_RANGES)
    bounds = flagged.where(is_hot).approxQuantile(
        order_col, [i / num_ranges for i in range(num_ranges)], 0.1 / num_ranges
    )
    bucketed = flagged.withColumn(
        "range",
        when(
            is_hot, size(F.filter(lit(bounds), lambda bound: bound <= col(order_col)))
        ),
    )
    next_range_starts = (
        bucketed.where(is_hot)
        .groupBy(key, "range")
        .agg(F.min(order_col).alias("first"))
        .select(
            key,
            "range",
            lead("first").over(Window.partitionBy(key).orderBy("range")).alias("later"),
        )
    )
    next_in_range = lead(order_col).over(
        Window.partitionBy(key, "range").orderBy(order_col)
    )
    return bucketed.join(next_range_starts, [key, "range"], "left").select(
        *rows.columns, coalesce(next_in_range, "later").alias("next")
    )


def _estimate_salt_counts(rows: DataFrame, key: Sequence[str], limit: int) -> DataFrame:
    """Return the hot keys with ``stripes``, the number of salts that splits each into groups of about ``limit`` rows.

    Sizes are estimated from a sample to avoid a full shuffle. They affect only partitioning, never the join result.
    """
    salt_count = least(
        ceil(col("size") / limit), lit(4 * get_parallelism(rows.sparkSession))
    )
    hot_keys = _estimate_key_sizes(rows, key, limit).where(col("size") > 1.5 * limit)
    return hot_keys.select(*key, salt_count.cast("int").alias("stripes"))


def _estimate_key_sizes(rows: DataFrame, key: Sequence[str], limit: int) -> DataFrame:
    expected_samples = min(limit, _ROWS_SEEN_AT_LIMIT)
    return (
        rows.select(*key)
        .sample(expected_samples / limit, seed=1)
        .groupBy(*key)
        .agg((F.count("*") * limit / expected_samples).alias("size"))
    )


def _keys_if_skewed(sizes: DataFrame, limit: int) -> DataFrame | None:
    sizes = materialize(sizes)
    return (
        None if sizes.where(col("size") > 1.5 * limit).isEmpty() else sizes.drop("size")
    )


def _materialize_hot_keys(hot_keys: DataFrame) -> DataFrame | None:
    """Evaluate the hot keys up front. Return ``None`` if empty, a broadcast table if small, else a materialized one."""
    collected = hot_keys.limit(FEW_HOT_KEYS + 1).toArrow()
    if collected.num_rows > FEW_HOT_KEYS:
        return materialize(hot_keys)
    return (
        broadcast(hot_keys.sparkSession.createDataFrame(collected, hot_keys.schema))
        if collected.num_rows
        else None
    )


def _find_hot_keys_on_either_side(
    left: DataFrame, right: DataFrame, key: Sequence[str], limit: int
) -> DataFrame | None:
    hot_left = add_column_suffix(_estimate_salt_counts(left, key, limit), "_a", key)
    hot_right = add_column_suffix(_estimate_salt_counts(right, key, limit), "_b", key)
    return _materialize_hot_keys(hot_left.join(hot_right, list(key), "full"))


def _add_salt(
    rows: DataFrame, key: Sequence[str], hot_keys: DataFrame, own: str, other: str
) -> DataFrame:
    """Assign each row one salt for its ``own`` side and replicate it for every salt of the ``other`` side."""
    own_salt = pmod(F.hash(*rows.columns), coalesce(f"stripes_{own}", lit(1)))
    other_salts = expr(f"explode(sequence(0, coalesce(stripes_{other}, 1) - 1))")
    with_salt_counts = rows.join(hot_keys, list(key), "left")
    return with_salt_counts.select(
        *rows.columns,
        own_salt.alias(f"stripe_{own}"),
        other_salts.alias(f"stripe_{other}"),
    )


def _join_with_salt(
    left: DataFrame, right: DataFrame, key: Sequence[str], hot_keys: DataFrame | None
) -> DataFrame:
    """Join on ``key``, distributing each hot key across tasks by its pairs of left and right salts.

    Both sides are exploded rows, whose size Spark underestimates. The merge hint prevents them from being broadcast.
    """
    if hot_keys is None:
        return left.join(right.hint("merge"), list(key))

    salted_key = [*key, "stripe_a", "stripe_b"]

    def salt_and_repartition(rows: DataFrame, own: str, other: str) -> DataFrame:
        return _add_salt(rows, key, hot_keys, own, other).repartition(
            4 * get_parallelism(rows.sparkSession), *salted_key
        )

    return (
        salt_and_repartition(left, "a", "b")
        .join(salt_and_repartition(right, "b", "a").hint("merge"), salted_key)
        .drop("stripe_a", "stripe_b")
    )
