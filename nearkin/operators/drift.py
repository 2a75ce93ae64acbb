"""Detect drift between the LSH bands of a frozen index and the current tokens of its posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from nearkin.functions.hashing import compute_set_key
from nearkin.functions.text import has_tokens, to_token_set
from nearkin.operators.lsh import MinHasher
from nearkin.operators.skew import skew_safe_join
from nearkin.scratch import materialize


def detect_band_drift(
    indexed_posts: DataFrame,
    sketches: DataFrame,
    current_posts: DataFrame,
    hasher: MinHasher,
) -> DataFrame:
    """Compare ``indexed_posts`` with ``current_posts`` and return ``(id, status, stale_bands)``.

    ``stale_bands`` counts a post's bands in ``sketches`` that differ from those of its current tokens, and is null if
    the post has no indexed bands. ``status`` is 'empty' if the post has no current tokens, else 'unindexed' if it has
    no bands, else 'stale' or 'current'. Only changed sets are rehashed, once per distinct (old, new) pair.
    """

    def with_set_key(posts: DataFrame, key_col: str) -> DataFrame:
        sets = posts.select("id", to_token_set("tokens").alias("tokens"))
        return sets.withColumn(
            key_col, when(has_tokens("tokens"), compute_set_key("tokens"))
        )

    joined = (
        with_set_key(indexed_posts, "was")
        .drop("tokens")
        .join(with_set_key(current_posts, "now"), "id", "full")
    )
    joined = materialize(
        joined.withColumn("tokens", expr("if(was != now, tokens, NULL)"))
    )
    changes = joined.where("was != now").select("was", "now", "tokens").distinct()
    rehashed = changes.select("was", "now", hasher.band_hashes(changes).alias("fresh"))
    stale_count_expr = "size(filter(fresh, (bucket, band) -> bucket != band_hashes[band])) AS differing"
    with_indexed_bands = rehashed.join(
        sketches.selectExpr("set_key AS was", "band_hashes"), "was"
    )
    with_stale_counts = skew_safe_join(
        joined,
        with_indexed_bands.selectExpr("was", "now", stale_count_expr),
        ["was", "now"],
        "left",
    )
    return with_stale_counts.selectExpr(
        "id",
        "CASE WHEN now IS NULL THEN 'empty' WHEN was IS NULL THEN 'unindexed' WHEN differing > 0 THEN 'stale' "
        "ELSE 'current' END AS status",
        f"CASE WHEN was IS NULL THEN NULL WHEN now IS NULL THEN {hasher.setting.bands} "
        "ELSE coalesce(differing, 0) END AS stale_bands",
    )
