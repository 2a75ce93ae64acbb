"""Index maintenance jobs: precompute matches, purge deleted posts and detect drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from nearkin.operators.drift import detect_band_drift
from nearkin.operators.skew import semi_join
from nearkin.scratch import materialize, scratch_scope
from nearkin.settings import NEAR_DUPLICATE_THRESHOLD
from nearkin.sources.match_table import MatchTable
from nearkin.sources.search_index import SearchIndex
from nearkin.sources.token_store import TokenStore


def match_index(
    spark: SparkSession,
    index: str,
    matches: str,
    threshold: float = NEAR_DUPLICATE_THRESHOLD,
) -> DataFrame:
    """Overwrite the match table with each indexed post's best match at or above the threshold, excluding itself."""
    search_index = SearchIndex.open(spark, index)
    search_index.require_frozen()
    with scratch_scope(spark):
        return MatchTable.publish(
            _find_best_matches(search_index, search_index.indexed_posts(), threshold),
            matches,
            threshold,
        ).read()


def purge_posts(
    spark: SparkSession, posts: str, index: str, matches: str, store: str | None = None
) -> DataFrame:
    """Delete posts from an index, its token store and its match table, and recompute matches that referenced them.

    ``posts`` is a table with the ids in its first column, and ``store`` is an optional additional token store. Each
    affected table is rewritten as a new version, the match table last. The job is idempotent: rerunning completes an
    interrupted purge, and nothing is written if there is nothing to delete. Previous versions move to ``_retired``,
    which must be deleted manually to remove the posts from disk. Stop any stream that writes to these tables first.
    """
    search_index = SearchIndex.open(spark, index)
    match_table = MatchTable.open(spark, matches)
    purge_df = spark.read.parquet(posts)
    purge_ids = materialize(
        purge_df.select(purge_df[0].try_cast(search_index.store.id_type).alias("id"))
        .dropna()
        .distinct()
    )

    def get_retained_posts(token_store: TokenStore) -> DataFrame | None:
        is_unaffected = semi_join(
            token_store.log.read().select("id"), purge_ids
        ).isEmpty()
        return (
            None
            if is_unaffected
            else materialize(token_store.current().join(purge_ids, "id", "left_anti"))
        )

    if (
        store
        and (
            retained_df := get_retained_posts(
                token_store := TokenStore.open(spark, store)
            )
        )
        is not None
    ):
        TokenStore.load(retained_df, store, label=token_store.last_label())
    if (retained_df := get_retained_posts(search_index.store)) is not None:
        search_index = SearchIndex.build(
            retained_df,
            index,
            search_index.hasher,
            label=search_index.store.last_label(),
        )

    matches_df = match_table.read()
    if semi_join(
        matches_df.selectExpr("explode(array(id, match_id)) AS id"), purge_ids
    ).isEmpty():
        return matches_df
    matches_df = matches_df.join(purge_ids, "id", "left_anti")
    orphan_ids = materialize(
        semi_join(matches_df, purge_ids.toDF("match_id")).select("id")
    )
    rematched_df = _find_best_matches(
        search_index,
        materialize(semi_join(search_index.indexed_posts(), orphan_ids)),
        match_table.threshold,
    )
    updated_df = matches_df.join(orphan_ids, "id", "left_anti").unionByName(
        orphan_ids.join(rematched_df, "id", "left")
    )
    return MatchTable.publish(updated_df, matches, match_table.threshold).read()


def audit_index(spark: SparkSession, index: str, store: str | None = None) -> DataFrame:
    """Report whether each post's indexed bands still match its current tokens in a token store. Read-only.

    ``store`` defaults to the index's own token store. An indexed post that is missing from the store is reported as
    'empty', with all its bands stale.
    """
    search_index = SearchIndex.open(spark, index)
    token_store = TokenStore.open(spark, store) if store else search_index.store
    drift_df = detect_band_drift(
        search_index.indexed_posts(),
        search_index.sketches(),
        token_store.current(),
        search_index.hasher,
    )
    return drift_df.withColumnRenamed("id", "post_index")


def _find_best_matches(
    index: SearchIndex, posts: DataFrame, threshold: float
) -> DataFrame:
    matches_df = index.best_matches(posts.select("id", "tokens"), own="id")
    meets_threshold = col("sim") >= threshold
    return matches_df.select(
        "id",
        *(when(meets_threshold, col(name)).alias(name) for name in ("match_id", "sim")),
    )
