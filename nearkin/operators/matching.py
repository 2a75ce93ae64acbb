"""Best-match lookup in an LSH band index, with fallbacks for unmatched posts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from nearkin.functions.hashing import compute_set_key
from nearkin.operators.graph import extract_best_match, select_top_neighbours
from nearkin.operators.groups import collect_lowest_ids, with_token_sets
from nearkin.operators.lsh import MinHasher
from nearkin.operators.nearest import find_nearest_neighbours
from nearkin.operators.postings import (
    explode_bucket_members,
    member_hash,
    find_candidates_from_entries,
)
from nearkin.operators.probe import (
    distinct_sets,
    probe_sets_for_best,
    probe_within,
    sketch_members,
    sketch_sets,
)
from nearkin.operators.skew import skew_safe_join, semi_join
from nearkin.scratch import materialize
from nearkin.settings import HashFamily, LshSetting

Lookup = Callable[[DataFrame], DataFrame]


def best_matches(
    posts: DataFrame, index: DataFrame, hasher: MinHasher, own: str | None = None
) -> DataFrame:
    """Add the ``match_id`` and ``sim`` of each post's most similar candidate, breaking ties by lowest id.

    No threshold is applied. The indexed post whose id is in the column ``own`` is excluded. ``index`` holds
    materialized sketches; their band hashes are optional.
    """
    candidates = probe_sets_for_best(materialize(distinct_sets(posts)), index, hasher)
    return select_best_match(sketch_members(posts), candidates.links, own).drop("rep")


def select_best_match(
    members: DataFrame, candidates: DataFrame, own: str | None
) -> DataFrame:
    """Add ``match_id`` and ``sim`` to ``(rep, ...)`` rows, choosing from the ``leaders_b`` of their set ``rep_a``."""
    posts = candidates.select(
        "rep_a", explode("leaders_b").alias("id"), "sim"
    ).repartition("rep_a")
    # Deduplicate: the same post can represent a pool in every bucket.
    return extract_best_match(
        select_top_neighbours(
            members, posts.groupBy("rep_a", "id").agg(F.max("sim").alias("sim")), 1, own
        )
    )


def match_against_band_table(
    posts: DataFrame, fetch_buckets: Lookup, fetch_tokens: Lookup, hasher: MinHasher
) -> DataFrame:
    """Like :func:`best_matches`, for a published band table, fetching its rows by ``band_hash`` and tokens by ``id``.

    ``posts`` must also have a ``post_index``, used to exclude self-matches. ``hits`` counts the table rows of other
    posts in the same buckets. An indexed post without stored tokens counts towards ``hits`` but cannot be scored.
    """
    sketches = materialize(sketch_sets(posts, hasher))
    query_bands = sketches.selectExpr(
        "set_key AS rep", "explode(band_hashes) AS band_hash"
    )
    bucket_rows = fetch_buckets(query_bands.select("band_hash"))
    matched_bands = sort_array(collect_list("band_hash")).alias("band_hashes")
    indexed_posts = materialize(
        bucket_rows.groupBy(col("post_index").alias("id")).agg(matched_bands)
    )
    bucket_sizes = materialize(
        skew_safe_join(
            query_bands,
            bucket_rows.select("band_hash", "bucket_size").distinct().hint("merge"),
            "band_hash",
        )
    )

    stored_tokens = fetch_tokens(indexed_posts.select("id")).select("id", "tokens")
    candidate_posts = with_token_sets(
        stored_tokens.join(indexed_posts, "id")
    ).withColumn("sketch", struct("tokens", "band_hashes"))
    set_key = compute_set_key(
        concat("sketch.tokens", col("sketch.band_hashes").cast("array<string>"))
    ).alias("set_key")
    index = collect_lowest_ids(candidate_posts, "sketch", 2).select(
        set_key, "sketch.*", "leaders"
    )
    index = materialize(index.withColumn("set_size", size("tokens")))
    query_entries = bucket_sizes.select(
        col("band_hash").alias("key"), member_hash("rep")
    )
    candidates = find_candidates_from_entries(
        sketches, query_entries, index, explode_bucket_members(index)
    )
    matches = select_best_match(sketch_members(posts), candidates, "post_index")

    totals = bucket_sizes.groupBy("rep").agg(
        F.sum("bucket_size").alias("total"), collect_list("band_hash").alias("asked")
    )
    with_totals = skew_safe_join(matches, totals, "rep", "left").join(
        indexed_posts.toDF("post_index", "own"), "post_index", "left"
    )
    hits = expr(
        "coalesce(total, 0) - coalesce(array_size(array_intersect(asked, own)), 0)"
    )
    return with_totals.withColumn("hits", hits).drop("rep", "total", "asked", "own")


def with_exact_fallback(
    matches: DataFrame, posts: DataFrame, corpus: DataFrame, own: str | None = None
) -> DataFrame:
    """Fall back to an exact search of ``corpus`` for unmatched posts. ``found_by`` is 'index', 'scan' or 'none'."""
    matches = materialize(matches)
    unmatched = semi_join(posts, matches.where("match_id IS NULL").select("id"))
    exact_matches = extract_best_match(
        find_nearest_neighbours(unmatched, corpus, 1, own)
    ).select(*matches.columns)
    return (
        matches.where("match_id IS NOT NULL")
        .withColumn("found_by", lit("index"))
        .unionByName(
            exact_matches.withColumn(
                "found_by", expr("if(match_id IS NULL, 'none', 'scan')")
            )
        )
    )


def with_popular_fallback(matches: DataFrame, own: str | None = None) -> DataFrame:
    """Fall back to the most frequently matched post for unmatched posts. ``found_by`` is 'index' or 'popular'."""
    matches = materialize(matches)
    match_counts = matches.where("match_id IS NOT NULL").groupBy("match_id").count()
    popular_ids = [
        lit(row.match_id)
        for row in match_counts.orderBy(desc("count"), "match_id").take(2)
    ]
    if own:
        popular_ids = [
            when(~col(own).eqNullSafe(post_id), post_id) for post_id in popular_ids
        ]
    found_by = expr("if(match_id IS NULL, 'popular', 'index')")
    return matches.withColumns(
        {"found_by": found_by, "match_id": coalesce("match_id", *popular_ids)}
    )


def match_with_relaxed_settings(
    posts: DataFrame, settings: Sequence[LshSetting], family: HashFamily | None = None
) -> DataFrame:
    """Return ``(id, search_no, match_id, sim)``: each post's best non-self match under the first setting that finds one.

    A match must reach the setting's threshold. Each looser, more expensive setting runs only for the
    posts that are still unmatched.
    """
    hashers = [MinHasher.of(setting, family) for setting in settings]
    sets = materialize(
        distinct_sets(posts).repartition(
            posts.sparkSession.sparkContext.defaultParallelism
        )
    )
    query_sets = sets
    unmatched = sketch_members(posts).select("id", "rep")
    results = []
    for search_no, hasher in enumerate(hashers, start=1):
        if results:
            query_sets = materialize(
                semi_join(sets, unmatched.selectExpr("rep AS set_key"))
            )
        candidates = probe_within(query_sets, sets, hasher).where(
            col("sim") >= hasher.setting.threshold
        )
        matches = materialize(select_best_match(unmatched, candidates, "id"))
        is_matched = coalesce(col("sim") >= hasher.setting.threshold, lit(False))
        results.append(
            matches.where(is_matched).withColumn("search_no", lit(search_no))
        )
        unmatched = matches.where(~is_matched).select("id", "rep")
    combined = reduce(DataFrame.unionByName, results).unionByName(
        unmatched, allowMissingColumns=True
    )
    return combined.select("id", "search_no", "match_id", "sim")
