"""Candidate lookup for token sets in an LSH band index.

An index is a table of *sketches*, one per distinct token set: ``set_key``, ``tokens``, ``set_size``,
``leaders`` (its two lowest post ids) and ``band_hashes``. Query posts are sketched the same way.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_set,
    lit,
    pmod,
    size,
)

from nearkin.functions.hashing import compute_set_key
from nearkin.operators import crowds, packing, skew
from nearkin.operators.collisions import (
    explode_buckets,
    find_colliding_entries,
    find_colliding_keys,
)
from nearkin.operators.graph import with_jaccard
from nearkin.operators.groups import (
    serialize_tokens,
    deserialize_tokens,
    collect_lowest_ids,
    with_token_sets,
)
from nearkin.operators.lsh import MinHasher
from nearkin.operators.postings import (
    explode_bucket_members,
    member_hash,
    find_candidates_from_entries,
)
from nearkin.operators.skew import (
    find_hot_keys,
    salted_inner_join,
    semi_join,
    repartition_across_cores,
    add_column_suffix,
)
from nearkin.scratch import materialize

# Up to this many broadcast joins on the query keys, each scanning the index, are cheaper than shuffling the index.
MAX_INDEX_SCANS = 8

_LINK = ["rep_a", "rep_b", "leaders_b", "sim"]


def distinct_sets(posts: DataFrame) -> DataFrame:
    """Return sketches without band hashes. Two leaders are kept so a post can match a duplicate other than itself."""
    serialized = serialize_tokens(with_token_sets(posts).select("id", "tokens"))
    sets = deserialize_tokens(collect_lowest_ids(serialized, serialized.columns[1:], 2))
    return sets.select(
        compute_set_key("tokens").alias("set_key"),
        "tokens",
        size("tokens").alias("set_size"),
        "leaders",
    )


def sketch_sets(posts: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return one sketch per distinct token set."""
    return with_band_hashes(distinct_sets(posts), hasher)


def with_band_hashes(sets: DataFrame, hasher: MinHasher) -> DataFrame:
    """Add ``band_hashes`` if it is missing. The added column is not materialized, so each use recomputes it."""
    return (
        sets
        if "band_hashes" in sets.columns
        else sets.withColumn("band_hashes", hasher.band_hashes(sets))
    )


def sketch_members(posts: DataFrame) -> DataFrame:
    """Return the posts that have tokens, replacing the tokens with ``rep``, the key of their sketch."""
    return (
        with_token_sets(posts)
        .withColumn("rep", compute_set_key("tokens"))
        .drop("tokens", "set_size")
    )


def probe_index(sketches: DataFrame, index: DataFrame, bands: int) -> DataFrame:
    """Link ``sketches`` (``rep_a``) to all index sets (``rep_b``) that share a bucket and a token with them.

    Both inputs must be materialized. Links have ``leaders_b``, the exact ``sim`` and ``shared_bands``. This join suits
    an index that is queried once: its band hashes are scanned for the query keys, and tokens are fetched only for the
    matching sets. Large query batches use a shuffle join. For a saved index, use :mod:`nearkin.operators.postings`.
    """
    left, right = (
        side.withColumnRenamed("set_key", "rep") for side in (sketches, index)
    )

    def select_query_keys(entries: DataFrame) -> DataFrame:
        return entries.selectExpr("rep AS rep_a", "bucket")

    if key_chunks := _split_for_broadcast(
        select_query_keys(explode_buckets(left)), sketches.count() * bands
    ):
        postings = repartition_across_cores(right).selectExpr(
            "rep AS rep_b", "explode(band_hashes) AS bucket"
        )
        collisions = reduce(
            DataFrame.union, (postings.join(keys, "bucket") for keys in key_chunks)
        )
    else:
        entries = find_colliding_entries(_union_sides(left, right, "rep"), bands)
        index_entries = entries.where("indexed").selectExpr("rep AS rep_b", "bucket")
        collisions = salted_inner_join(
            select_query_keys(semi_join(entries, left.select("rep"))),
            index_entries,
            ["bucket"],
        )
    pairs = collisions.groupBy("rep_a", "rep_b").agg(F.count("*").alias("shared_bands"))
    if not key_chunks:
        pairs = pairs.where("rep_a != rep_b").union(
            left.selectExpr("rep", "rep", f"{bands}L")
        )
    return _scored(pairs, left, right).select(*_LINK, "shared_bands")


@dataclass(frozen=True)
class MatchCandidates:
    """A subset of the candidates that is sufficient to select every best match.

    ``links`` are as in :func:`probe_index`, except that ``rep_b`` may identify a *pool* of sets that are at least
    as similar. ``pools`` has ``(rep, pool)`` for the relevant sets of each pool, and is ``None`` if there are no pools.
    """

    links: DataFrame
    pools: DataFrame | None = None

    def sets(self) -> DataFrame:
        """Return the keys of the candidate index sets."""
        linked_keys = self.links.select("rep_b")
        return (
            linked_keys
            if self.pools is None
            else linked_keys.union(self.pools.select("rep"))
        )

    def as_offered(self, rows: DataFrame) -> DataFrame:
        """Re-key rows from ``rep`` to ``rep_b``: once under the set's own key and once per pool that contains it."""
        direct_rows = rows.withColumnRenamed("rep", "rep_b")
        if self.pools is None:
            return direct_rows
        return direct_rows.unionByName(
            rows.join(self.pools, "rep").drop("rep").withColumnRenamed("pool", "rep_b")
        )


def probe_for_best(
    sketches: DataFrame, index: DataFrame, bands: int
) -> MatchCandidates:
    """Like :func:`probe_index`, but pool the sets of hot index buckets, such as those caused by templated posts.

    With hot buckets or a large query batch, single-set buckets are filtered out before the join.
    """
    is_small_batch = sketches.count() * bands <= MAX_INDEX_SCANS * skew.BROADCAST_ROWS
    if (
        is_small_batch
        and find_hot_keys(explode_bucket_members(index), ["key"], crowds.FLOOD_SETS)
        is None
    ):
        return MatchCandidates(probe_index(sketches, index, bands).select(*_LINK))
    left, right = (
        side.select(member_hash("set_key"), "band_hashes") for side in (sketches, index)
    )
    return _candidates_from_entries(
        find_colliding_keys(_union_sides(left, right, "member"), bands), sketches, index
    )


def probe_sets_for_best(
    sets: DataFrame, index: DataFrame, hasher: MinHasher
) -> MatchCandidates:
    """Like :func:`probe_for_best`, for materialized :func:`distinct_sets` and an index that may also lack band hashes.

    Band hashes take several times the space of the tokens, so they are not materialized if the query keys exceed
    one broadcast and the index does not already have them.
    """
    bands = hasher.setting.bands
    if "band_hashes" in index.columns or sets.count() * bands <= skew.BROADCAST_ROWS:
        return probe_for_best(
            _materialize_with_band_hashes(sets, hasher),
            _materialize_with_band_hashes(index, hasher),
            bands,
        )
    return _candidates_from_entries(
        _find_shared_bucket_entries(sets, index, hasher), sets, index
    )


def probe_within(
    query_sets: DataFrame, sets: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Return the :func:`probe_for_best` links from a subset of materialized :func:`distinct_sets` to all of them.

    The band hashes are shuffled once, as arrays, and only those of shared buckets are materialized.
    """
    hashed_sets = sets.select(
        member_hash("set_key"), hasher.band_hashes(sets).alias("band_hashes")
    )
    index_entries = find_colliding_keys(hashed_sets, hasher.setting.bands)
    query_entries = (
        index_entries
        if query_sets is sets
        else _filter_entries_by_sets(query_sets, index_entries)
    )
    return find_candidates_from_entries(
        query_sets, query_entries, sets, index_entries
    ).select(*_LINK)


def _candidates_from_entries(
    entries: DataFrame, sets: DataFrame, index: DataFrame
) -> MatchCandidates:
    index_entries = entries.where("indexed").select("key", "member")
    links = find_candidates_from_entries(
        sets, _filter_entries_by_sets(sets, entries), index, index_entries
    )
    pool_members = links.selectExpr(
        "explode(leader_sets) AS rep", "rep_b AS pool"
    ).where("rep != pool")
    return MatchCandidates(links.select(*_LINK), pool_members.distinct())


def _materialize_with_band_hashes(sets: DataFrame, hasher: MinHasher) -> DataFrame:
    return (
        sets
        if "band_hashes" in sets.columns
        else materialize(with_band_hashes(sets, hasher))
    )


def _find_shared_bucket_entries(
    sets: DataFrame, index: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Return ``(key, member, indexed)`` for all buckets with multiple sets of either side, plus a few false positives.

    Only packed fingerprints (marks) are shuffled. The sets they refer to are then rehashed to recover the full keys.
    """
    unindexed = serialize_tokens(sets.select("set_key", "tokens")).join(
        index.select("set_key"), "set_key", "left_anti"
    )
    sides = [deserialize_tokens(materialize(unindexed)), index]
    num_shards = (
        sum(side.count() for side in sides)
        * hasher.setting.bands
        // packing.SHARD_MARKS
        + 1
    )
    entries = reduce(
        DataFrame.union,
        (explode_bucket_members(with_band_hashes(side, hasher)) for side in sides),
    )
    repeated_marks = packing.find_repeated_marks(
        packing.marks(entries, num_shards), num_shards, 2, packing.MEMBER_BITS
    )
    by_member = (
        repeated_marks.select(*packing.unpack_mark())
        .repartition("member")
        .groupBy("member")
    )

    tagged_sides = (
        side.select(
            "tokens", member_hash("set_key"), lit(side is index).alias("indexed")
        )
        for side in sides
    )
    serialized = serialize_tokens(reduce(DataFrame.union, tagged_sides))
    fingerprints = (
        by_member.agg(collect_set("print")).toDF("short", "prints").hint("merge")
    )
    matched_sets = with_band_hashes(
        deserialize_tokens(
            serialized.join(
                fingerprints,
                packing.truncate_member_hash(col("member")) == col("short"),
            )
        ),
        hasher,
    )
    keys = matched_sets.selectExpr(
        "explode_outer(band_hashes) AS key", "member", "indexed", "prints"
    )
    return materialize(
        keys.where(array_contains("prints", packing.key_fingerprint(col("key")))).drop(
            "prints"
        )
    )


def _union_sides(left: DataFrame, right: DataFrame, name: str) -> DataFrame:
    """Union both sides as ``(name, indexed, band_hashes)``, deduplicated so that no set collides with itself."""
    unindexed = materialize(
        left.join(right, name, "left_anti").selectExpr(
            name, "false AS indexed", "band_hashes"
        )
    )
    return unindexed.union(right.selectExpr(name, "true", "band_hashes"))


def _filter_entries_by_sets(sets: DataFrame, entries: DataFrame) -> DataFrame:
    return materialize(
        semi_join(
            entries.select("key", "member"),
            sets.select(member_hash("set_key")).hint("merge"),
        )
    )


def _split_for_broadcast(rows: DataFrame, count: int) -> list[DataFrame]:
    """Split ``count`` distinct narrow rows into broadcastable chunks. Return ``[]`` if that takes too many chunks."""
    num_chunks = max(1, math.ceil(count / max(1, skew.BROADCAST_ROWS)))
    if num_chunks > MAX_INDEX_SCANS:
        return []
    return [
        broadcast(rows.where(pmod(F.hash(*rows.columns), lit(num_chunks)) == chunk_id))
        for chunk_id in range(num_chunks)
    ]


def _scored(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Join distinct ``(rep_a, rep_b, ...)`` pairs to both sets, add ``sim`` and drop pairs that share no token."""
    pairs = materialize(pairs)
    sets = add_column_suffix(right.drop("band_hashes"), "_b")
    chunks = _split_for_broadcast(pairs, pairs.count()) or [pairs]
    joined = reduce(DataFrame.union, (sets.join(chunk, "rep_b") for chunk in chunks))
    return with_jaccard(
        joined.join(add_column_suffix(left.drop("band_hashes"), "_a"), "rep_a")
    ).where("overlap > 0")
