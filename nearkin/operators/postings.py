"""An LSH band index laid out for key lookups, and the searches that use only those lookups.

The index consists of several tables with a 64-bit ``key``:

- ``buckets`` lists each ``member`` of a bucket by its key in ``sets``, or has one null member if the bucket is split;
- ``sets`` has the tokens and the two lowest post ids of each set, under a truncated key that may collide;
- ``crowds``, present only if hot buckets were split, has the size, centre and pools of each split bucket;
- ``pools``, present along with ``crowds``, lists the sets ``rep`` in each pool.

A search takes two callbacks. ``fetch`` returns a table's stored rows for given keys, or ``None`` if the table is absent.
``lookup_collisions`` returns the ``(key, member)`` entries and the ``buckets`` rows that collide with another member.
An index may consist of several *spans* of posts, and each row records its ``span``.

Saved tables store truncated hashes, so lookups return all candidates plus a few false positives. The bands of
every pair are therefore verified in full once its tokens have been fetched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
    row_number,
    size,
    struct,
    xxhash64,
)

from nearkin.functions.hashing import token_hashes
from nearkin.functions.minhash import shared_bands
from nearkin.operators.crowds import HotKeyTree, find_hot_keys, jaccard_from_differences
from nearkin.operators.graph import with_jaccard
from nearkin.operators.groups import serialize_tokens, deserialize_tokens
from nearkin.operators.lsh import MinHasher
from nearkin.operators.packing import truncate_member_hash
from nearkin.operators.skew import (
    hint_join_by_row_count,
    salted_inner_join,
    semi_join,
    add_column_suffix,
)
from nearkin.scratch import materialize

FetchFn = Callable[[str, DataFrame], DataFrame | None]
CollisionLookupFn = Callable[[DataFrame], tuple[DataFrame, DataFrame]]

_CANDIDATE_COLUMNS = ["rep_a", "rep_b", "leaders_b", "sim", "leader_sets", "span"]


def key_of(name: Column | str) -> Column:
    """Return the lookup key of a set, pool or post."""
    return xxhash64(name).alias("key")


def build_set_rows(sketches: DataFrame) -> DataFrame:
    return sketches.select(
        key_of("set_key"), col("set_key").alias("rep"), "tokens", "leaders"
    )


def member_hash(name: str) -> Column:
    """Return the hash that identifies a set as a bucket member. It collides far less often than a band hash."""
    return key_of(name).alias("member")


def saved_key_of(name: str) -> Column:
    """Return the truncated lookup key of a set in a saved index."""
    return truncate_member_hash(xxhash64(name)).alias("key")


def explode_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return one ``(key, member)`` row per sketch and bucket."""
    # A plain explode would add an inferred filter, which would recompute band hashes that are not materialized.
    members = sketches.select(member_hash("set_key"), "band_hashes")
    return members.selectExpr("explode_outer(band_hashes) AS key", "member")


def build_bucket_tables(
    sketches: DataFrame, buckets: DataFrame, num_entries: int = 0
) -> dict[str, DataFrame]:
    """Build ``buckets`` from the entries of materialized sketches, plus ``crowds`` and ``pools`` if hot buckets are split."""
    if (
        hot_keys := find_hot_keys(
            buckets.withColumnRenamed("member", "rep"), num_entries
        )
    ) is None:
        return {"buckets": buckets}
    members = buckets.join(hint_join_by_row_count(hot_keys), "key").selectExpr(
        "crowd AS key", "member"
    )
    members = materialize(members.distinct())
    sketches = materialize(_lookup_member_sets(members, sketches))
    if (tree := HotKeyTree.of(_to_set_entries(members, sketches))) is None:
        return {"buckets": buckets}

    pool_id = concat_ws(":", "node", "set_size", "distance").cast("binary")
    pooled_sets = tree.pooled.withColumn("pool", pool_id)
    pool_columns = ["node", "pool", "set_size", "distance"]
    posts = pooled_sets.join(
        sketches.selectExpr("set_key AS rep", "explode(leaders) AS id").hint("merge"),
        "rep",
    )
    ranked = posts.withColumn(
        "rank",
        row_number().over(Window.partitionBy(*pool_columns).orderBy("id", "rep")),
    )
    lowest_posts = (
        ranked.where("rank <= 2")
        .groupBy(*pool_columns)
        .agg(expr("sort_array(collect_list(struct(id, rep))) AS led"))
    )
    pools = lowest_posts.groupBy("node").agg(
        collect_list(struct(*pool_columns[1:], "led")).alias("pools")
    )
    # Store each tree's root under every bucket that it represents.
    split_nodes = tree.forks.join(
        hot_keys.selectExpr("key AS bucket", "crowd AS key"), "key", "left"
    ).join(pools, "node")
    split_nodes = materialize(
        split_nodes.selectExpr(
            "coalesce(bucket, key) AS key", "node", "centre", "sets", "pools"
        )
    )
    split_keys = hint_join_by_row_count(
        materialize(semi_join(hot_keys.select("key"), split_nodes.select("key")))
    )
    index_entries = buckets.join(split_keys, "key", "left_anti").unionByName(
        _to_member_entries(tree.listed())
    )
    return {
        "buckets": index_entries.unionByName(
            split_nodes.select("key"), allowMissingColumns=True
        ),
        "crowds": split_nodes,
        "pools": pooled_sets.select(key_of("pool"), "rep"),
    }


def find_match_candidates(
    sketches: DataFrame,
    fetch: FetchFn,
    lookup_collisions: CollisionLookupFn,
    hasher: MinHasher,
) -> DataFrame:
    """Return enough candidates to select the best match for each of the materialized ``sketches`` (``rep_a``).

    ``rep_b`` is either a set with its exact ``sim``, or a pool for whose sets ``sim`` is a lower bound. ``leaders_b``
    holds its two lowest post ids in a ``span``, and ``leader_sets`` their sets. Every candidate is covered by some row
    at its exact similarity, but for a hot bucket only the pools and the nearby sets are read.
    """
    query_entries, index_entries = lookup_collisions(explode_bucket_members(sketches))
    split_nodes = fetch("crowds", index_entries.where("member IS NULL").select("key"))
    traversal = None
    if split_nodes is not None and (
        traversal := _walk_hot_buckets(
            sketches,
            query_entries,
            split_nodes,
            lambda entries: fetch("crowds", entries),
        )
    ):
        child_query_entries, child_index_entries = lookup_collisions(
            _to_member_entries(traversal.branches())
        )
        query_entries = query_entries.union(child_query_entries)
        index_entries = index_entries.union(child_index_entries)
    # The only hot keys left are large buckets that were not worth splitting.
    links = _score_saved_links(
        sketches,
        query_entries,
        index_entries,
        fetch,
        hasher,
        may_be_hot=split_nodes is not None,
    )
    return _build_candidates(links, traversal)


def find_candidates_from_entries(
    sketches: DataFrame,
    query_entries: DataFrame,
    index: DataFrame,
    index_entries: DataFrame,
) -> DataFrame:
    """Like :func:`find_match_candidates`, using both sides' materialized ``(key, member)`` entries instead of saved tables.

    Entries that collide with no other set may be omitted, and neither side needs ``band_hashes``.
    """
    tables = build_bucket_tables(index, index_entries) | {"sets": build_set_rows(index)}
    tables, traversal = {
        name: df.withColumn("span", lit(0)) for name, df in tables.items()
    }, None

    def fetch_split_nodes(entries: DataFrame) -> DataFrame:
        return materialize(
            semi_join(tables["crowds"], entries.select("key").hint("merge"))
        )

    if "crowds" in tables and (
        traversal := _walk_hot_buckets(
            sketches, query_entries, tables["crowds"], fetch_split_nodes
        )
    ):
        query_entries = query_entries.unionByName(
            _to_member_entries(traversal.branches())
        )
    return _build_candidates(
        _scored(
            _find_member_collisions(query_entries, tables["buckets"]),
            sketches,
            tables["sets"],
            key_of,
        ),
        traversal,
    )


def find_all_links(
    sketches: DataFrame,
    fetch: FetchFn,
    lookup_collisions: CollisionLookupFn,
    hasher: MinHasher,
) -> DataFrame:
    """Return ``(rep_a, rep_b, sim, shared_bands)`` from materialized ``sketches`` to every token-sharing set in their buckets."""
    query_entries, index_entries = lookup_collisions(explode_bucket_members(sketches))
    if (
        split_nodes := fetch(
            "crowds", index_entries.where("member IS NULL").select("key")
        )
    ) is not None:
        pools = split_nodes.selectExpr(
            "key AS bucket", "span", "explode(pools.pool) AS pool"
        )
        index_entries = index_entries.union(
            expand_pool_members(pools, fetch).select(
                "bucket", saved_key_of("rep"), "span"
            )
        )
    links = _score_saved_links(
        sketches, query_entries, index_entries, fetch, hasher
    ).select("rep_a", "rep_b", "sim", "shared_bands")
    return links.dropDuplicates(["rep_a", "rep_b"])


def expand_pool_members(pools: DataFrame, fetch: FetchFn) -> DataFrame:
    """Expand ``(pool, span, ...)`` rows into one row per set ``rep`` in the pool."""
    keyed_pools = pools.select("*", key_of("pool"))
    return keyed_pools.join(
        fetch("pools", keyed_pools).hint("merge"), ["key", "span"]
    ).drop("key")


def _to_member_entries(entries: DataFrame) -> DataFrame:
    return entries.select("key", member_hash("rep"))


def _lookup_member_sets(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return the sets of the materialized ``members``. Few sets are in hot buckets, so this avoids shuffling the rest."""
    sets = sketches.drop("band_hashes").select("*", member_hash("set_key"))
    return semi_join(sets, hint_join_by_row_count(members.select("member"))).drop(
        "member"
    )


def _to_set_entries(members: DataFrame, sketches: DataFrame) -> DataFrame:
    sets = sketches.select(
        member_hash("set_key"),
        "set_key",
        "set_size",
        token_hashes("tokens").alias("tail"),
    )
    entries = members.join(sets.hint("merge"), "member")
    return entries.selectExpr(
        "key", "set_key AS rep", "set_size", "0 AS settled", "tail"
    )


def _walk_hot_buckets(
    sketches: DataFrame,
    query_entries: DataFrame,
    root_nodes: DataFrame,
    fetch_split_nodes: Callable[[DataFrame], DataFrame],
) -> HotKeyTree | None:
    root_entries = _to_set_entries(
        semi_join(query_entries, root_nodes.select("key")), sketches
    )
    return HotKeyTree.walk(
        root_entries,
        lambda entries: (
            root_nodes if entries is root_entries else fetch_split_nodes(entries)
        ),
    )


def _find_member_collisions(
    query_entries: DataFrame, index_entries: DataFrame, may_be_hot: bool = True
) -> DataFrame:
    """Return distinct ``(member_a, member_b, span)`` rows for different members that share a key."""
    query_entries = add_column_suffix(query_entries, "_a", ["key"])
    index_entries = add_column_suffix(index_entries, "_b", ["key", "span"])
    collisions = (
        salted_inner_join(query_entries, index_entries, ["key"])
        if may_be_hot
        else query_entries.join(index_entries.hint("merge"), "key")
    )
    return (
        collisions.where("member_a != member_b")
        .select("member_a", "member_b", "span")
        .distinct()
    )


def _score_saved_links(
    sketches: DataFrame,
    query_entries: DataFrame,
    index_entries: DataFrame,
    fetch: FetchFn,
    hasher: MinHasher,
    may_be_hot: bool = True,
) -> DataFrame:
    """Score the candidate sets from saved bucket entries, dropping false positives with no ``shared_bands``."""
    collisions = _find_member_collisions(
        query_entries.withColumn("member", truncate_member_hash(col("member"))),
        index_entries,
        may_be_hot,
    )
    sets = fetch(
        "sets",
        sketches.select(saved_key_of("set_key")).union(
            index_entries.select("member").dropna()
        ),
    )
    sides = (struct(f"rep_{side}", token_hashes(f"tokens_{side}")) for side in "ab")
    # Wrap in a generator to block predicate pushdown, which would compare the bands a second time.
    num_shared_bands = explode(
        array(shared_bands(*sides, hasher.family, hasher.setting))
    )
    return (
        _scored(collisions, sketches, sets, saved_key_of)
        .withColumn("shared_bands", num_shared_bands)
        .where("shared_bands > 0")
    )


def _build_candidates(links: DataFrame, traversal: HotKeyTree | None) -> DataFrame:
    candidates = links.withColumn(
        "leader_sets", array_repeat("rep_b", size("leaders_b"))
    ).select(*_CANDIDATE_COLUMNS)
    if traversal is None:
        return candidates

    pools = traversal.forks.dropDuplicates(["node", "span"]).select(
        "node", "span", inline("pools")
    )
    pool_pairs = add_column_suffix(traversal.pooled, "_a", ["node"]).join(
        add_column_suffix(pools, "_b", ["node", "span"]).hint("merge"), "node"
    )
    sim = jaccard_from_differences("distance_a + distance_b").alias("sim")
    return candidates.union(
        pool_pairs.select(
            "rep_a", "pool_b", "led_b.id", sim, "led_b.rep", "span"
        ).where("sim > 0")
    )


def _scored(
    pairs: DataFrame,
    sketches: DataFrame,
    sets: DataFrame,
    member_key_fn: Callable[[str], Column],
) -> DataFrame:
    """Score pairs of different members. Each query set is also paired with the stored ``sets`` under its own member key."""
    query_sets = add_column_suffix(
        serialize_tokens(sketches.selectExpr("set_key AS rep", "tokens", "set_size")),
        "_a",
    )
    index_sets = serialize_tokens(
        sets.withColumnRenamed("key", "member").withColumn("set_size", size("tokens"))
    )
    index_sets = add_column_suffix(index_sets, "_b", ["span"])
    same_member_pairs = index_sets.withColumn("member_a", col("member_b"))
    all_pairs = pairs.join(index_sets, ["member_b", "span"]).unionByName(
        same_member_pairs, allowMissingColumns=True
    )
    joined = all_pairs.join(
        query_sets.withColumn("member_a", member_key_fn("rep_a")), "member_a"
    )
    return with_jaccard(
        deserialize_tokens(deserialize_tokens(joined, "_a"), "_b")
    ).where("overlap > 0")
