"""Lookup tables of a saved index, written for the initial build and for each increment, and merged as they accumulate.

In addition to the tables of :mod:`nearkin.operators.postings`, each span has a ``posts`` table. It stores the latest
version ``(id, rep, msg_seq)`` of each post under the post's key, and just the ``id`` under the key of its token set.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    col,
    expr,
    posexplode,
    struct,
    when,
)

from nearkin.functions.hashing import compute_set_key
from nearkin.operators.groups import serialize_tokens, deserialize_tokens
from nearkin.operators.lsh import MinHasher
from nearkin.operators.postings import (
    find_all_links,
    find_match_candidates,
    explode_bucket_members,
    build_bucket_tables,
    key_of,
    expand_pool_members,
    saved_key_of,
)
from nearkin.operators.probe import MatchCandidates
from nearkin.scratch import run_concurrently, materialize
from nearkin.sources.bucket_table import meet, write_buckets
from nearkin.sources.folders import Folder
from nearkin.sources.keyed_table import KeyedTable, lookup_keys
from nearkin.sources.part_log import PartLog, PartDirectory

_POOL_KEY_COLUMNS = ["span", "pool"]


class PostingLog(PartDirectory):
    """Lookup tables for each part of the ``sketches`` and ``versions`` logs."""

    def __init__(
        self, folder: Folder, sketches: PartLog, versions: PartLog, hasher: MinHasher
    ) -> None:
        super().__init__(folder, sketches.fan_in)
        self.sketches = sketches
        self.versions = versions
        self.hasher = hasher

    def write(self, part: int, sketches: DataFrame, versions: DataFrame) -> Folder:
        """Write a part's lookup tables from its stored sketches and ``(id, set_key, msg_seq)`` rows, unless complete."""
        if (target := self._span(part, 1)).needs_writing():
            self._lay_out(target, sketches, versions)
        return target

    def open(self, before: int | None = None) -> PostingsReader:
        """Return a reader over all parts, or over those numbered below ``before``."""
        return PostingsReader(
            list(self._spans(0, self.count() if before is None else before)),
            self.hasher,
        )

    def _write_merged(self, target: Folder, first: int, end: int) -> None:
        lowest_leaders = expr(
            "slice(sort_array(flatten(collect_list(leaders))), 1, 2) AS leaders"
        )
        set_columns = (
            any_value(name).alias(name)
            for name in ("tokens", "set_size", "band_hashes")
        )
        sketches = (
            self.sketches.read(end, first)
            .groupBy("set_key")
            .agg(lowest_leaders, *set_columns)
        )
        self._lay_out(target, materialize(sketches), self.versions.read(end, first))

    def _lay_out(
        self, target: Folder, sketches: DataFrame, versions: DataFrame
    ) -> None:
        num_sets = sketches.count()

        def write_bucket_tables() -> None:
            num_entries = num_sets * self.hasher.setting.bands
            tables = build_bucket_tables(
                sketches, explode_bucket_members(sketches), num_entries
            )
            bucket_writer = partial(
                write_buckets, target / "buckets", tables.pop("buckets"), num_entries
            )
            other_writers = (
                partial(KeyedTable.write, target / name, df, num_sets)
                for name, df in tables.items()
            )
            run_concurrently(target.spark, bucket_writer, *other_writers)

        def write_posts() -> None:
            latest_df = _get_latest_versions(
                versions.selectExpr("id", "set_key AS rep", "msg_seq")
            )
            keys = array_compact(
                array(key_of("id"), when(col("rep").isNotNull(), key_of("rep")))
            )
            keyed_df = latest_df.select(posexplode(keys).alias("at", "key"), "*")
            posts_df = keyed_df.selectExpr(
                "key",
                "id",
                "if(at = 0, rep, NULL) AS rep",
                "if(at = 0, msg_seq, NULL) AS msg_seq",
            )
            KeyedTable.write(target / "posts", posts_df, 2 * versions.count())

        sets_df = serialize_tokens(
            sketches.select(saved_key_of("set_key"), "tokens", "leaders")
        )
        run_concurrently(
            target.spark,
            write_bucket_tables,
            partial(KeyedTable.write, target / "sets", sets_df, num_sets),
            write_posts,
        )
        target.mark_complete()


class PostingsReader:
    """Key lookups over a sequence of index spans, numbered from 0. No lookup requires a full table scan."""

    def __init__(self, spans: Sequence[Folder], hasher: MinHasher) -> None:
        self.spans, self.hasher = spans, hasher
        self._tables: dict[str, dict[int, KeyedTable]] = {}

    def tables(self, name: str) -> dict[int, KeyedTable]:
        if name not in self._tables:
            opened_tables = (KeyedTable.open(span / name) for span in self.spans)
            tables = {
                span_id: table for span_id, table in enumerate(opened_tables) if table
            }
            if not self.spans[0].is_complete():
                raise FileNotFoundError(
                    f"{self.spans[0].path} has been replaced, or has yet to be built"
                )
            if any(
                {"buckets": "member", "sets": "rep"}.get(name) in table.schema.names
                for table in tables.values()
            ):
                raise ValueError(
                    f"{self.spans[0].path} has an earlier layout; compact the index to rewrite it"
                )
            self._tables[name] = tables
        return self._tables[name]

    def fetch(self, name: str, keys: DataFrame) -> DataFrame | None:
        matched_df = (
            lookup_keys(tables, keys) if (tables := self.tables(name)) else None
        )
        return (
            deserialize_tokens(matched_df).withColumn("rep", compute_set_key("tokens"))
            if name == "sets"
            else matched_df
        )

    def meet(self, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
        return meet(self.tables("buckets"), entries)

    def links(self, sketches: DataFrame) -> DataFrame:
        return find_all_links(sketches, self.fetch, self.meet, self.hasher)

    def offers(self, sketches: DataFrame) -> DataFrame:
        return find_match_candidates(sketches, self.fetch, self.meet, self.hasher)

    def sets_on_offer(self, candidates: DataFrame) -> DataFrame:
        """Return the token sets that stored match candidates reference, directly or through a pool."""
        referenced = candidates.selectExpr(
            "span", "rep_b AS pool", "rep_b = leader_sets[0] AS is_set"
        ).distinct()
        sets = referenced.where("is_set").select("pool")
        if self.tables("crowds"):
            sets = sets.union(
                expand_pool_members(referenced.where("NOT is_set"), self.fetch).select(
                    "rep"
                )
            )
        return materialize(sets.toDF("rep").distinct())

    def sets(self, reps: DataFrame) -> DataFrame:
        """Return ``(set_key, tokens, set_size)`` for the set keys in the single-column DataFrame ``reps``."""
        reps = reps.toDF("rep")
        matched_df = self.fetch("sets", reps.select(saved_key_of("rep"))).join(
            reps, "rep", "left_semi"
        )
        return matched_df.dropDuplicates(["rep"]).selectExpr(
            "rep AS set_key", "tokens", "size(tokens) AS set_size"
        )

    def current(self, posts: DataFrame) -> DataFrame:
        """Return ``(id, rep)`` with the current token set of each post, omitting posts that have none."""
        versions = self.fetch("posts", posts.select(key_of("id"))).where(
            col("key") == key_of("id")
        )
        return _get_latest_versions(versions).select("id", "rep").dropna()

    def holders(self, sets: DataFrame) -> DataFrame:
        """Return ``(id, rep)`` for posts whose current set is a ``rep`` in ``sets``, searching only its ``span`` if given."""
        keyed_sets = sets.select("*", key_of("rep"))
        member_posts = self.fetch("posts", keyed_sets).where(col("key") != key_of("id"))
        return self.current(member_posts).join(sets.select("rep"), "rep", "left_semi")

    def resolve(
        self, candidates: DataFrame, stored: PostingsReader, changing: DataFrame | None
    ) -> tuple[MatchCandidates, DataFrame]:
        """Return stored candidates with their pools' sets, and ``(id, rep)`` for the posts with those sets in ``stored``.

        If the ``changing`` posts are known, only the members with the lowest IDs matter. A set or pool is then read in
        full only if none of its leaders will remain, so a batch that matches a heavily duplicated post does not read
        every duplicate.
        """
        leaders = candidates.selectExpr(
            "span",
            "rep_b AS pool",
            "size(leaders_b) > 1 AS has_more",
            "inline(arrays_zip(leaders_b, leader_sets))",
        )
        leaders = leaders.toDF(*_POOL_KEY_COLUMNS, "has_more", "id", "rep").distinct()
        member_posts = materialize(leaders.join(stored.current(leaders), ["id", "rep"]))
        unresolved = leaders.where("has_more")
        if changing is not None:
            unresolved = unresolved.join(
                member_posts.join(changing.select("id"), "id", "left_anti"),
                _POOL_KEY_COLUMNS,
                "left_anti",
            )
        unresolved = materialize(
            unresolved.selectExpr(*_POOL_KEY_COLUMNS, "pool = rep AS is_set").distinct()
        )

        pools = leaders.where("pool != rep").select("rep", "pool")
        member_posts = member_posts.select("id", "rep")
        sets = unresolved.where("is_set").selectExpr("span", "pool AS rep")
        if self.tables("crowds"):
            pool_members = expand_pool_members(
                unresolved.where("NOT is_set"), self.fetch
            )
            pools = pools.union(pool_members.select("rep", "pool"))
            sets = sets.union(pool_members.select("span", "rep"))
        sets = sets.where(col("span") < len(stored.spans))
        if not sets.isEmpty():
            member_posts = member_posts.union(stored.holders(sets).select("id", "rep"))
        links = candidates.select("rep_a", "rep_b", "leaders_b", "sim")
        return (
            MatchCandidates(
                links, materialize(pools.distinct()) if self.tables("crowds") else None
            ),
            member_posts.distinct(),
        )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each post. A bulk-loaded version has a null ``msg_seq`` and ranks lowest."""
    latest_df = versions.groupBy("id").agg(
        F.max(struct("msg_seq", "rep")).alias("latest")
    )
    return latest_df.select("id", "latest.rep", "latest.msg_seq")
