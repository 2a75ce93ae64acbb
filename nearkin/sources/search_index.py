"""A versioned index that stores everything needed for online search in one directory.

::

    <index>/version=N/_settings.json  LSH setting, hash functions and hashing scheme
                      bands/          one sketch per distinct token set, with its band hashes
                      postings/       the same data keyed by bucket, set and post; searches read only this
                      tokens/         the token store

A build or compaction writes a new version, which becomes visible only once complete and retires the
earlier versions. An index supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    get,
    posexplode,
    struct,
)

from nearkin.functions.hashing import (
    SET_KEY_ALGORITHM,
    TOKEN_HASH_ALGORITHM,
    compute_set_key,
)
from nearkin.functions.minhash import compute_band_hash_checksum
from nearkin.operators.graph import expand_links_to_posts
from nearkin.operators.groups import with_token_sets
from nearkin.operators.lsh import MinHasher
from nearkin.operators.matching import select_best_match
from nearkin.operators.probe import (
    MatchCandidates,
    distinct_sets,
    sketch_members,
    sketch_sets,
    with_band_hashes,
)
from nearkin.operators.skew import repartition_across_cores
from nearkin.scratch import run_concurrently, materialize
from nearkin.settings import PRIME, HashFamily, LshSetting
from nearkin.sources.folders import Folder
from nearkin.sources.part_log import PartLog
from nearkin.sources.posting_log import PostingLog, PostingsReader
from nearkin.sources.token_store import TokenStore, to_store_rows

_NOTE = "_settings.json"


def _get_hashing_scheme() -> dict:
    """Return everything that stored hashes depend on, other than the LSH setting and the hash functions."""
    return {
        "modulus": PRIME,
        "token_hash": TOKEN_HASH_ALGORITHM,
        "set_key": SET_KEY_ALGORITHM,
        "band_mixer": compute_band_hash_checksum(),
    }


def save_hasher(folder: Folder, hasher: MinHasher) -> None:
    metadata = {
        "k": hasher.setting.k,
        "r": hasher.setting.r,
        "hash_functions": hasher.family.coefficients,
    }
    folder.write_note(_NOTE, metadata | _get_hashing_scheme())


def has_hasher(folder: Folder) -> bool:
    return (folder / _NOTE).exists()


def load_hasher(
    folder: Folder, setting: LshSetting | None = None, family: HashFamily | None = None
) -> MinHasher:
    """Load the saved hasher. Raises if a given ``setting`` or ``family`` does not match the saved one."""
    metadata = folder.read_note(_NOTE)
    saved_hasher = MinHasher(
        LshSetting(metadata["k"], metadata["r"]),
        HashFamily.of(metadata["hash_functions"]),
    )
    for name, value in _get_hashing_scheme().items():
        if metadata.get(name) != value:
            raise ValueError(
                f"{folder.path} was built with another {name.replace('_', ' ')}"
            )
    if setting not in (None, saved_hasher.setting):
        raise ValueError(
            f"{folder.path} was built with {saved_hasher.setting}, not {setting}"
        )
    if family and family.first(saved_hasher.setting.k) != saved_hasher.family:
        raise ValueError(f"{folder.path} was built with other hash functions")
    return saved_hasher


def _build_sketches(posts: DataFrame, hasher: MinHasher) -> DataFrame:
    """Build sketches with an extra ``leader_seqs`` column that contains the ``msg_seq`` of each leader."""
    sketches = sketch_sets(
        to_store_rows(posts).select(struct("id", "msg_seq").alias("id"), "tokens"),
        hasher,
    )
    return sketches.withColumns(
        {"leaders": array_compact("leaders.id"), "leader_seqs": col("leaders.msg_seq")}
    )


class SearchIndex:
    """One version of a saved index. Part 0 of each table is the initial build; later parts are increments."""

    def __init__(self, path: str, version: Folder, hasher: MinHasher) -> None:
        self.path = path
        self.version = version.version
        self.hasher = hasher
        self.store = TokenStore(version)
        self.bands = PartLog(
            version / "bands",
            "set_key binary, tokens array<string>, set_size int, "
            f"leaders array<{self.store.id_type}>, band_hashes array<bigint>",
        )
        self.postings = PostingLog(
            version / "postings", self.bands, self.store.log, hasher
        )

    @classmethod
    def build(
        cls,
        posts: DataFrame,
        path: str,
        hasher: MinHasher,
        keep_earlier: bool = False,
        label: str | None = None,
    ) -> SearchIndex:
        """Build an index of ``posts``, which may be empty, replacing any existing index at ``path``."""
        with Folder(posts.sparkSession, path).next_version(keep_earlier) as version:
            save_hasher(version, hasher)
            store = TokenStore.create(version, posts, label)
            index = cls(path, version, hasher)
            sketches = _build_sketches(posts, hasher)
            run_concurrently(
                version.spark,
                lambda: store.fill(posts),
                lambda: index.bands.write(0, sketches),
            )
            index.postings.write(0, index.bands.part(0), store.log.part(0))
        return index

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        setting: LshSetting | None = None,
        family: HashFamily | None = None,
    ) -> SearchIndex:
        """Load the current version. Raises if a given ``setting`` or ``family`` does not match the saved one."""
        version = Folder(spark, path).current_version()
        return cls(path, version, load_hasher(version, setting, family))

    @classmethod
    def open_or_build(
        cls, posts: DataFrame, path: str, hasher: MinHasher
    ) -> SearchIndex:
        """Open the index at ``path`` if it exists; otherwise build one from ``posts``."""
        if Folder(posts.sparkSession, path).has_version():
            return cls.open(posts.sparkSession, path, hasher.setting, hasher.family)
        return cls.build(posts, path, hasher)

    def latest(self) -> SearchIndex:
        """Return the latest published version, or ``self`` if it is still current."""
        folder = self.store.folder.latest_sibling()
        return (
            self
            if folder.version == self.version
            else SearchIndex(self.path, folder, load_hasher(folder))
        )

    def compact(self, keep_earlier: bool = False) -> SearchIndex:
        """Write a new version with only the current bands and tokens of each post. Stop the index's stream first."""
        current_posts = materialize(self.store.current())
        return self.build(
            current_posts, self.path, self.hasher, keep_earlier, self.store.last_label()
        )

    def indexed_posts(self) -> DataFrame:
        """Return the posts as last indexed in ``bands``, ignoring later upserts made only to the token store."""
        return self.store.current(min(self.bands.count(), self.store.log.count()))

    def sketches(self) -> DataFrame:
        """Return one sketch for each token set that was ever indexed."""
        return (
            self.bands.part(0)
            if self.bands.count() == 1
            else self.bands.read().dropDuplicates(["set_key"])
        )

    def post_bands(self) -> DataFrame:
        """Return ``(id, band, band_hash, msg_seq, set_size)`` for the current version of every indexed post.

        Until the first increment, a single-post sketch has all the required fields, so only duplicates need a join.
        """
        posts = with_token_sets(self.indexed_posts()).select(
            "id", "msg_seq", compute_set_key("tokens").alias("set_key")
        )
        if self.bands.count() > 1:
            banded_df = posts.join(repartition_across_cores(self.sketches()), "set_key")
        else:
            base_sketches = PartLog(
                self.bands.folder, f"{self.bands.schema}, leader_seqs array<bigint>"
            ).part(0)
            is_singleton = array_size("leader_seqs").eqNullSafe(1)
            post_columns = {"id": get("leaders", 0), "msg_seq": get("leader_seqs", 0)}
            duplicates_df = posts.join(
                base_sketches.where(~is_singleton).hint("merge"), "set_key"
            )
            banded_df = (
                base_sketches.where(is_singleton)
                .withColumns(post_columns)
                .unionByName(duplicates_df)
            )
        return banded_df.select(
            "id",
            posexplode("band_hashes").alias("band", "band_hash"),
            "msg_seq",
            "set_size",
        )

    @cached_property
    def built(self) -> PostingsReader:
        """A reader over the initial build, excluding later increments."""
        return self.postings.open(before=1)

    def require_frozen(self) -> None:
        if self.bands.count() > 1:
            raise ValueError(
                f"{self.path} has grown since it was built; compact it first"
            )

    def best_matches(self, posts: DataFrame, own: str | None = None) -> DataFrame:
        """Add ``match_id`` and ``sim`` for each post's best candidate in the initial build, breaking ties by lowest ID.

        No threshold is applied. The indexed post whose ID is in the column named by ``own`` is excluded as a match.
        """
        candidates = self.built.offers(
            with_band_hashes(materialize(distinct_sets(posts)), self.hasher)
        )
        return select_best_match(sketch_members(posts), candidates, own).drop("rep")

    def candidates(self, posts: DataFrame) -> DataFrame:
        """Return ``(id_a, id_b, shared_bands, sim)`` for each input post and each indexed post that shares a bucket."""
        postings = self.postings.open(
            min(self.postings.count(), self.store.log.count())
        )
        links = materialize(
            postings.links(materialize(sketch_sets(posts, self.hasher)))
        )
        member_posts = materialize(postings.holders(links.selectExpr("rep_b AS rep")))
        return expand_links_to_posts(
            links, sketch_members(posts), member_posts, "shared_bands", "sim"
        )

    def add(self, label: str, posts: DataFrame) -> None:
        """Add posts, or upsert new versions if they have a ``msg_seq``. Retrying the last label is idempotent."""
        with self.adding(label, posts):
            pass

    @contextmanager
    def adding(self, label: str, posts: DataFrame) -> Iterator[IndexIncrement]:
        """Like :meth:`add`, but commit the posts only after the ``with`` block has written its results."""
        if self.store.log.count() > self.postings.count():
            raise ValueError(
                f"the tokens of {self.path} were upserted without their bands; compact it first"
            )
        part = self.store.reserve(label)
        posts = posts.withColumn("id", col("id").cast(self.store.id_type))
        # An increment that was already compacted maps to part 0, whose stored sketches cover the whole build.
        sketches = sketch_sets(posts, self.hasher)
        sketches = self.bands.write(part, sketches) if part else materialize(sketches)
        before = self.postings.open(max(1, part))
        new_span = self.postings.write(part, sketches, to_store_rows(posts))
        yield IndexIncrement(
            posts,
            sketches,
            before,
            PostingsReader([*before.spans, new_span], self.hasher),
        )
        self.store.write(part, posts)
        self.postings.merge_latest(part)

    def merge(self) -> None:
        """Merge the small increments written by a stream. Safe while the stream is running."""
        num_committed = min(self.postings.count(), self.store.log.count())
        self.store.log.merge()
        self.bands.merge()
        self.postings.merge(num_committed)


@dataclass(frozen=True)
class IndexIncrement:
    """A batch of new posts and their sketches, with index readers for ``before`` and ``after`` they are added."""

    posts: DataFrame
    sketches: DataFrame
    before: PostingsReader
    after: PostingsReader

    def links(self) -> DataFrame:
        """Return all links from the new token sets to existing sets and to each other."""
        return self.after.links(self.sketches)

    def offers(self) -> DataFrame:
        """Return only the links needed to select best matches, assuming that posts are never replaced."""
        return self.after.offers(self.sketches)

    def offers_with_holders(self) -> tuple[MatchCandidates, DataFrame]:
        """Return the candidates, and ``(id, rep)`` for existing posts that may be their lowest-ID member during this batch."""
        return self.after.resolve(
            materialize(self.offers()), self.before, changing=self.posts
        )
