"""Versioned table for looking up a post's tokens by id."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from nearkin.functions.hashing import compute_set_key
from nearkin.functions.text import has_tokens, to_token_list, to_token_set
from nearkin.operators import skew
from nearkin.operators.groups import serialize_tokens, deserialize_tokens
from nearkin.operators.postings import key_of
from nearkin.scratch import run_concurrently
from nearkin.sources.folders import Folder
from nearkin.sources.keyed_table import KeyedTable, lookup_keys
from nearkin.sources.part_log import PartLog

_METADATA_FILE = "store.json"
_KEYED_TABLE_DIR = "_by_id"
_CURRENT_COLUMNS = ["id", "tokens", "msg_seq", "updates"]


def to_store_rows(posts: DataFrame) -> DataFrame:
    """Convert posts to the store schema. The ``msg_seq`` and ``updates`` input columns are optional."""
    set_key = when(has_tokens("tokens"), compute_set_key(to_token_set("tokens"))).alias(
        "set_key"
    )
    msg_seq = col("msg_seq") if "msg_seq" in posts.columns else lit(None)
    updates = col("updates") if "updates" in posts.columns else msg_seq.isNotNull()
    version_cols = msg_seq.cast("bigint").alias("msg_seq"), updates.cast(
        "bigint"
    ).alias("updates")
    return posts.select(
        "id", to_token_list("tokens").alias("tokens"), set_key, *version_cols
    )


class TokenStore:
    """Stores post versions as ``(id, tokens, set_key, msg_seq)``; the highest ``msg_seq`` per id is current.

    Each row also records how many streamed versions it represents, so that the count survives compaction.
    Part 0 is the bulk load, in which ``msg_seq`` may be null. An upsert appends a part, so its cost does
    not grow with the store, and a read merges only the upserted posts. Rows are sorted by id, which lets Parquet
    skip most files in a range scan. For point lookups, the bulk load is also stored as a keyed table.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self.id_type = folder.read_note(_METADATA_FILE)["id_type"]
        schema = f"id {self.id_type}, tokens array<string>, set_key binary, msg_seq bigint, updates bigint"
        self.log = PartLog(folder / "tokens", schema)

    @classmethod
    def load(
        cls,
        posts: DataFrame,
        path: str,
        keep_earlier: bool = False,
        label: str | None = None,
    ) -> TokenStore:
        """Bulk load ``posts`` into the store at ``path``, replacing its contents."""
        with Folder(posts.sparkSession, path).next_version(keep_earlier) as version:
            store = cls.create(version, posts, label)
            keyed_df = serialize_tokens(to_store_rows(posts).drop("set_key")).select(
                key_of("id"), "*"
            )
            write_keyed = partial(
                KeyedTable.write, version / _KEYED_TABLE_DIR, keyed_df
            )
            run_concurrently(
                version.spark,
                lambda: store.fill(posts),
                lambda: write_keyed(posts.count()),
            )
        return store

    @classmethod
    def create(
        cls, folder: Folder, template_df: DataFrame, label: str | None = None
    ) -> TokenStore:
        """Create an empty store with the id type of ``template_df``. Call :meth:`fill` to load it.

        ``label`` identifies the last upsert included in the bulk load, so that retrying that upsert is a no-op.
        """
        folder.write_note(
            _METADATA_FILE,
            {
                "id_type": template_df.schema["id"].dataType.simpleString(),
                "label": label,
            },
        )
        return cls(folder)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenStore:
        return cls(Folder(spark, path).current_version())

    def latest(self) -> TokenStore:
        """Return the latest version of the store, which may be this instance."""
        folder = self.folder.latest_sibling()
        return self if folder.path == self.folder.path else TokenStore(folder)

    def fill(self, posts: DataFrame) -> None:
        serialized_df = serialize_tokens(
            posts.select(*(name for name in _CURRENT_COLUMNS if name in posts.columns))
        )
        self.write(0, deserialize_tokens(serialized_df.repartitionByRange("id")))

    def reserve(self, label: str) -> int:
        """Reserve a part number for the upsert ``label``. Retrying the last upsert returns the same number."""
        part = self.log.count()
        if self._label(part - 1) == label:
            return part - 1
        reservation = self._claim(part)
        if reservation.needs_writing():
            reservation.write_note("addition.json", {"label": label})
            reservation.mark_complete()
        elif self._label(part) != label:
            raise RuntimeError(
                f"finish adding {self._label(part)} to {self.folder.path} before adding {label}"
            )
        return part

    def last_label(self) -> str | None:
        return self._label(self.log.count() - 1)

    def write(self, part: int, posts: DataFrame) -> None:
        """Write posts to the given part, unless it already exists."""
        self.log.write(part, to_store_rows(posts).sortWithinPartitions("id"))

    def upsert(self, label: str, posts: DataFrame) -> None:
        """Append new versions ``(id, tokens, msg_seq)``. Retrying with the same label is a no-op."""
        self.write(self.reserve(label), posts)

    def current(self, end_part: int | None = None) -> DataFrame:
        """Return the latest ``(id, tokens, msg_seq, updates)`` per post from the parts before ``end_part``.

        ``updates`` counts streamed versions. The bulk load is only filtered by the upserted ids, which are
        broadcast unless the store is due for compaction.
        """
        num_parts = self.log.count() if end_part is None else end_part
        base_df = self.log.part(0).select(*_CURRENT_COLUMNS)
        delta_df = self.log.read(num_parts, first=1).select(*_CURRENT_COLUMNS)
        if num_parts == 1:
            return base_df
        upserted_ids = delta_df.select("id").hint(
            "broadcast" if delta_df.count() <= skew.BROADCAST_ROWS else "merge"
        )
        unchanged_df, replaced_df = (
            base_df.join(upserted_ids, "id", how) for how in ("left_anti", "left_semi")
        )
        return unchanged_df.union(_merge_versions(replaced_df.union(delta_df)))

    def fetch(self, ids: DataFrame) -> DataFrame:
        """Return the current version of each post in ``ids``, a materialized DataFrame with an ``id`` column.

        Uses key lookups for the bulk load and scans the upserts.
        """
        if (keyed_table := KeyedTable.open(self.folder / _KEYED_TABLE_DIR)) is None:
            return _merge_versions(skew.semi_join(self.log.read(), ids))
        base_df = deserialize_tokens(
            lookup_keys(
                {0: keyed_table}, ids.select(key_of(col("id").cast(self.id_type)))
            )
        ).select(*_CURRENT_COLUMNS)
        return _merge_versions(
            skew.semi_join(
                base_df.union(self.log.read(first=1).select(*_CURRENT_COLUMNS)), ids
            )
        )

    def fetch_range(self, first_id: int, count: int) -> DataFrame:
        """Return the current version of each post with an id in ``[first_id, first_id + count)``."""
        return self.current().where(
            (col("id") >= first_id) & (col("id") < first_id + count)
        )

    def _claim(self, part: int) -> Folder:
        return self.folder / f"additions/part={part}"

    def _label(self, part: int) -> str | None:
        return (
            self._claim(part).read_note("addition.json")
            if part
            else self.folder.read_note(_METADATA_FILE)
        )["label"]


def _merge_versions(versions: DataFrame) -> DataFrame:
    latest = F.max(struct("msg_seq", "tokens")).alias("latest")
    updates = F.sum("updates").alias("updates")
    return (
        versions.groupBy("id")
        .agg(latest, updates)
        .select("id", "latest.tokens", "latest.msg_seq", "updates")
    )
