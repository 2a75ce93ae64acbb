"""Versioned table of the best match for each post in an index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearkin.sources.folders import Folder

_METADATA_FILE = "_settings.json"


class MatchTable:
    """One version of the ``(id, match_id, sim)`` table. ``match_id`` and ``sim`` are null if no match meets ``threshold``."""

    def __init__(self, version: Folder) -> None:
        metadata = version.read_note(_METADATA_FILE)
        self.folder = version
        self.threshold = metadata["threshold"]
        self.id_type = metadata["id_type"]

    @classmethod
    def publish(cls, matches: DataFrame, path: str, threshold: float) -> MatchTable:
        """Publish ``matches`` as the next version at ``path``. They may be derived from the version being replaced."""
        with Folder(matches.sparkSession, path).next_version() as version:
            (version / "rows").write(matches.select("id", "match_id", "sim"))
            version.write_note(
                _METADATA_FILE,
                {
                    "threshold": threshold,
                    "id_type": matches.schema["id"].dataType.simpleString(),
                },
            )
        return cls(version)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> MatchTable:
        return cls(Folder(spark, path).current_version())

    def read(self) -> DataFrame:
        return (self.folder / "rows").read(
            f"id {self.id_type}, match_id {self.id_type}, sim double"
        )
