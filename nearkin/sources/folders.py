"""Table folders on any Hadoop-compatible file system.

A folder is committed only once it contains Spark's ``_SUCCESS`` marker. Stored tables are never deleted;
they are replaced by writing a new version. Previous versions and partial output from interrupted writes
are moved to hidden paths that Spark's readers ignore.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SUCCESS_MARKER = "_SUCCESS"


class Folder:
    """A path bound to the SparkSession that reads and writes it. ``folder / name`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.path.rpartition("/")[0] or ".")

    @cached_property
    def _location(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> Any:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def move_to(self, target: Folder) -> None:
        if not self._files.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def require_absent(self) -> None:
        """Raise if the path already exists, so that a job fails fast instead of at write time."""
        if self.exists():
            raise FileExistsError(f"output {self.path} exists already")

    def is_complete(self) -> bool:
        return (self / _SUCCESS_MARKER).exists()

    def mark_complete(self) -> None:
        self._files.createNewFile((self / _SUCCESS_MARKER)._location)

    def subfolders(self) -> list[str]:
        statuses = self._files.listStatus(self._location) if self.exists() else []
        return [
            status.getPath().getName() for status in statuses if status.isDirectory()
        ]

    def numbers(self, name: str) -> list[int]:
        """Return the integer partition values of the ``name=n`` subfolders in ascending order."""
        partitions = (subfolder.partition("=") for subfolder in self.subfolders())
        return sorted(int(value) for key, _, value in partitions if key == name)

    def read(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path)

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back. Fails if the folder already exists."""
        df.write.parquet(self.path)
        self.mark_complete()
        return self.read(df.schema)

    def needs_writing(self) -> bool:
        """Return whether a restarted job must write this folder, moving any partial output away to free the path."""
        if self.is_complete():
            return False
        if self.exists():
            parent, _, name = self.path.rpartition("/")
            self.move_to(
                Folder(
                    self.spark, f"{parent or '.'}/.unfinished-{name}-{uuid.uuid4().hex}"
                )
            )
        return True

    def write_note(self, name: str, metadata: dict) -> None:
        """Write ``metadata`` to the JSON file ``name`` in this folder."""
        with closing(self._files.create((self / name)._location, False)) as stream:
            stream.write(json.dumps(metadata).encode())

    def read_note(self, name: str) -> dict:
        with closing(self._files.open((self / name)._location)) as stream:
            return json.loads(stream.readAllBytes())

    @contextmanager
    def next_version(self, keep_earlier: bool = False) -> Iterator[Folder]:
        """Yield a new ``version=n`` subfolder and commit it as the current version only if the block succeeds.

        Previous versions are then moved to ``_retired``, unless ``keep_earlier`` retains them for active readers.
        """
        previous_versions = self.numbers("version")
        new_version = self / f"version={max(previous_versions, default=0) + 1}"
        yield new_version
        new_version.mark_complete()
        for number in () if keep_earlier else previous_versions:
            (self / "_retired").create()
            (self / f"version={number}").move_to(
                self / f"_retired/{number}-{uuid.uuid4().hex}"
            )

    @property
    def version(self) -> int:
        """The version number parsed from a ``version=n`` path."""
        return int(self.path.rpartition("version=")[2])

    def latest_sibling(self) -> Folder:
        """Return the current version of this folder's table, even if this version has been retired."""
        return self.parent.current_version()

    def has_version(self) -> bool:
        return any(self._complete_versions())

    def current_version(self) -> Folder:
        for version in self._complete_versions():
            return version
        raise FileNotFoundError(f"nothing has been saved in {self.path}")

    def _complete_versions(self) -> Iterator[Folder]:
        versions_desc = (
            self / f"version={number}" for number in reversed(self.numbers("version"))
        )
        return (version for version in versions_desc if version.is_complete())


class TemporaryFolder(Folder):
    """A uniquely named folder created under ``parent`` and deleted on application exit or by :meth:`remove`."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/nearkin-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)
