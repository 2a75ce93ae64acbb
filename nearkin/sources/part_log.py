"""Append-only tables stored as sequentially numbered parts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from nearkin.sources.folders import Folder


class PartDirectory(ABC):
    """Directories for parts 0, 1, 2, ..., each written at most once so that replaying a batch is idempotent.

    A stream appends thousands of parts a day, so every ``fan_in`` parts are merged into one directory as
    they are written. :meth:`merge` repeats this at each higher level, after which a read opens a
    logarithmic number of directories. Part 0 is never merged because it may be a bulk load.
    """

    def __init__(self, folder: Folder, fan_in: int) -> None:
        self.folder = folder
        self.fan_in = fan_in

    def has(self, part: int) -> bool:
        return self._span(part, 1).is_complete()

    def count(self) -> int:
        """Return the number of complete parts, using exponential search to avoid listing them all."""
        bound = 1
        while self.has(bound - 1):
            bound *= 2
        return bisect_left(
            range(bound - 1), True, lo=bound // 2, key=lambda part: not self.has(part)
        )

    def merge_latest(self, part: int) -> None:
        """Run the first-level merge that ends at ``part``, if there is one."""
        if part and part % self.fan_in == 0:
            self._merge_span(part - self.fan_in + 1, self.fan_in)

    def merge(self, before: int | None = None) -> None:
        """Run the higher-level merges, which are too slow for a micro-batch. Safe while the table's stream is running."""
        num_parts = self.count() if before is None else before
        width = self.fan_in**2
        while width < num_parts:
            for first in range(1, num_parts - width + 1, width):
                self._merge_span(first, width)
            width *= self.fan_in

    @abstractmethod
    def _write_merged(self, target: Folder, first: int, end: int) -> None:
        """Write the contents of parts ``[first, end)`` to ``target`` and mark it complete."""

    def _span(self, first: int, width: int) -> Folder:
        return self.folder / (
            f"part={first}" if width == 1 else f"_merged/{first}-{first + width - 1}"
        )

    def _merge_span(self, first: int, width: int) -> None:
        target = self._span(first, width)
        if target.needs_writing():
            self._write_merged(target, first, first + width)

    def _spans(self, first: int, end: int) -> Iterator[Folder]:
        """Yield the fewest directories that cover parts ``[first, end)``."""
        while first < end:
            width = 1
            while (
                first
                and first + width * self.fan_in <= end
                and (first - 1) % (width * self.fan_in) == 0
            ):
                width *= self.fan_in
            while width > 1 and not self._span(first, width).is_complete():
                width //= self.fan_in
            yield self._span(first, width)
            first += width


class PartLog(PartDirectory):
    """An append-only Parquet table stored in numbered parts."""

    def __init__(
        self, folder: Folder, schema: StructType | str, fan_in: int = 16
    ) -> None:
        super().__init__(folder, fan_in)
        self.schema = schema

    def write(self, part: int, df: DataFrame) -> DataFrame:
        """Write a part unless it is already complete, and return its stored rows."""
        target = self._span(part, 1)
        if target.needs_writing():
            target.write(df)
        self.merge_latest(part)
        return self.part(part)

    def part(self, part: int) -> DataFrame:
        return self._span(part, 1).read(self.schema)

    def read(self, before: int | None = None, first: int = 0) -> DataFrame:
        """Read parts ``[first, before)``, or all parts from ``first`` onward if ``before`` is None."""
        paths = [
            span.path
            for span in self._spans(first, self.count() if before is None else before)
        ]
        spark = self.folder.spark
        if not paths:
            return spark.createDataFrame([], self.schema).limit(0)
        return spark.read.schema(self.schema).parquet(*paths)

    def _write_merged(self, target: Folder, first: int, end: int) -> None:
        target.write(self.read(end, first))
