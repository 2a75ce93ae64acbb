"""Tables partitioned by year and month."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from nearkin.sources import schemas
from nearkin.sources.folders import Folder

log = logging.getLogger(__name__)

Month = tuple[int, int]


class MonthlyTable:
    """A Parquet table partitioned as ``<prefix>_year=Y/<prefix>_month=M``. ``schema`` includes both partition columns."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, prefix: str = "post"
    ) -> None:
        self.root = Folder(spark, path)
        self.schema = schema
        self.year_column = f"{prefix}_year"
        self.month_column = f"{prefix}_month"

    def folder(self, month: Month) -> Folder:
        return (
            self.root / f"{self.year_column}={month[0]}/{self.month_column}={month[1]}"
        )

    def months(self) -> list[Month]:
        """Return the months that have a partition directory, oldest first."""
        return [
            (year, month)
            for year in self.root.numbers(self.year_column)
            for month in (self.root / f"{self.year_column}={year}").numbers(
                self.month_column
            )
        ]

    def finished_months(self) -> list[Month]:
        """Return the months whose write completed. Only applies to tables written one month at a time."""
        return [month for month in self.months() if self.folder(month).is_complete()]

    def require_in_order(self, month: Month) -> None:
        """Raise if a later month is already complete. For tables where each month depends on the earlier ones."""
        if (latest_month := max(self.finished_months(), default=month)) > month:
            raise ValueError(
                f"{self.root.path} has reached {latest_month}, so {month} can only go into a new table"
            )

    def read(self, *months: Month) -> DataFrame:
        """Read the given months without listing other partitions. A missing partition is treated as empty."""
        if months and not self.root.exists():
            raise FileNotFoundError(f"there is no table at {self.root.path}")
        paths = [
            self.folder(month).path for month in months if self.folder(month).exists()
        ]
        if len(paths) < len(months):
            log.warning(
                "%s lacks a folder for some of the months %s", self.root.path, months
            )
        spark = self.root.spark
        if not paths:
            return spark.createDataFrame([], self.schema).limit(0)
        return (
            spark.read.schema(self.schema)
            .option("basePath", self.root.path)
            .parquet(*paths)
        )

    def write(self, df: DataFrame) -> None:
        """Write ``df`` partitioned by year and month. Each task writes its own files, so large months are not shuffled."""
        df.write.partitionBy(self.year_column, self.month_column).parquet(
            self.root.path
        )


def raw_posts_table(spark: SparkSession, path: str) -> MonthlyTable:
    return MonthlyTable(spark, path, schemas.SUBMISSIONS)


def prepared_posts_table(spark: SparkSession, path: str) -> MonthlyTable:
    return MonthlyTable(
        spark, path, f"{schemas.POST_TOKENS}, post_year int, post_month int"
    )
