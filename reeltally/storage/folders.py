"""Tables stored as plain Parquet folders under one root, readable by any Parquet reader."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reeltally.model import Table
from reeltally.storage.scratch import scratch_folder


@dataclass(frozen=True)
class ParquetFolders:
    """Storage for full-refresh tables. Use a `Warehouse` for incrementally updated tables."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> ParquetFolders:
        return cls(spark, scratch_folder(spark, "layers"))

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.folder}"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def overwrite(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the written rows."""
        table.conform(df).write.mode("overwrite").parquet(self.path(table))
        return self.read(table)
