"""Intermediate tables in the shared work folder, which cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.sources import storage


class Work:
    """Tables of one run, each written once as Parquet under the session's shared folder."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark, self.folder, self.made = spark, storage.new_work_dir(spark, purpose), 0

    def table(self, df: DataFrame) -> DataFrame:
        """Write the rows and return the stored table."""
        self.made += 1
        path = f"{self.folder}/{self.made}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        table.work_path = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables of this run that nothing reads any more."""
        for t in tables:
            storage.delete_own(self.spark, t.work_path)
