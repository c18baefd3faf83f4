"""Sinks: Parquet tables, segment-partitioned datasets, single ordered CSV reports,
and a staged publisher that replaces datasets without exposing partial output.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens import schemas
from creditlens.sources import storage


def sink_parquet(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet at ``path``, replacing whatever was there."""
    df.write.mode("overwrite").parquet(path)
    return path


def segment_rules(segments=schemas.SEGMENTS) -> list[tuple[str, Column]]:
    """``(segment, predicate)`` pairs: exact, case-sensitive, NULL never qualifies."""
    return [(name, F.col(col).isin(list(values))) for name, _flag, col, values in segments]


def label_segments(df: DataFrame, segments=schemas.SEGMENTS, column: str = "segment") -> DataFrame:
    """One row per input row and segment whose rule it meets; rows meeting none drop.

    A single pass replaces one filter pass per segment; overlapping rules (an
    adult movie) give a row under each segment.
    """
    labels = F.array(*[F.when(p, F.lit(n)) for n, p in segment_rules(segments)])
    return df.select(F.explode(labels).alias(column), *df.columns).where(F.col(column).isNotNull())


def balanced(df: DataFrame, *together: str) -> DataFrame:
    """The same rows in partitions of at most about ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.

    A task that writes a partitioned dataset first sorts its rows by part.  What it
    holds then depends neither on the size of the stored files nor on a hot join key.
    Rows alike in ``together`` stay together as far as that size allows, so that they compress well.
    """
    return df.hint("rebalance", *(together or df.columns))


def sink_segments(
    df: DataFrame,
    path: str,
    segments=schemas.SEGMENTS,
    column: str = "segment",
    together: Sequence[str] = (),
) -> str:
    """Write ``df`` split into (overlapping) segments, one stored part per segment.

    The dataset is partitioned by ``column``, so a reader filtering on one
    segment lists and reads only that part.  A segment without rows still gets
    a part holding an empty, typed file, so it reads back empty with every
    column.  Earlier data at ``path`` is replaced.  ``together``: see ``balanced``.
    """
    label_segments(balanced(df, *together), segments, column).write.mode("overwrite").partitionBy(column).parquet(path)
    spark = df.sparkSession
    present = set(storage.list_dirs(spark, path))
    empty = df.limit(0)
    for name, *_ in segments:
        if f"{column}={name}" not in present:
            empty.write.mode("overwrite").parquet(f"{path}/{column}={name}")
    return path


def sink_csv(df: DataFrame, path: str) -> str:
    """Write an ordered report as exactly one CSV file with a header; return the file.

    NULL is written ``NA``; a field holding a comma, double quote or line break
    is quoted with inner quotes doubled; other fields, empty text included, are
    written as they are.  ``df`` must already carry its row order (``orderBy``):
    a single partition keeps it.  Meant for reports, whose size is bounded by
    the number of groups, not by the input.
    """
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "NA")
        .option("emptyValue", "")
        .option("quote", '"')
        .option("escape", '"')
        .option("comment", "\u0001")  # else a first field that starts with # is quoted
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    files = storage.list_files(df.sparkSession, path, "*.csv", recursive=False)
    if len(files) != 1:
        raise RuntimeError(f"expected one CSV file in {path}, found {len(files)}")
    return files[0]


class StagedPublisher:
    """Writes datasets under ``root`` so that readers never see a partial one.

    Each dataset is first written in full to a staging folder of this run
    (``root/_staging/<run>/``, hidden from readers by its leading underscore).
    Publishing then renames the previous copy, if any, into the same staging
    folder and renames the new copy into place: two metadata operations that
    are atomic for directories on HDFS and local disks.  A stopped run never
    leaves a partial dataset.  One stopped exactly between the two renames
    leaves that dataset absent, its previous copy in the staging folder, until
    the rerun, which writes and publishes everything again.  After a
    successful run the staging folder of that run, holding only the replaced
    copies, is removed.  Staging folders of stopped runs are left in place.
    """

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or uuid.uuid4().hex[:12]
        self.staging = f"{self.root}/_staging/{self.run_id}"

    def path(self, name: str) -> str:
        """The published location of dataset ``name``."""
        return f"{self.root}/{name}"

    def staged(self, name: str) -> str:
        return f"{self.staging}/new/{name}"

    def publish(self, name: str) -> str:
        """Swap the staged copy of ``name`` into place."""
        final = self.path(name)
        old = f"{self.staging}/old/{name}"
        replaces = storage.exists(self.spark, final)
        if replaces and not storage.rename(self.spark, final, old):
            raise RuntimeError(f"could not set the previous {name} aside")
        if not storage.rename(self.spark, self.staged(name), final):
            if replaces:
                storage.rename(self.spark, old, final)
            raise RuntimeError(f"could not publish {name} to {final}")
        return final

    def write_parquet(self, name: str, df: DataFrame, *partition_by: str) -> str:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(self.staged(name))
        return self.publish(name)

    def write_csv(self, name: str, df: DataFrame) -> str:
        """Publish an ordered report as a folder holding exactly one CSV file."""
        sink_csv(df, self.staged(name))
        folder = self.publish(name)
        return storage.list_files(self.spark, folder, "*.csv", recursive=False)[0]

    def finish(self) -> None:
        """Remove this run's staging folder once everything is published."""
        storage.delete_own(self.spark, self.staging)
