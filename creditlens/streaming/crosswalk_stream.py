"""The people and title crosswalks kept current while link rows keep arriving.

Link rows land as Parquet files in a folder.  A Structured Streaming query
keeps, per ``(imdb, QID)`` pair, the least ``ord`` seen so far, in Spark's
checkpointed state store.  There is no watermark on purpose: a late row of any
delay still updates its pair, and a row delivered twice cannot lower a minimum
it already set.  Each micro-batch appends the pairs it changed to a changelog
(one folder per batch id, rewritten whole if Spark retries that batch, so a
retry never doubles rows).  The current crosswalk is the usual collapse over
the changelog.  Stopping and restarting the query resumes from its checkpoint.

At scale, set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB
provider before the first start, so the state (one entry per distinct pair)
lives off-heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditlens import schemas
from creditlens.plans.catalog import people_crosswalk, title_crosswalk


def pair_first_seen(links: DataFrame) -> DataFrame:
    """``(imdb, QID, ord)``: the least ``ord`` of each link pair (batch or streaming)."""
    return links.groupBy("imdb", "QID").agg(F.min("ord").alias("ord"))


def start_crosswalk_stream(
    spark: SparkSession,
    landing_dir: str,
    changelog_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume from ``checkpoint_dir``) the maintenance stream of one link table.

    People and title link rows have the same shape, so one stream serves
    either side; give each side its own folders.  With ``available_now`` the
    query processes every file present and stops; otherwise it keeps running
    until stopped.
    """
    # Files much older than the newest one would be skipped by default, and late rows lost.
    reader = spark.readStream.schema(schemas.LINKS).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pairs = pair_first_seen(reader.parquet(landing_dir))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changelog_dir.rstrip('/')}/batch={batch_id}")

    writer = (
        pairs.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_changes)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _changes(spark: SparkSession, changelog_dir: str) -> DataFrame:
    return spark.read.schema("imdb string, QID string, ord long, batch long").parquet(changelog_dir)


def current_people_crosswalk(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """The people crosswalk as of the last completed micro-batch: ``(nconst, QID)``."""
    return people_crosswalk(_changes(spark, changelog_dir))


def current_title_crosswalk(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """The title crosswalk as of the last completed micro-batch: ``(tconst, QID)``."""
    return title_crosswalk(_changes(spark, changelog_dir))
