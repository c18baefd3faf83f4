"""Stable assignment of rows to shards by jump consistent hashing, in column expressions alone.

A key walks upwards through shard numbers in pseudo-random jumps that depend on
the key only; its shard is the last stop below the shard count.  No ring table
is kept, and when a shard is appended a key either stays or moves to the new
one, which takes its fair fraction of every other shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.running import running_total

#: Jumps that are always tried; the chance that a key needs more is below 1e-30 for a million shards.
_USUAL_JUMPS = 96


def jump_stops(key: Column, shards: int) -> Column:
    """Struct of ``shard``, the key's last stop below ``shards``, and ``next``, its next stop."""

    def walk(state: Column, first: int, last: int) -> Column:
        def step(s: Column, i: Column) -> Column:
            chance = (F.shiftrightunsigned(F.xxhash64(key, i), 33) + F.lit(1)) / F.lit(float(1 << 31))
            jump = F.floor((s["next"] + F.lit(1)) / chance).cast("long")
            moved = F.struct(s["next"].alias("shard"), jump.alias("next"))
            return F.when(s["next"] < F.lit(shards), moved).otherwise(s)

        return F.aggregate(F.sequence(F.lit(first), F.lit(last)), state, step)

    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    state = walk(start, 1, min(shards, _USUAL_JUMPS))
    if shards > _USUAL_JUMPS:  # each jump rises, so no key makes more jumps than there are shards
        state = F.when(state["next"] < F.lit(shards), walk(state, _USUAL_JUMPS + 1, shards)).otherwise(state)
    return state


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``grown_shard``, the row's shard once one more is appended.

    Equal keys share a shard; a null key is a key like any other.  Existing columns of
    those names are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    stops = rows.withColumn("__stops", jump_stops(F.col(key), shards))
    shard = F.col("__stops.shard").cast("int")
    grown = F.when(F.col("__stops.next") == shards, F.lit(shards)).otherwise(shard).cast("int")
    return stops.withColumn("shard", shard).withColumn("grown_shard", grown).drop("__stops")


def shard_documents(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Place documents in shards by ``doc_id``: size, text checksum, shard, slot and next shard.

    ``size`` is the text's UTF-8 bytes plus 8 for the id; a null text has no bytes.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = documents.select("doc_id", (F.octet_length(data).cast("long") + 8).alias("size"), F.crc32(data).alias("text_crc32"))
    placed = running_total(assign_shards(rows, "doc_id", shards), "shard", ["doc_id"], F.lit(1), "slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards."""
    return shard_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
