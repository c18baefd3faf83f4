"""Packing of documents into token sequences that keep the sources in target proportions.

Each source is a queue, served by deficit round-robin: in every round a source
earns its share of a window's tokens and sends the segments that it can pay for;
what it can't spend yet is carried on.  A segment that ends after ``e`` tokens of
its queue is therefore sent in round ``ceil(e / quantum)``, whatever came before,
so running totals give the same schedule as serving the queues one window after
another, and deficits carry across windows and partitions alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.encoding import vocabulary_path, word_encoder
from creditlens.llm.running import running_total
from creditlens.llm.work import Work

#: Rounds whose segments one task lays out.
_ROUNDS_IN_BLOCK = 512


def encode_documents(documents: DataFrame, specification: str, end_id: int) -> DataFrame:
    """Columns ``doc_id, source, tokens, ids``: each text's ids and ``end_id``; a null text is empty."""
    shared = documents.sparkSession.sparkContext.broadcast(specification)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        end = np.array([end_id], encoder.kind).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [x + end for x in encoder.encode([t or "" for t in part.column("text").to_pylist()])]
                sizes = pa.array([len(x) // encoder.kind.itemsize for x in ids], pa.int64())
                columns = [part.column("doc_id"), part.column("source"), sizes, pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source", "tokens", "ids"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))
    return rows.mapInArrow(encoded, "doc_id long, source string, tokens long, ids binary")


def lay_out(sizes: DataFrame, window: int, segment: int, proportions: dict[str, float] | None) -> DataFrame:
    """Place queued rows (``row, source, tokens``) in sequences: pieces with ``row, start, length, sequence_id, offset``."""
    queued = running_total(sizes, "source", ["row"], F.col("tokens"), "before", total="queue")
    if proportions is None:
        share = F.col("queue") / F.lit(max(1, sizes.agg(F.sum("tokens")).first()[0] or 0))
    else:
        least = min(proportions.values()) if proportions else 1.0
        named = F.create_map(*[F.lit(x) for item in proportions.items() for x in item]) if proportions else F.lit(None)
        share = F.coalesce(named[F.col("source")] if proportions else named, F.lit(least)).cast("double")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(segment).cast("long")))
    segments = queued.withColumn("share", share).select("row", "source", "tokens", "before", "share", starts.alias("start"))
    segments = segments.withColumn("length", F.least(F.lit(segment), F.col("tokens") - F.col("start")))
    end = F.col("before") + F.col("start") + F.col("length")
    segments = segments.withColumn("round", F.ceil(end / (F.col("share") * window)))
    # Rounds follow each other without gaps; blocks of rounds start where the blocks before them end.
    segments = segments.withColumn("block", F.expr(f"round div {_ROUNDS_IN_BLOCK}"))
    bases = segments.groupBy("block").agg(F.sum("length").alias("size"))
    bases = bases.selectExpr("block", "sum(size) OVER (ORDER BY block) - size AS base")
    inside = "sum(length) OVER (PARTITION BY block ORDER BY round, source, before, start ROWS UNBOUNDED PRECEDING) - length"
    placed = segments.withColumn("inside", F.expr(inside)).join(bases, "block").withColumn("at", F.col("base") + F.col("inside"))
    first, last = F.expr(f"at div {window}"), F.expr(f"(at + length - 1) div {window}")
    cut = placed.select("row", "start", "length", "at", F.explode(F.sequence(first, last)).alias("sequence_id"))
    begin = F.greatest(F.col("at"), F.col("sequence_id") * window)
    until = F.least(F.col("at") + F.col("length"), (F.col("sequence_id") + 1) * window)
    return cut.select(
        "row", (F.col("start") + begin - F.col("at")).alias("start"), (until - begin).alias("length"),
        "sequence_id", (begin - F.col("sequence_id") * window).alias("offset"),
    )


def pack(
    documents: DataFrame, specification: str, end_id: int, window: int = 4096, segment: int = 1024,
    proportions: dict[str, float] | None = None,
) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens; only the last one is shorter.

    ``specification`` is the content of a tokenizer file and ``end_id`` closes each
    document.  Documents travel in segments of at most ``segment`` tokens, which bounds
    how far a window strays from the target.  ``proportions`` maps sources to their
    target share of tokens (others get the least of these); by default every window
    mirrors the corpus.  A source that runs out leaves its room to the others.

    Returns a row per piece: ``doc_id, start, length, doc_tokens, sequence_id, offset`` and
    ``ids``, its token ids as little-endian 32-bit numbers.  Null texts count as empty, null
    sources as one source, and repeated ids as separate documents.
    """
    work = Work(documents.sparkSession, "packing")
    encoded = work.table(encode_documents(documents, specification, end_id).withColumn("row", F.monotonically_increasing_id()))
    pieces = lay_out(encoded.select("row", F.coalesce("source", F.lit("")).alias("source"), "tokens"), window, segment, proportions)
    places = pieces.groupBy("row").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("places"))
    kind = word_encoder(specification).kind
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                places = part.column("places")
                counts = np.diff(places.offsets.to_numpy())
                flat = {f: places.flatten().field(f).to_numpy(zero_copy_only=False) for f in ("start", "length", "sequence_id", "offset")}
                owner = np.repeat(np.arange(part.num_rows), counts)
                ids = [np.frombuffer(x.as_buffer(), kind).astype("<u4") for x in part.column("ids")]
                cuts = [ids[d][s : s + n].tobytes() for d, s, n in zip(owner.tolist(), flat["start"].tolist(), flat["length"].tolist())]
                of_doc = [part.column(c).take(pa.array(owner)) for c in ("doc_id", "tokens")]
                yield pa.RecordBatch.from_arrays(
                    [of_doc[0], pa.array(flat["start"]), pa.array(flat["length"]), of_doc[1], pa.array(flat["sequence_id"]),
                     pa.array(flat["offset"]), pa.array(cuts, pa.binary())], names)

    joined = encoded.select("row", "doc_id", "tokens", "ids").join(places, "row")
    return joined.mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def pack_words(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack into 4096-token sequences with the word tokenizer, each document closed by id 2."""
    with open(vocabulary_path("word_bpe_49k.json", tokenizer_dir), encoding="utf-8") as f:
        return pack(documents, f.read(), end_id=2)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    pieces = pack_words(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
