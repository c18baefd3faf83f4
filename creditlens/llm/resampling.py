"""Draw documents that resemble a target collection, by importance weights and a distributed radix sort.

Words and word pairs are hashed into buckets.  A bucket's gain is the logarithm of how much
more frequent it is in the target than in the corpus, and a document's weight is the mean
gain of its features.  Noise that depends on the id alone turns weights into scores whose highest
ones are a weighted sample without replacement.

Scores are ranked by a least-significant-digit radix sort over rows: each pass counts digits by
block, turns the counts into global offsets, and moves every row to its offset plus its place
among equal digits of its block.  Passes keep the order of the pass before, so after the
last one a row's position is its rank.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from creditlens.llm.work import Work

BUCKETS = 10_000
#: Bits of a sort digit, and of a position inside a block of rows.
DIGIT_BITS, BLOCK_BITS = 12, 17
#: Longer words are hashed one by one.
USUAL_BYTES = 24
#: Bytes of text whose features are held at once (one text at least).
SLICE = 1 << 20


def _crc_table() -> np.ndarray:
    """The CRC-32 remainders of all single bytes."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()
#: Each byte in lower case, 0 for bytes that separate words: ASCII but letters and digits.
_FOLDED = np.array([b if b >= 128 or chr(b).isalnum() else 0 for b in bytes(range(256)).lower()], np.uint8)


def _crc_after(state: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC registers after each word's bytes, given those before them."""
    order = np.argsort(-sizes, kind="stable")
    state, starts, sizes = state[order], starts[order], sizes[order]
    long = int(np.searchsorted(-sizes, -USUAL_BYTES))
    for i in range(long):
        word = data[starts[i] : starts[i] + sizes[i]].tobytes()
        state[i] = zlib.crc32(word, int(state[i]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    for at in range(int(sizes[long]) if long < len(sizes) else 0):
        end = int(np.searchsorted(-sizes, -at))
        now = state[long:end]
        state[long:end] = _CRC[(now ^ data[starts[long:end] + at]) & np.uint32(255)] ^ now >> np.uint32(8)
    out = np.empty_like(state)
    out[order] = state
    return out


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs of some texts, their texts' numbers, and words by text.

    Text i is the UTF-8 bytes ``data[bounds[i]:bounds[i + 1]]``.
    """
    data = _FOLDED[data]
    inside = np.concatenate([[False], data != 0, [False]])
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]  # words end with their text
    first[edges] |= inside[1:-1][edges]
    last[edges - 1] |= inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    owner = np.searchsorted(bounds, starts, side="right") - 1
    words = np.bincount(owner, minlength=len(bounds) - 1)
    if not len(starts):
        return starts, owner, words
    single = _crc_after(np.full(len(starts), 0xFFFFFFFF, np.uint32), data, starts, ends - starts)
    pair = np.flatnonzero(owner[1:] == owner[:-1])
    spaced = _CRC[(single[pair] ^ np.uint32(32)) & np.uint32(255)] ^ single[pair] >> np.uint32(8)
    double = _crc_after(spaced, data, starts[pair + 1], (ends - starts)[pair + 1])
    return (~np.concatenate([single, double]) % np.uint32(BUCKETS)).astype(np.int64), np.concatenate([owner, owner[pair]]), words


def _sliced(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Ranges of texts of about SLICE bytes together, with their bytes and bounds."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + SLICE, side="right")) - 1)
        hi = min(hi, len(texts))
        yield lo, hi, data[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo]
        lo = hi


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many features each bucket has in this partition."""
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, _, data, bounds in _sliced(batch.column("text")):
            counts += np.bincount(features(data, bounds)[0], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features by bucket over all rows of ``text``."""
    found = texts.mapInArrow(_counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    return np.bincount(found["bucket"], found["n"], BUCKETS).astype(np.int64)


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target, rounded down."""
    s, t = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(corpus.tolist(), target.tolist())])


def radix_ranks(rows: DataFrame, keys: list[str], work: Work) -> DataFrame:
    """Add ``position``, each row's place from 0 in the order of ``keys``.

    The keys are long columns without nulls, compared as unsigned numbers, the first one above all;
    rows that are equal in all of them follow each other in any order.
    """
    varying = rows.agg(*[F.expr(f"bit_or({k}) ^ bit_and({k})") for k in keys]).first()
    now = work.table(rows.withColumn("position", F.monotonically_increasing_id()))
    # Blocks never cross the partitions that the first positions come from.  A row without digits to sort by is alone.
    digits = [(k, shift) for k, bits in zip(keys[::-1], varying[::-1]) for shift in range(0, 64, DIGIT_BITS)
              if ((bits or 0) % (1 << 64)) >> shift & ((1 << DIGIT_BITS) - 1)]
    for key, shift in digits or [(keys[0], 0)]:
        digit = F.shiftrightunsigned(key, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
        placed = now.withColumns({"__digit": digit, "__block": F.shiftright("position", BLOCK_BITS)})
        counts = placed.groupBy("__digit", "__block").agg(F.count(F.lit(1)).alias("__n"))
        smaller = counts.groupBy("__digit").agg(F.sum("__n").alias("__all")).select(  # one row per digit value
            "__digit", (F.sum("__all").over(Window.orderBy("__digit")) - F.col("__all")).alias("__smaller"))
        earlier = F.sum("__n").over(Window.partitionBy("__digit").orderBy("__block")) - F.col("__n")
        offsets = counts.withColumn("__earlier", earlier).join(smaller, "__digit").select("__digit", "__block", (F.col("__smaller") + F.col("__earlier")).alias("__offset"))
        nth = F.row_number().over(Window.partitionBy("__digit", "__block").orderBy("position")) - 1
        moved = placed.withColumn("__nth", nth).join(offsets, ["__digit", "__block"]).withColumn("position", F.col("__offset") + F.col("__nth"))
        before, now = now, work.table(moved.select(now.columns))
        work.drop(before)
    return now


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Score all documents by their likeness to ``target`` texts and draw ``percent`` of them.

    Returns ``doc_id, n_features, weight, score, rank`` for every row; ``rank`` counts from 1 for the
    highest score, ties going to the smaller ``doc_id``, and is null for documents not drawn.
    Only documents of ``least_words`` or more can be drawn.  Null and empty texts have no features and
    weight 0.  A null ``doc_id`` has no score and is never drawn; repeated rows count each by itself.
    """
    work = Work(documents.sparkSession, "resampling")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    wanted = target.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    gains = bucket_gains(bucket_counts(texts.select("text")), bucket_counts(wanted))

    def weighted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, bounds in _sliced(batch.column("text")):
                buckets, owner, words = features(data, bounds)
                n = np.bincount(owner, minlength=hi - lo)
                sums = np.bincount(owner, gains[buckets], hi - lo).astype(np.int64)
                columns = [batch.column("doc_id").slice(lo, hi - lo), pa.array(words), pa.array(n), pa.array(sums // np.maximum(n, 1))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "words", "n_features", "weight"])

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id")).cast("binary"), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    scored = work.table(texts.mapInArrow(weighted, "doc_id long, words long, n_features long, weight long").withColumn("score", F.col("weight") + noise))
    able = F.col("score").isNotNull() & (F.col("words") >= least_words)
    top, count = scored.where(able).agg(F.max("score"), F.count(F.lit(1))).first()
    keys = {"below_top": F.lit(top or 0) - F.col("score"), "unsigned_id": F.col("doc_id").bitwiseXOR(F.lit(-(1 << 63)))}
    ranked = radix_ranks(scored.where(able).withColumns(keys), list(keys), work)
    rank = F.when(F.col("position") < percent * count // 100, F.col("position") + 1)
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank.alias("rank")).unionByName(scored.where(~able).select(*columns, F.lit(None).cast("long").alias("rank")))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the quarter drawn by it."""
    return resample(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark")))
