"""Benchmark items inside training documents, found by rare word runs and scored by local alignment.

All word runs of a test item are seeds that are rare in the training corpus, or no more common than
copies of the item make them, and of every few successive runs at least the rarest.  Where a seed occurs in a document, the words around it are
aligned with the item (Smith-Waterman), which also scores edited and paraphrased copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.words import ngrams, slices, words_of
from creditlens.llm.work import Work

#: Words of a run, and of how many successive runs of an item the rarest is a seed.
RUN, CHOICE = 4, 4
#: Runs that occur at most once in so many documents are seeds in any case, as are those up to so many times as common as the
#: item's median run.  Both grow with the corpus, so an item has the same seeds in a sample as in the whole.
RARE, USUAL = 250, 4
#: Word runs that are sent to the executors at once (20 bytes each); a larger benchmark takes more passes.
RUNS_IN_PASS = 2_000_000
#: Scores of an equal word, another word and a gap.
EQUAL, OTHER, GAP = 1, -1, -1


def best_alignment(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """Score of the best local alignment of two word sequences, and where it ends in each."""
    across = np.arange(len(b) + 1) * -GAP
    row, best = np.zeros(len(b) + 1, np.int64), (0, 0, 0)
    for i, word in enumerate(a, 1):
        fresh = np.maximum(row + GAP, 0)
        fresh[1:] = np.maximum(fresh[1:], row[:-1] + np.where(b == word, EQUAL, OTHER))
        row = np.maximum.accumulate(fresh + across) - across  # gaps along the row
        if (top := int(row.max())) > best[0]:
            best = (top, i, int(row.argmax()))
    return best


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item's words as 64-bit hashes, and its runs."""
    for batch in batches:
        w = words_of(batch.column("text").to_pylist())
        grams, bounds = ngrams(w.hashes, w.offsets, RUN)
        long_enough = np.diff(w.offsets) >= RUN
        parts = [(i, w.hashes[a:b].tobytes(), grams[c:d].view(np.int64)) for i, a, b, c, d, ok in zip(
            batch.column("item").to_pylist(), w.offsets[:-1], w.offsets[1:], bounds[:-1], bounds[1:], long_enough) if ok]
        kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*parts) if parts else [[]] * 3, kinds)], ["item", "words", "runs"])


def _passes(runs: DataFrame) -> Iterator[tuple]:
    """Distinct runs in blocks of bounded size: sorted hashes, and the words an item may reach before and after each."""
    reach = runs.groupBy("run").agg(F.max("at").alias("before"), F.max(F.col("words_in_item") - F.col("at")).alias("after"))
    blocks = 1 + reach.count() // RUNS_IN_PASS
    for block in range(blocks):
        part = reach.where(F.pmod("run", F.lit(blocks)) == block).toPandas().sort_values("run")
        yield runs.sparkSession.sparkContext.broadcast((part["run"].to_numpy(), part["before"].to_numpy(), part["after"].to_numpy()))


def _occurrences(texts: list[str], known: np.ndarray) -> Iterator[tuple]:
    """For slices of texts: their first and last number, words, positions of known runs, and which run each is."""
    for lo, hi in slices(texts):
        w = words_of(texts[lo:hi])
        grams, bounds = ngrams(w.hashes, w.offsets, RUN)
        at = np.minimum(np.searchsorted(known, grams.view(np.int64)), len(known) - 1)
        hit = np.flatnonzero(known[at] == grams.view(np.int64))
        owner = np.searchsorted(bounds, hit, side="right") - 1
        yield lo, hi, w, hit - bounds[owner] + w.offsets[owner], at[hit], owner


def _counted(shared):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value[0]
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for *_, run, _ in _occurrences(batch.column("text").to_pylist(), known) if len(known) else ():
                total += np.bincount(run, minlength=len(known))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(known[seen]), pa.array(total[seen])], ["run", "n"])

    return counted


def _surroundings(shared):
    """Stretches of documents around seeds, wide enough for any item that has the seed."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, before, after = shared.value
        for batch in batches:
            docs, rows = batch.column("doc"), []
            for lo, _, w, at, run, owner in _occurrences(batch.column("text").to_pylist(), known) if len(known) else ():
                if not len(at):
                    continue
                # Half as much again as the item's own length leaves room for inserted words.
                start = np.maximum(at - before[run] * 3 // 2 - RUN, w.offsets[owner])
                end = np.minimum(at + after[run] * 3 // 2 + RUN, w.offsets[owner + 1])
                until = np.maximum.accumulate(end)
                first = np.flatnonzero(np.concatenate([[True], start[1:] >= until[:-1]]))
                for a, b in zip(first, [*first[1:], len(at)]):
                    s, e = int(start[a:b].min()), int(until[b - 1])
                    base = int(w.offsets[owner[a]])
                    rows.append((docs[lo + int(owner[a])].as_py(), s - base, w.hashes[s:e].tobytes(), np.unique(known[run[a:b]])))
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
            names = ["doc", "start", "stretch", "seeds"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4, kinds)], names)

    return found


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, item, start, a, b in zip(*(batch.column(c).to_pylist() for c in ("doc", "item", "start", "stretch", "words"))):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            score, end, item_end = best_alignment(a, b)
            _, back, _ = best_alignment(a[:end][::-1], b[:item_end][::-1])
            rows.append((doc, item, score / (EQUAL * len(b)), start + end - back, start + end))
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
        names = ["doc", "item", "score", "start", "end"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)], names)


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_score: float = 0.4) -> DataFrame:
    """Documents that contain a benchmark item: ``doc_id, item_id, score, start, end``.

    ``score`` is the alignment score as a share of what an exact copy of the whole item gets;
    ``start`` and ``end`` bound the document's aligned words, counted from 0.  Each document and
    item has one row, its best.  Items under four words, null texts and null ids match nothing.
    """
    work = Work(documents.sparkSession, "decontamination")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("string").alias("text")).where("doc IS NOT NULL AND text <> ''")
    wanted = benchmark.select(F.col("item_id").cast("long").alias("item"), F.col("text").cast("string").alias("text")).where("item IS NOT NULL AND text IS NOT NULL")
    items = work.table(wanted.distinct().mapInArrow(_runs, "item long, words binary, runs array<long>").withColumn("row", F.monotonically_increasing_id()))
    runs = work.table(items.select("row", F.size("runs").alias("words_in_item"), F.posexplode("runs").alias("at", "run"))
                      .withColumn("words_in_item", F.col("words_in_item") + RUN - 1))
    counts = work.table(reduce(DataFrame.unionAll, [texts.select("text").mapInArrow(_counted(p), "run long, n long") for p in _passes(runs)]))
    ranked = runs.join(counts.groupBy("run").agg(F.sum("n").alias("n")), "run")
    ranked = ranked.withColumn("rarest", F.expr(
        f"min(struct(n, run)) OVER (PARTITION BY row ORDER BY at RANGE BETWEEN CURRENT ROW AND {CHOICE - 1} FOLLOWING).run"))
    # An exact copy makes the runs that an edited copy lacks the rarest, so these alone would miss the edited one.
    ranked = ranked.withColumn("low", F.expr(f"n <= greatest({documents.count() / RARE}D, {USUAL} * median(n) OVER (PARTITION BY row))"))
    chosen = ranked.select("row", F.explode(F.expr("if(low, array(run, rarest), array(rarest))")).alias("run")).distinct()
    seeds = work.table(runs.join(chosen, ["row", "run"]))
    near = "doc long, start long, stretch binary, seeds array<long>"
    around = work.table(reduce(DataFrame.unionAll, [texts.mapInArrow(_surroundings(p), near) for p in _passes(seeds)])
                        .withColumn("place", F.monotonically_increasing_id()))
    pairs = around.select("place", F.explode("seeds").alias("run")).join(seeds.select("run", "row").distinct(), "run").select("place", "row").distinct()
    aligned = pairs.join(around.drop("seeds"), "place").join(items.select("row", "item", "words"), "row").mapInArrow(
        _scored, "doc long, item long, score double, start long, end long")
    best = aligned.where(F.col("score") >= least_score).groupBy("doc", "item").agg(F.max(F.struct("score", "start", "end")).alias("best"))
    return best.select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "best.score", "best.start", "best.end")


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents without benchmark items; all columns stay."""
    return documents.join(find_leaks(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains an item of the benchmark, with the alignment's score."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
