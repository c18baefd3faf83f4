"""Passages that repeat across documents, found by collinear chaining of shared word runs.

Each document gives a set of seeds, runs of a few words and some long runs.  All seeds are
sorted once, in ranges that may split a frequent seed.  A seed that several documents share is
matched with its first document only, so a passage in n documents costs n rows.  Long runs lead to a document with the whole passage where its
sentences have other first documents.  Matches of two documents are chained in order, with a cost
for gaps, and chains are aligned word by word, through every gap, and split where they stop being alike:
edited passages are found as well as exact ones, and each of several that two documents share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.words import ngrams, slices, words_of
from creditlens.llm.work import Work

#: Words of a seed; of any WINDOW successive seeds of a text one at least is kept.
#: So many that copies with a fifth of their words changed still share some.
SEED, WINDOW = 5, 4
#: The same for long runs: 47 equal words always hold one that is kept.
LONG, LONG_WINDOW = 32, 16
#: Cost of each word between matches, on either side.
GAP_COST = 0.05
#: Words around a chain that alignment may extend it by, and to which fetched word ranges are rounded.
MARGIN = 64
#: How often a gap is divided; only texts whose parts are in reverse order come near it.
DEPTH = 50
#: Score that a foreign stretch between two passages costs at least (2 a word) for them to count as two.
FOREIGN = 32


def sparse_seeds(hashes: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    """Positions whose hash is the least of some window inside its text, once for successive equal hashes.

    ``window`` is a power of two.
    """
    steps = [1 << i for i in range(window.bit_length() - 1)]
    least = hashes.copy()
    for s in steps:
        least[:-s] = np.minimum(least[:-s], least[s:])
    whole = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(whole, offsets[:-1], 1)
    np.add.at(whole, np.maximum(offsets[:-1], offsets[1:] - window + 1), -1)
    most = np.where(np.cumsum(whole[:-1]) > 0, least, np.uint64(0))
    for s in steps:
        most[s:] = np.maximum(most[s:], most[:-s].copy())
    at = np.flatnonzero((most == hashes) & (hashes > 0))
    text = np.searchsorted(offsets, at, side="right")
    again = (np.diff(hashes[at], prepend=np.uint64(0)) == 0) & (np.diff(text, prepend=-1) == 0)
    return at[~again]


def chain(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Best-scoring chains of matches (x[i], y[i]) that rise on both sides, each match in one chain.

    A chain scores SEED for every match less GAP_COST for each word between them.  A
    Fenwick tree of running maxima over y finds each match's best predecessor.
    """
    order = np.lexsort((-y, x))
    rank = np.searchsorted(np.unique(y), y).tolist()
    size = max(rank) + 1
    top, who = [0.0] * (size + 1), [-1] * (size + 1)
    score, before = [0.0] * len(x), [-1] * len(x)
    place = (GAP_COST * (x + y)).tolist()
    for i in order.tolist():
        r, best, previous = rank[i], place[i], -1  # starting anew costs nothing
        while r > 0:
            if top[r] > best:
                best, previous = top[r], who[r]
            r &= r - 1
        score[i], before[i] = SEED + best - place[i], previous
        value, r = score[i] + place[i], rank[i] + 1
        while r <= size:
            if value > top[r]:
                top[r], who[r] = value, i
            r += r & -r
    free, chains = [True] * len(x), []
    for i in np.argsort(-np.array(score), kind="stable").tolist():
        found = []
        while i >= 0 and free[i]:
            free[i] = False
            found.append(i)
            i = before[i]
        if found:
            chains.append(np.array(found[::-1]))
    return chains


def _anchors(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best chain of runs that occur once in ``a`` and once in ``b``, starting with both beginnings."""
    once = []
    for words in (a, b):
        runs, at, times = np.unique(ngrams(words.astype(np.uint64), np.array([0, len(words)]), SEED)[0], return_index=True, return_counts=True)
        once.append((runs[times == 1], at[times == 1]))
    _, i, j = np.intersect1d(once[0][0], once[1][0], assume_unique=True, return_indices=True)
    x, y = once[0][1][i], once[1][1][j]
    x, y = x[(x > 0) & (y > 0)], y[(x > 0) & (y > 0)]
    best = chain(x, y)[0] if len(x) else []
    return np.append(0, x[best]).astype(np.int64), np.append(0, y[best]).astype(np.int64)


def _straight(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Align two stretches of equal length word by word."""
    return np.ones(len(a), np.int64), np.ones(len(a), np.int64), a == b


def _between(a: np.ndarray, b: np.ndarray, depth: int = 0) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Align the words from one seed to the next: the steps taken in ``a`` and in ``b``, and which of them meet equal words.

    Long gaps are divided at the runs that both sides share, until what is left is short or foreign.
    """
    short = min(len(a), len(b))
    if max(len(a), len(b)) > MARGIN:
        x, y = _anchors(a, b) if depth < DEPTH else ([0], [0])
        if len(x) > 1:
            return [*_along(a, b, x, y, depth + 1), *_between(a[x[-1] :], b[y[-1] :], depth + 1)]
        # Foreign: go on from the seed before, then change over to the seed after where most words are equal.
        before = np.concatenate([[0], np.cumsum(a[:short] == b[:short])])
        after = np.concatenate([[0], np.cumsum((a[len(a) - short :] == b[len(b) - short :])[::-1])])[::-1]
        turn, extra = int((before + after).argmax()), np.ones(abs(len(a) - len(b)), np.int64)
        same = np.concatenate([a[:turn] == b[:turn], extra == 0, a[len(a) - short + turn :] == b[len(b) - short + turn :]])
        both = np.ones(turn, np.int64), np.ones(short - turn, np.int64)
        x, y = (np.concatenate([both[0], extra * longer, both[1]]) for longer in (len(a) > len(b), len(b) > len(a)))
        return [(x, y, same)]
    most = np.zeros((len(a) + 1, len(b) + 1), np.int64)
    for i, word in enumerate(a, 1):
        most[i, 1:] = np.maximum(most[i - 1, 1:], most[i - 1, :-1] + (b == word))
        most[i] = np.maximum.accumulate(most[i])
    i, j, steps = len(a), len(b), []
    while i or j:
        if i and j and most[i, j] == most[i - 1, j - 1] + (a[i - 1] == b[j - 1]):
            steps.append((1, 1, a[i - 1] == b[j - 1]))
        else:
            steps.append((1, 0, False) if i and most[i, j] == most[i - 1, j] else (0, 1, False))
        i, j = i - steps[-1][0], j - steps[-1][1]
    x, y, same = np.array(steps[::-1], np.int64).reshape(-1, 3).T
    return [(x, y, same.astype(bool))]


def _along(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray, depth: int = 0) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Align from the first seed to the last: word by word on one diagonal, and freely where it changes or its words differ."""
    apart = np.diff(x - y) != 0
    for lo, hi in zip([0, *(np.flatnonzero(apart) + 1)], [*np.flatnonzero(apart), len(x) - 1]):
        other = a[x[lo] : x[hi]] != b[y[lo] : y[hi]]
        # A word missing here and another added there shift all words between them.
        shifted = np.flatnonzero(other[:-2] & other[1:-1] & other[2:]) + x[lo]
        apart[np.searchsorted(x, shifted, side="right") - 1] = True
    turns, steps = (np.flatnonzero(apart) + 1).tolist(), []
    for lo, hi in zip([0, *turns], [*turns, len(x)]):
        steps.append(_straight(a[x[lo] : x[hi - 1]], b[y[lo] : y[hi - 1]]))
        if hi < len(x):
            steps += _between(a[x[hi - 1] : x[hi]], b[y[hi - 1] : y[hi]], depth)
    return steps


def _alike(x: np.ndarray, y: np.ndarray, equal: np.ndarray, least_words: int, similarity: float) -> list[tuple[int, int]]:
    """Parts of an alignment that are long and similar enough, given the words and equal words up to each step.

    An equal word scores 1, another one -2 and a missing one -1.  A part has no end that lowers its
    score, but a short one keeps ends of which half the words are equal.  One that is not similar enough is split where the score falls most, as is one
    with a long foreign stretch between two halves that are passages themselves.
    """
    def enough(lo: int, hi: int) -> bool:
        words = x[hi] - x[lo]
        return words >= least_words and equal[hi] - equal[lo] >= similarity * max(words, y[hi] - y[lo])

    total, mild = 3 * equal - x - y, 4 * equal - x - y
    least = max(1, least_words * (3 * similarity - 2) - 1e-6)  # what every part has that is enough
    found, open_parts = [], [(0, len(x) - 1)]
    while open_parts:
        lo, hi = open_parts.pop()
        rise = total[lo : hi + 1] - np.minimum.accumulate(total[lo : hi + 1])
        if x[hi] - x[lo] < least_words or rise.max() < least:
            continue
        end = hi - int(rise[::-1].argmax())
        start = lo + int(total[lo : end + 1].argmin())
        if x[end] - x[start] < least_words:
            end = min(hi, end + least_words) - int(mild[end : min(hi, end + least_words) + 1][::-1].argmax())
            start = max(lo, start - least_words) + int(mild[max(lo, start - least_words) : start + 1].argmin())
        open_parts += [(lo, start), (end, hi)]
        fall = np.maximum.accumulate(total[start : end + 1]) - total[start : end + 1]
        after = start + int(fall.argmax())
        before = after - int(total[start : after + 1][::-1].argmax())
        if enough(start, end) and not (fall.max() >= FOREIGN and enough(start, before) and enough(after, end)):
            found.append((start, end))
        elif after > before:
            open_parts += [(start, before), (after, end)]
    return sorted(found)


def align(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray, least_words: int, similarity: float) -> list[tuple[int, int, int, int, float]]:
    """Align words ``a`` and ``b`` along the chained seeds at x and y: the passages found, as both ranges and the share of equal words."""
    back, ahead = min(x[0], y[0]), min(len(a) - x[-1], len(b) - y[-1])
    before = _straight(a[x[0] - back : x[0]], b[y[0] - back : y[0]])
    after = _straight(a[x[-1] : x[-1] + ahead], b[y[-1] : y[-1] + ahead])
    steps = [before, *_along(a, b, x, y), after]
    u, v, equal = (np.concatenate([[0], np.cumsum(np.concatenate(c))]) for c in zip(*steps))
    u, v, found = u + x[0] - back, v + y[0] - back, []
    for lo, hi in _alike(u, v, equal, least_words, similarity):
        share = (equal[hi] - equal[lo]) / max(u[hi] - u[lo], v[hi] - v[lo])
        found.append((int(u[lo]), int(u[hi]), int(v[lo]), int(v[hi]), float(share)))
    return found


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, docs = batch.column("text").to_pylist(), batch.column("doc").to_numpy()
        for lo, hi in slices(texts):
            w = words_of(texts[lo:hi])
            for is_long, (words, window) in enumerate([(SEED, WINDOW), (LONG, LONG_WINDOW)]):
                grams, bounds = ngrams(w.hashes, w.offsets, words)
                at = sparse_seeds(grams, bounds, window)
                owner = np.searchsorted(bounds, at, side="right") - 1
                seeds = grams[at] >> np.uint64(1) << np.uint64(1) | np.uint64(is_long)  # long runs are odd
                columns = [seeds.view(np.int64), docs[lo:hi][owner], (at - bounds[owner]).astype(np.int32)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["seed", "doc", "at"])


def _first_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match sorted seeds with their first place in this range.

    The range's first seed may have begun in the range before.  All its places are kept, with the seed
    in ``open``, and so is the first place of the range's last seed.
    """
    names = ["open", "is_long", "doc", "at", "source", "source_at"]
    seeds, first = 0, None
    for batch in batches:
        seed, doc, at = (batch.column(c).to_numpy() for c in ("seed", "doc", "at"))
        new = np.diff(seed, prepend=seed[:1]) != 0
        new[:1] = first is None or seed[:1] != first[0]
        begins, nth = np.flatnonzero(new), np.cumsum(new)
        previous = first or (0, 0, 0)
        source, source_at = (np.append(p, c[begins])[nth] for p, c in zip(previous[1:], (doc, at)))
        is_open = nth + seeds == 1
        kept = pa.array(is_open | (doc != source))
        columns = [pa.array(seed, mask=~is_open), pa.array(seed % 2 != 0), pa.array(doc), pa.array(at), pa.array(source), pa.array(source_at.astype(np.int32))]
        yield pa.RecordBatch.from_arrays([c.filter(kept) for c in columns], names)
        seeds += len(begins)
        first = (seed[-1], source[-1], source_at[-1]) if len(seed) else first
    if first:
        seed, doc, at = map(int, first)
        kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int32(), pa.int64(), pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip((seed, seed % 2 != 0, doc, at, doc, at), kinds)], names)


def _matches(seeds: DataFrame, work: Work) -> DataFrame:
    """Each seed's places with its first document and the place there, but for those in that document."""
    ranges = seeds.repartitionByRange("seed", "doc", "at").sortWithinPartitions("seed", "doc", "at")
    found = work.table(ranges.mapInArrow(_first_places, "open long, is_long boolean, doc long, at int, source long, source_at int"))
    # A range opens with one seed and ends with one, so there are at most two for each task.
    first = found.where("open IS NOT NULL").groupBy("open").agg(F.min(F.struct("source", "source_at")).alias("first"))
    carried = found.join(F.broadcast(first), "open", "left")
    places = [F.coalesce(f"first.{c}", c).alias(c) for c in ("source", "source_at")]
    return carried.select("is_long", "doc", "at", *places).where("doc > source")


def _ranges(at: np.ndarray) -> tuple[int, int]:
    """The words to fetch around a chain, from and to multiples of MARGIN."""
    return max(0, int(at[0]) // MARGIN - 1) * MARGIN, (int(at[-1]) // MARGIN + 2) * MARGIN


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc", "source", "lo", "hi", "source_lo", "source_hi", "x", "y"]
    kinds = [pa.int64()] * 6 + [pa.list_(pa.int32())] * 2
    for batch in batches:
        rows, matches = [], batch.column("matches")
        flat = matches.flatten()
        x, y = (flat.field(f).to_numpy() for f in ("at", "source_at"))
        bounds = matches.offsets.to_numpy() - matches.offsets[0].as_py()
        for doc, source, lo, hi in zip(batch.column("doc").to_pylist(), batch.column("source").to_pylist(), bounds[:-1], bounds[1:]):
            for c in chain(x[lo:hi].astype(np.int64), y[lo:hi].astype(np.int64)) if hi - lo > 1 else ():
                if len(c) > 1:
                    u, v = x[lo:hi][c], y[lo:hi][c]
                    rows.append((doc, source, *_ranges(u), *_ranges(v), u, v))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted word ranges of each text, as 32-bit hashes."""
    for batch in batches:
        texts, wanted = batch.column("text").to_pylist(), batch.column("wanted")
        for lo, hi in slices(texts):
            w = words_of(texts[lo:hi])
            hashes = (w.hashes >> np.uint64(32)).astype("<u4")
            rows = [(d.as_py(), r["lo"], r["hi"], hashes[a:b][r["lo"] : r["hi"]].tobytes())
                    for d, ranges, a, b in zip(batch.column("doc").slice(lo, hi - lo), wanted.slice(lo, hi - lo), w.offsets[:-1], w.offsets[1:])
                    for r in ranges.as_py()]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc", "lo", "hi", "words"])


def _aligned(least_words: int, similarity: float):
    names = ["doc_id", "source_id", "start", "end", "source_start", "source_end", "similarity"]
    kinds = [pa.int64()] * 6 + [pa.float64()]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            fields = [batch.column(c).to_pylist() for c in ("doc", "source", "lo", "source_lo", "x", "y", "words", "source_words")]
            for doc, source, lo, source_lo, x, y, a, b in zip(*fields):
                a, b = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
                for a0, a1, b0, b1, share in align(a, b, np.array(x) - lo, np.array(y) - source_lo, least_words, similarity):
                    rows.append((doc, source, lo + a0, lo + a1, source_lo + b0, source_lo + b1, share))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 7, kinds)], names)

    return aligned


def find_passages(documents: DataFrame, least_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of ``least_words`` or more that an earlier document (by ``doc_id``) has as well.

    A row per passage: ``doc_id``, the earlier document ``source_id``, the words from ``start``
    up to ``end`` and their counterpart there, counted from 0, and the share of equal words, at
    least ``similarity``.  Copies of whole documents are passages too.  Null or empty texts have none, and
    rows with a null ``doc_id`` are left out.  Repeated rows count once; of different texts with one
    ``doc_id``, each passage is read from either.
    """
    work = Work(documents.sparkSession, "passages")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("string").alias("text")).where("doc IS NOT NULL AND text <> ''")
    matched = _matches(texts.mapInArrow(_seeds, "seed long, doc long, at int"), work)
    # A long run counts as two matches, its first words and its last.
    ends = F.expr(f"explode(if(is_long, array(0, {LONG - SEED}), array(0)))").alias("on")
    matched = matched.select("doc", "source", "at", "source_at", ends).select("doc", "source", F.expr("at + on AS at"), F.expr("source_at + on AS source_at"))
    pairs = matched.groupBy("doc", "source").agg(F.collect_set(F.struct("at", "source_at")).alias("matches")).where("size(matches) > 1")
    chains = work.table(pairs.mapInArrow(
        _chains, "doc long, source long, lo long, hi long, source_lo long, source_hi long, x array<int>, y array<int>"))
    ranges = chains.select("doc", "lo", "hi").unionByName(chains.selectExpr("source AS doc", "source_lo AS lo", "source_hi AS hi"))
    wanted = ranges.groupBy("doc").agg(F.collect_set(F.struct("lo", "hi")).alias("wanted"))
    stretches = texts.join(wanted, "doc").mapInArrow(_stretches, "doc long, lo long, hi long, words binary")
    longest = F.max(F.struct(F.length("words").alias("n"), "words"))["words"]  # repeated rows count once
    stretches = work.table(stretches.groupBy("doc", "lo", "hi").agg(longest.alias("words")))
    both = chains.join(stretches, ["doc", "lo", "hi"]).join(
        stretches.toDF("source", "source_lo", "source_hi", "source_words"), ["source", "source_lo", "source_hi"])
    return both.mapInArrow(
        _aligned(least_words, similarity),
        "doc_id long, source_id long, start long, end long, source_start long, source_end long, similarity double")


def without_ranges(text: str, ranges: list[tuple[int, int]]) -> str:
    """The text without the words in these ranges, and without the white space and marks that follow them.

    Ranges may reach beyond the text, as a text's passages may come from another one with its id.
    """
    w = words_of([text])
    kept, at = [], 0
    for start, end in sorted(r for r in ranges if r[0] < len(w.starts)):
        begin = int(w.starts[start])
        if begin > at:
            kept.append(text[at:begin])
        at = max(at, int(w.starts[end]) if end < len(w.starts) else len(text))
    return "".join([*kept, text[at:]])


def cut_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Take the passages out of their documents' ``text``; every row and column stays, repeated rows too."""
    ranges = passages.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("__ranges"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([t and without_ranges(t, [(r["start"], r["end"]) for r in rs]) for t, rs in zip(texts, ranges)], dtype=object)

    joined = documents.join(ranges, "doc_id", "left")
    touched = joined.where("__ranges IS NOT NULL").withColumn("text", cut("text", "__ranges"))
    return touched.unionByName(joined.where("__ranges IS NULL")).select(documents.columns)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat across documents."""
    return find_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
