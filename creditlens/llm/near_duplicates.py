"""Near-duplicate documents by weighted minwise signatures, banded joins and exact similarity.

A document is a weighted set: its runs of five words, each weighted by how often
it occurs.  Signatures come from darts thrown at a plane of element weights and
ranks.  Which darts lie in a region depends on the element and region alone, so
documents that share elements share their darts.  Every signature coordinate keeps
the earliest dart that hits the document's own region.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.components import components
from creditlens.llm.words import GOLDEN, mix, ngrams, slices, words_of
from creditlens.llm.work import Work

SHINGLE = 5
SIMILARITY = 0.8
#: Bands of signature coordinates; documents that agree on a whole band are compared.
#: Of pairs with similarity 0.8, 99.4% agree on a band, and 2% of those with 0.5.
BANDS, ROWS = 72, 12
#: A sketch has two bits for each coordinate, in two planes.  Documents as similar as SIMILARITY differ in three of four
#: coordinates that they do not share, and in four standard deviations more in at most one case of 30,000.
PLANE = -(-BANDS * ROWS // 64)
MOST_APART = int((_apart := (1 - SIMILARITY) * 3 / 4) * BANDS * ROWS + 4 * (_apart * (1 - _apart) * BANDS * ROWS) ** 0.5)
#: How many times as many pivots each round of comparisons has as the one before.
MORE_PIVOTS = 8
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


@cache
def _dart_counts(area: float) -> np.ndarray:
    """Cumulative Poisson probabilities of 0, 1, 2... darts in a region of this area."""
    k = np.arange(1, int(area + 12 * np.sqrt(area) + 20))
    return np.cumsum(np.exp(np.concatenate([[0], np.cumsum(np.log(area / k))]) - area))


def signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, sets: int, size: int) -> np.ndarray:
    """Signatures of weighted sets: a row per set, ``size`` coordinates each.

    Element i belongs to set ``owner[i]``.  Two sets agree on a coordinate with the
    probability of their weighted similarity.  Sets without elements keep the empty value.
    """
    cells = np.ceil(weights).astype(np.int64)
    level = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
    room = np.repeat(weights, cells) - level  # 1 or more where the cell is filled to the top
    unit, owner = mix(np.repeat(elements, cells) + level.astype(np.uint64) * GOLDEN), np.repeat(owner, cells)
    earliest = np.full(sets * size, _EMPTY)
    height, band = 1 / 16, 0  # ranks below 1/16 first, then up to 1/8, 1/4, ...
    while len(unit):
        region = mix(unit ^ np.uint64(mix(np.array([band + 1], np.uint64))[0]))
        darts = np.searchsorted(_dart_counts(height), (region >> np.uint64(11)) * 2.0**-53)
        hit = np.flatnonzero(darts)
        at = np.repeat(hit, darts[hit])
        serial = np.arange(len(at)) - np.repeat(np.cumsum(darts[hit]) - darts[hit], darts[hit])
        dart = mix(region[at] ^ (serial.astype(np.uint64) + np.uint64(1)) * GOLDEN)
        cell = owner[at] * size + (dart % np.uint64(size)).astype(np.int64)
        own = earliest[cell] == _EMPTY  # later ranks never displace earlier ones
        partial = room[at] < 1
        if partial.any():
            own &= ~partial | ((mix(dart + GOLDEN) >> np.uint64(11)) * 2.0**-53 < room[at])
        np.minimum.at(earliest, cell[own], mix(dart[own]))
        open_sets = (earliest.reshape(sets, size) == _EMPTY).any(1)
        left = open_sets[owner]
        unit, owner, room = unit[left], owner[left], room[left]
        height, band = (height if band == 0 else height * 2), band + 1
    return earliest.reshape(sets, size)


def _weighted(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, their counts and the texts' numbers, in order of both."""
    w = words_of(texts)
    grams, bounds = ngrams(w.hashes, w.offsets, SHINGLE)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    first = np.flatnonzero(np.diff(grams, prepend=~grams[:1]).astype(bool) | np.diff(owner, prepend=-1).astype(bool))
    return grams[first], np.diff(np.append(first, len(grams))), owner[first]


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash for each band of a document's signature, and the signature's sketch."""
    for batch in batches:
        texts, docs = batch.column("text").to_pylist(), batch.column("doc").to_numpy()
        for lo, hi in slices(texts, 1 << 19):
            elements, counts, owner = _weighted(texts[lo:hi])
            found = signatures(elements, counts.astype(float), owner, hi - lo, BANDS * ROWS).reshape(hi - lo, BANDS, ROWS)
            keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], hi - lo, 0)
            for r in range(ROWS):
                keys = mix(keys * GOLDEN + found[:, :, r])
            some = found[:, 0, 0] != _EMPTY
            offsets = pa.array(np.arange(some.sum() + 1) * BANDS, pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(keys[some].ravel().view(np.int64)))
            bits = np.zeros((some.sum(), 2, PLANE * 64), np.uint8)
            for plane in (0, 1):
                bits[:, plane, : BANDS * ROWS] = found[some].reshape(len(bits), BANDS * ROWS) >> np.uint64(plane) & np.uint64(1)
            sketches = pa.FixedSizeListArray.from_arrays(pa.array(np.packbits(bits, 2).view(np.int64).ravel()), 2 * PLANE).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(docs[lo:hi][some]), lists, sketches], ["doc", "bands", "sketch"])


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's shingles as sorted 32-bit hashes, a repeated one with a hash of its own."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for lo, hi in slices(texts):
            elements, counts, owner = _weighted(texts[lo:hi])
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            hashes = (mix(np.repeat(elements, counts) + nth.astype(np.uint64) * GOLDEN) >> np.uint64(32)).astype("<u4")
            bounds = np.searchsorted(np.repeat(owner, counts), np.arange(hi - lo + 1))
            parts = [np.sort(hashes[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc").slice(lo, hi - lo), pa.array(parts, pa.binary())], ["doc", "profile"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs with their exact weighted similarity: shared over all shingles, counted with repeats."""
    for batch in batches:
        shares = []
        for x, y in zip(batch.column("one"), batch.column("other")):
            both = np.concatenate([np.frombuffer(v.as_buffer(), "<u4") for v in (x, y)])
            both.sort(kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            shares.append(shared / max(1, len(both) - shared))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(shares, pa.float64())], ["a", "b", "similarity"])


def _links(texts: DataFrame, first: DataFrame, work: Work) -> tuple[DataFrame, DataFrame]:
    """Links between similar documents of ``doc, text``, enough of them to connect each class, and these classes.

    Only the documents in ``first`` count, one for each distinct text.

    In every band group all members are compared with a few pivots.  Those that match one
    are settled there; the others go on among themselves with MORE_PIVOTS times as many
    pivots, until nobody is left.  Documents that the first comparisons linked to the same one
    need no further ones.  So only members that match nobody meet many others.  At last the classes
    found are compared where settled documents of one share a band with another, so no link between
    classes is lost.
    """
    # Signatures are far smaller than texts, so these are thinned out instead.  Neither side of the
    # joins with texts or signatures stays small as tables grow: both are merged, never broadcast.
    signed = texts.mapInArrow(_bands, "doc long, bands array<long>, sketch array<long>").join(first.select("doc").hint("merge"), "doc")
    signed = work.table(signed)
    bands = signed.select(F.explode("bands").alias("band"), "doc")
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    waiting = work.table(bands.join(work.table(shared).hint("merge"), "band").withColumn("part", F.col("doc")))
    profiles = work.table(texts.join(waiting.select("doc").distinct().hint("merge"), "doc").mapInArrow(_profiles, "doc long, profile binary"))
    members, links, gone, pivots = waiting, [], [], 1
    while not waiting.isEmpty():
        # A group with no more members than pivots ends here: each member is a pivot for those after it.
        ends, slot = F.col("n") <= pivots, F.pmod(F.xxhash64("doc", F.lit(pivots)), F.lit(pivots))
        chosen = waiting.groupBy("band", F.when(ends, F.col("doc")).otherwise(slot).alias("slot")).agg(F.min(F.struct("doc", "part")).alias("least"))
        chosen = work.table(chosen.select("band", F.col("least.doc").alias("pivot"), F.col("least.part").alias("pivot_part")))
        tried = waiting.join(chosen, "band").where(~ends | (F.col("doc") > F.col("pivot")))
        compared = work.table(_compared(tried.where("part <> pivot_part").select("doc", "pivot"), profiles))
        links.append(compared.where(F.col("similarity") >= SIMILARITY))
        near = links[-1].select(F.col("a").alias("doc"), F.col("b").alias("pivot"))
        near = near.unionByName(near.select(F.col("pivot").alias("doc"), F.col("doc").alias("pivot")))
        settled = tried.join(near, ["doc", "pivot"]).select("band", "doc", "pivot", "n").unionByName(tried.where("part = pivot_part").select("band", "doc", "pivot", "n"))
        # Pivots have met all members, and so has everybody in a group that ends; others leave early.
        settled = work.table(settled.groupBy("band", "doc").agg(F.max((F.col("doc") != F.col("pivot")) & ~ends).alias("early")))
        gone.append(settled.where("early").select("band", "doc"))
        left = waiting.where(~ends).drop("n").join(settled, ["band", "doc"], "left_anti")
        open_bands = left.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        if pivots == 1:
            centres, distances = chosen, compared
            least = near.groupBy("doc").agg(F.min("pivot").alias("found"))
            left = left.join(least, "doc", "left").select("band", "doc", F.least("found", "part").alias("part"))
        waiting, pivots = work.table(left.join(open_bands, "band")), pivots * MORE_PIVOTS
    if not links:
        links = [texts.sparkSession.createDataFrame([], "a long, b long, similarity double")]
        return links[0], components(links[0].select("a", "b"), work)
    found = work.table(reduce(DataFrame.unionByName, links).distinct())
    classes = components(found.select("a", "b"), work)
    pairs = _across(members, reduce(DataFrame.unionByName, gone), centres, distances, classes, signed, work)
    across = work.table(_compared(pairs, profiles).where(F.col("similarity") >= SIMILARITY))
    if across.isEmpty():
        return found, classes
    # Only the few classes that these links join change their names, so only these go through the search again.
    return found.unionByName(across), _joined(classes, across, work)


def _joined(classes: DataFrame, across: DataFrame, work: Work) -> DataFrame:
    """The classes after links ``a, b`` between them; documents not in ``classes`` are classes of their own."""
    ends = across.select("a", "b")
    for end in ("a", "b"):
        ends = ends.join(classes.toDF(end, "name"), end, "left").withColumn(end, F.coalesce("name", end)).drop("name")
    renamed = components(ends, work).toDF("old", "new")
    alone = across.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(classes, "node", "left_anti")
    every = classes.unionByName(alone.withColumn("component", F.col("node")))
    return every.join(renamed, F.col("component") == F.col("old"), "left").select("node", F.coalesce("new", "component").alias("component"))


def _compared(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """The exact similarity of each pair ``doc, pivot``, as ``a, b, similarity`` with the larger document first."""
    pairs = pairs.select(F.greatest("doc", "pivot").alias("a"), F.least("doc", "pivot").alias("b")).distinct()
    one, other = profiles.toDF("a", "one"), profiles.toDF("b", "other")
    return pairs.join(one, "a").join(other, "b").mapInArrow(_similar, "a long, b long, similarity double")


def _across(members: DataFrame, settled: DataFrame, centres: DataFrame, distances: DataFrame, classes: DataFrame, signed: DataFrame, work: Work) -> DataFrame:
    """Pairs ``doc, pivot`` of different classes that share a band and may be similar, at least one of them settled there.

    Unsettled ones have met already.  One minus the similarity is a metric, so documents whose distances
    to the band's first pivot differ too much cannot be similar, nor can those whose sketches do.  Two members of a band's largest
    class need no comparison, so a band costs its other members times all, not the square of all.
    """
    far = 1 - SIMILARITY + 1e-9
    placed = members.select("band", "doc").join(classes.withColumnRenamed("node", "doc"), "doc", "left")
    placed = placed.join(settled.withColumn("settled", F.lit(True)), ["band", "doc"], "left").select(
        "band", "doc", F.coalesce("component", "doc").alias("class"), F.coalesce("settled", F.lit(False)).alias("settled"))
    sizes = placed.groupBy("band", "class").agg(F.count(F.lit(1)).alias("n"), F.max("settled").alias("any"))
    mixed = sizes.groupBy("band").agg(F.max_by("class", F.struct("n", "class")).alias("largest"), F.count(F.lit(1)).alias("classes"), F.max("any").alias("any"))
    # Most bands hold one class only; distances and sketches are looked up for the others.
    placed = placed.join(mixed.where("classes > 1 AND any").select("band", "largest"), "band").join(centres.select("band", "pivot"), "band")
    placed = placed.withColumns({"a": F.greatest("doc", "pivot"), "b": F.least("doc", "pivot")}).join(distances, ["a", "b"], "left")
    placed = work.table(placed.join(signed.select("doc", "sketch"), "doc").select(
        "band", "doc", "class", "largest", "settled", "sketch", (1 - F.coalesce("similarity", F.lit(1.0))).alias("far")))
    odd = placed.where("class <> largest").select([F.col(c).alias(f"{c}2") for c in ("band", "doc", "class", "settled", "far", "sketch")])
    planes = [[F.col("sketch")[i].bitwiseXOR(F.col("sketch2")[i]) for i in range(p * PLANE, (p + 1) * PLANE)] for p in (0, 1)]
    apart = reduce(Column.__add__, [F.bit_count(x.bitwiseOR(y)) for x, y in zip(*planes)])
    may = (F.col("class") != F.col("class2")) & (F.col("settled") | F.col("settled2")) & (F.abs(F.col("far") - F.col("far2")) <= far)
    return placed.join(odd, (F.col("band") == F.col("band2")) & may & (apart <= MOST_APART)).select("doc", F.col("doc2").alias("pivot"))


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """The class of every document: ``doc_id, class_id, copies, links``.

    Documents whose word runs are similar to 0.8 or more are in one class, as are those
    connected through others; ``class_id`` is the least ``doc_id`` of the class.  Equal texts
    count once: ``copies`` is how many documents have exactly this text, and ``links`` how many
    similar other texts it was linked to.  Texts without words match only equal texts, null
    texts nothing.  Rows with a null ``doc_id`` are left out.
    """
    work = Work(documents.sparkSession, "near-duplicates")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL")
    sha = F.unhex(F.coalesce(F.md5(F.col("text").cast("binary")), F.md5(F.concat(F.lit("null "), F.col("doc_id")).cast("binary"))))
    keys = work.table(rows.select("doc_id", sha.alias("sha")))
    first = work.table(keys.groupBy("sha").agg(F.min("doc_id").alias("doc"), F.count(F.lit(1)).alias("copies")))
    texts = rows.where("text IS NOT NULL").withColumnRenamed("doc_id", "doc")
    links, classes = _links(texts, first, work)
    ends = links.select(F.explode(F.array("a", "b")).alias("doc")).groupBy("doc").agg(F.count(F.lit(1)).alias("links"))
    by_text = first.join(classes.withColumnRenamed("node", "doc"), "doc", "left").join(ends, "doc", "left").select(
        "sha", F.coalesce("component", "doc").alias("class_id"), "copies", F.coalesce("links", F.lit(0)).alias("links"))
    return keys.join(work.table(by_text), "sha").select("doc_id", "class_id", "copies", "links")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one document of each class, the one with the least ``doc_id``; all columns stay."""
    classes = near_duplicate_classes(documents)
    dropped = classes.where("doc_id <> class_id").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
