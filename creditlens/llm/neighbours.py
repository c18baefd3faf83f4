"""Approximate nearest neighbours by NN-descent and greedy graph search, as Spark joins.

Neighbours of neighbours are likely neighbours.  Starting from rough lists, every
pass joins each vector's neighbours with each other and keeps the nearest, which gives a
graph.  A query walks this graph: it opens the nearest nodes it knows of, meets
their neighbours, and goes on from the best of all.  Nearness is the inner product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.work import Work

#: Neighbours that each node of the graph keeps.
DEGREE = 24
#: Random orders from which the first lists come, and successive vectors of an order that are compared.
ORDERS, RUN = 8, 512
#: Passes over neighbours of neighbours.
PASSES = 2
#: Nodes that a query opens at once, nodes it remembers, and its steps.
WIDTH, POOL, STEPS = 64, 600, 10
#: Query vectors that are sent to the executors at once; more queries take more rounds.
QUERIES_AT_ONCE = 20_000

Batches = Iterator[pa.RecordBatch]
_LISTS = "node long, ids array<long>, scores array<double>"


def _matrix(column: pa.Array, kind: str = "<f4") -> np.ndarray:
    """Stored vectors as rows of a matrix."""
    return np.frombuffer(b"".join(x.as_py() for x in column), kind).reshape(len(column), -1)


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """A list column's values end to end, and the row of each."""
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy()))


def _grouped(names: list[str], keys: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """A row for each distinct key, with lists of the columns' values."""
    order = np.argsort(keys, kind="stable")
    found, first = np.unique(keys[order], return_index=True)
    offsets = pa.array(np.append(first, len(keys)), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(found), *(pa.ListArray.from_arrays(offsets, pa.array(c[order])) for c in columns)], names)


def _starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    return np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]])


def _best(owner: np.ndarray, ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Positions of each owner's best distinct ids, best first."""
    order = np.lexsort((-scores, ids, owner))
    o, i = owner[order], ids[order]
    order = order[_starts(o) | _starts(i)]
    order = order[np.lexsort((ids[order], -scores[order], owner[order]))]
    o = owner[order]
    first = np.flatnonzero(_starts(o))
    return order[np.arange(len(o)) - np.repeat(first, np.diff(np.append(first, len(o)))) < most]


def _ordered(batches: Batches) -> Batches:
    """Each vector's place in several orders: by the sides of random planes it lies on."""
    for batch in batches:
        vectors = _matrix(batch.column("vector"))
        for order in range(ORDERS):
            planes = np.random.default_rng(order).standard_normal((vectors.shape[1], 24)).astype(np.float32)
            code = (vectors @ planes > 0) @ (1 << np.arange(24)[::-1])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(code), order)), pa.array(code), *batch.columns], ["order", "code", "node", "vector"])


def _compared_runs(batches: Batches) -> Batches:
    """The nearest of the vectors that stand close in an order, for each."""
    def nearest(rows: pa.Table) -> pa.RecordBatch:
        nodes, vectors = rows.column("node").to_numpy(), _matrix(rows.column("vector").combine_chunks())
        scores = vectors @ vectors.T
        np.fill_diagonal(scores, -np.inf)
        most = min(DEGREE, len(nodes) - 1)
        best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
        return _grouped(["node", "ids", "scores"], np.repeat(nodes, most), nodes[best].ravel(), np.take_along_axis(scores, best, 1).ravel().astype(float))

    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if waiting is None else pa.concat_tables([waiting, pa.Table.from_batches([batch])])
        while rows.num_rows >= 2 * RUN:
            yield nearest(rows.slice(0, RUN))
            rows = rows.slice(RUN)
        waiting = rows
    if waiting is not None and waiting.num_rows > 1:
        for part in (waiting,) if waiting.num_rows <= RUN * 3 // 2 else (waiting.slice(0, RUN), waiting.slice(RUN)):
            if part.num_rows > 1:
                yield nearest(part)


def _kept(batches: Batches) -> Batches:
    """Each node's nearest from all its lists."""
    for batch in batches:
        (ids, owner), (scores, _) = _flat(batch.column("ids")), _flat(batch.column("scores"))
        kept = _best(owner, ids, scores, DEGREE)
        yield _grouped(["node", "ids", "scores"], batch.column("node").to_numpy()[owner[kept]], ids[kept], scores[kept])


def _merged(lists: DataFrame) -> DataFrame:
    joined = lists.groupBy("node").agg(F.flatten(F.collect_list("ids")).alias("ids"), F.flatten(F.collect_list("scores")).alias("scores"))
    return joined.mapInArrow(_kept, _LISTS)


def _introduced(batches: Batches) -> Batches:
    """Pairs of neighbours of a node that are nearer than what they have in their own lists."""
    for batch in batches:
        members = batch.column("members")
        flat, bounds = members.flatten(), members.offsets.to_numpy() - members.offsets[0].as_py()
        nodes, floors = (flat.field(f).to_numpy() for f in ("member", "floor"))
        vectors, found = _matrix(flat.field("vector"), "<f2"), []
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            part = vectors[lo:hi].astype(np.float32)
            scores = part @ part.T
            one, other = np.nonzero(scores > floors[lo:hi, None])
            found.append((nodes[lo + one], nodes[lo + other], scores[one, other]))
        one, other, scores = map(np.concatenate, zip(*found))
        apart = one != other
        one, other, scores = one[apart], other[apart], scores[apart].astype(float)
        kept = _best(one, other, scores, DEGREE)
        yield _grouped(["node", "ids", "scores"], one[kept], other[kept], scores[kept])


def _descended(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """One pass: join every node's neighbours, in both directions, with each other.

    A node that very many others name is dealt with in parts, each with its own neighbours.
    """
    ahead = graph.select(F.col("node").alias("center"), F.explode("ids").alias("member"))
    back = ahead.select(F.col("member").alias("center"), F.col("center").alias("member"))
    parts = back.groupBy("center").agg(F.ceil(F.count(F.lit(1)) / (2 * DEGREE)).alias("parts"))
    ahead = ahead.join(parts, "center", "left").select("center", "member", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)).alias("part"))
    back = back.join(parts, "center").select("center", "member", F.pmod(F.xxhash64("member"), "parts").alias("part"))
    floor = F.when(F.size("scores") < DEGREE, -float("inf")).otherwise(F.array_min("scores")).alias("floor")
    known = nodes.join(graph.select("node", floor), "node").select(F.col("node").alias("member"), "half", "floor")
    members = ahead.unionByName(back).distinct().join(known, "member")
    groups = members.groupBy("center", "part").agg(F.collect_list(F.struct("member", F.col("half").alias("vector"), "floor")).alias("members"))
    return _merged(graph.unionByName(groups.select("members").mapInArrow(_introduced, _LISTS)))


def build_graph(nodes: DataFrame, work: Work) -> DataFrame:
    """Neighbour lists (``node, ids, scores``) of distinct vectors ``node, vector, half``."""
    runs = max(1, nodes.count() * ORDERS // (RUN * 16))
    placed = nodes.select("node", "vector").mapInArrow(_ordered, "order long, code long, node long, vector binary")
    near = placed.repartitionByRange(runs, "order", "code", "node").sortWithinPartitions("order", "code", "node").mapInArrow(_compared_runs, _LISTS)
    graph = work.table(_merged(near))
    for _ in range(PASSES):
        before, graph = graph, work.table(_descended(graph, nodes))
        work.drop(before)
    return graph


def _pooled(batches: Batches) -> Batches:
    """Each query's best nodes so far; state 2 is opened, 1 to be opened now, 0 known."""
    for batch in batches:
        (ids, owner), (scores, _), (state, _) = (_flat(batch.column(c)) for c in ("ids", "scores", "state"))
        # Of a node's entries the one with the furthest state comes first; their scores are equal.
        order = np.lexsort((-state, ids, owner))
        ids, owner, scores, state = ids[order], owner[order], scores[order], np.minimum(state[order] * 2, 2)
        kept = _best(owner, ids, scores, POOL)
        ids, owner, scores, state = ids[kept], owner[kept], scores[kept], state[kept]
        fresh = np.flatnonzero(state == 0)
        first = np.searchsorted(owner[fresh], owner[fresh])
        state[fresh[np.arange(len(fresh)) - first < WIDTH]] = 1
        yield _grouped(["query", "ids", "scores", "state"], batch.column("query").to_numpy()[owner], ids, scores, state)


def _opened(batches: Batches) -> Batches:
    for batch in batches:
        (ids, owner), (state, _) = _flat(batch.column("ids")), _flat(batch.column("state"))
        now = state == 1
        yield _grouped(["node", "queries"], ids[now], batch.column("query").to_numpy()[owner[now]])


def _met(batches: Batches) -> Batches:
    """The neighbours of opened nodes, each with the queries that meet it."""
    for batch in batches:
        pairs = [np.zeros((2, 0), np.int64)]
        for queries, ids in zip(batch.column("queries"), batch.column("ids")):
            q, n = (x.values.to_numpy() for x in (queries, ids))
            pairs.append(np.stack([np.repeat(n, len(q)), np.tile(q, len(n))]))
        node, query = np.concatenate(pairs, 1)
        kept = _best(node, query, np.zeros(len(node)), len(node))
        yield _grouped(["node", "queries"], node[kept], query[kept])


def _measured(shared) -> Callable[[Batches], Batches]:
    """Exact scores of nodes for the queries that met them, where they are good enough to remember."""
    def measured(batches: Batches) -> Batches:
        vectors, floors = shared.value
        for batch in batches:
            own = _matrix(batch.column("vector")).astype(float)
            query, row = _flat(batch.column("queries"))
            scores = np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", vectors[query[i : i + 65536]], own[row[i : i + 65536]]) for i in range(0, len(query), 65536))])
            kept = scores >= floors[query]
            query, ids, scores = query[kept], batch.column("node").to_numpy()[row[kept]], scores[kept]
            yield _grouped(["query", "ids", "scores", "state"], query, ids, scores, np.zeros(len(ids), np.int64))

    return measured


def search(graph: DataFrame, nodes: DataFrame, queries: pd.DataFrame, work: Work) -> DataFrame:
    """Walk the graph from each query's own node: ``query`` (its row number), ``ids`` and ``scores``, best first.

    ``queries`` has ``node`` and ``vector``, in blocks of at most QUERIES_AT_ONCE rows.
    """
    spark, fields = work.spark, "query long, ids array<long>, scores array<double>, state array<long>"
    vectors = np.frombuffer(b"".join(queries["vector"]), "<f4").reshape(len(queries), -1).astype(float)
    back = graph.select(F.col("node").alias("id"), F.explode("ids").alias("node")).groupBy("node", F.pmod(F.xxhash64("id"), F.lit(8)).alias("part"))
    links = work.table(graph.select("node", "ids").unionByName(back.agg(F.collect_list("id").alias("ids")).select("node", "ids")))
    start = [(i, [int(n)], [float(v @ v)], [1]) for i, (n, v) in enumerate(zip(queries["node"], vectors))]
    pools, floors = work.table(spark.createDataFrame(start, fields)), np.full(len(queries), -np.inf)
    together = lambda df, *columns: [F.flatten(F.collect_list(c)).alias(c) for c in columns]
    for _ in range(STEPS):
        shared = spark.sparkContext.broadcast((vectors, floors))
        opened = pools.mapInArrow(_opened, "node long, queries array<long>")
        opened = opened.groupBy("node").agg(*together(opened, "queries"))
        met = opened.join(links, "node").select("queries", "ids").mapInArrow(_met, "node long, queries array<long>")
        met = met.groupBy("node").agg(*together(met, "queries")).join(nodes.select("node", "vector"), "node")
        found = pools.unionByName(met.mapInArrow(_measured(shared), fields))
        before, pools = pools, work.table(found.groupBy("query").agg(*together(found, "ids", "scores", "state")).mapInArrow(_pooled, fields))
        work.drop(before)
        least = pools.where(F.size("ids") >= POOL).select("query", F.array_min("scores").alias("least")).toPandas()
        floors = floors.copy()
        floors[least["query"].to_numpy(int)] = least["least"].to_numpy(float)
        if pools.where(F.array_contains("state", 1)).isEmpty():
            break
    return pools.select("query", "ids", "scores")


def nearest(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The ``k`` nearest other rows of each query row: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; the SQL condition ``is_query`` picks the queries.
    Ties go to the smaller ``vec_id``.  Equal vectors are one node of the graph, and only the ``k + 1``
    smallest ids of each can be among the nearest.  Rows whose vector is null, zero or of another length than most,
    or holds a null or non-finite number, take no part.
    """
    work = Work(vectors.sparkSession, "neighbours")
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("embedding")).where(
        "vec_id IS NOT NULL AND exists(embedding, x -> x <> 0) AND forall(embedding, x -> x IS NOT NULL AND abs(x) < float('inf'))")
    usual = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    none = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if usual is None:
        return none
    rows = work.table(usable.where(F.size("embedding") == usual["size"]))

    def packed(batches: Batches) -> Batches:
        for batch in batches:
            flat = batch.column("embedding").flatten().to_numpy().reshape(batch.num_rows, -1)
            columns = [pa.array([v.tobytes() for v in flat.astype(kind)], pa.binary()) for kind in ("<f4", "<f2")]
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("embedding"), *columns], ["node", "embedding", "vector", "half"])

    first = rows.groupBy("embedding").agg(F.min("vec_id").alias("node")).select("node", "embedding")
    nodes = work.table(first.mapInArrow(packed, "node long, embedding array<float>, vector binary, half binary"))
    members = work.table(rows.join(nodes.select("embedding", "node"), "embedding").select("vec_id", "node"))
    copies = work.table(members.withColumn("n", F.expr("row_number() OVER (PARTITION BY node ORDER BY vec_id)")).where(F.col("n") <= k + 1).drop("n"))
    graph = build_graph(nodes, work)
    asked = work.table(members.where(is_query).select(F.col("vec_id").alias("query_id"), "node"))
    sought = work.table(asked.select("node").distinct().join(nodes.select("node", "vector"), "node"))
    blocks, results = 1 + sought.count() // QUERIES_AT_ONCE, [none]
    for block in range(blocks):
        queries = sought.where(F.pmod(F.xxhash64("node"), F.lit(blocks)) == block).toPandas()
        if queries.empty:
            continue
        numbers = work.spark.createDataFrame([(i, int(n)) for i, n in enumerate(queries["node"])], "query long, asked long")
        best = search(graph, nodes, queries, work).select("query", F.explode(F.slice(F.arrays_zip("ids", "scores"), 1, 2 * k)).alias("found"))
        found = best.select("query", F.col("found.ids").alias("node"), F.col("found.scores").alias("score")).join(numbers, "query").join(copies, "node")
        pairs = found.select("asked", "vec_id", "score").join(asked.withColumnRenamed("node", "asked"), "asked").where("vec_id <> query_id")
        ranked = pairs.withColumn("rank", F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"))
        results.append(ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id % 20 = 0")
