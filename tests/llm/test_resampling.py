"""Importance resampling against plain loops, on small made-up texts."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from creditlens.llm import resampling
from creditlens.llm.work import Work

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _buckets(text):
    words = WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))
    return [zlib.crc32(f.encode()) % 10000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def _plain(docs, target, percent, least_words):
    corpus, wanted = ([b for t in texts for b in _buckets(t)] for texts in ([t for _, t in docs], target))
    s, t = np.bincount(corpus, minlength=10000), np.bincount(wanted, minlength=10000)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (len(corpus) + 10000) / ((s[b] + 1) * (len(wanted) + 10000)))) for b in range(10000)]
    rows = []
    for doc, text in docs:
        own = _buckets(text)
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        rows.append((doc, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((-score, doc) for doc, n, _, score in rows if n >= 2 * least_words - 1)
    ranks = {doc: i + 1 for i, (_, doc) in enumerate(able[: percent * len(able) // 100])}
    return {(*r, ranks.get(r[0])) for r in rows}


def test_scores_and_ranks_equal_plain_loops(spark):
    rng = random.Random(4)
    words = ["alpha", "Beta", "GAMMA", "delta9", "été", "Äpfel", "x" * 40, "ß", "数据", "of", "a"]
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(300)]
    texts += ["", None, "...", "one", "tail é", "y" * 5000 + " end", "of a " * 30000]
    docs = [(i * 7919 - 500000, t) for i, t in enumerate(texts)]
    target = ["alpha beta gamma", "été of a", None, ""]
    rows = spark.createDataFrame([(*d, 1, "r") for d in docs], "doc_id long, text string, score int, rank string").repartition(5)
    got = resampling.resample(rows, spark.createDataFrame([(t,) for t in target], "text string"), percent=40, least_words=10)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {tuple(r) for r in got.collect()} == _plain(docs, target, 40, 10)


def test_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).isEmpty()
    text = "word " * 30
    rows = spark.createDataFrame([(None, text), (5, text), (5, text), (6, None)], "doc_id long, text string")
    got = resampling.resample(rows, none, percent=100).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0, r.n_features) for r in got) == [(0, 0, 59), (5, 1, 59), (5, 2, 59), (6, 0, 0)]


def test_radix_sort_orders_whole_long_keys(spark):
    rng = random.Random(1)
    keys = [(rng.choice([0, 3, 1 << 40]), rng.getrandbits(62)) for _ in range(3000)]
    rows = spark.createDataFrame(keys, "major long, minor long").repartition(7)
    ranked = resampling.radix_ranks(rows, ["major", "minor"], Work(spark, "test")).orderBy("position").collect()
    assert [(r.major, r.minor) for r in ranked] == sorted(keys) and [r.position for r in ranked] == list(range(3000))
    assert resampling.radix_ranks(rows.limit(0), ["major"], Work(spark, "test")).agg(F.count("position")).first()[0] == 0
