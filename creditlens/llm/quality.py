"""Quality score of texts: a convolutional network over their bytes, written in numpy.

Learned filters slide over overlapping chunks of bytes that together cover the
whole text.  Each filter keeps its strongest response anywhere in the text, and
these maxima combine into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.samples import fold, labelled_texts
from creditlens.llm.words import slices

#: A chunk is PARTS steps of STEP bytes; the next chunk starts one step later.
STEP, PARTS = 4, 4
#: Numbers that stand for a byte, and learned filters.
DEPTH, FILTERS = 8, 48
#: Steps that are looked at together when texts are scored.
STRETCH = 1 << 16


class Network(NamedTuple):
    """Byte vectors, filters by chunk position, filter offsets, and weights and offset of the output."""

    bytes: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    out: np.ndarray
    bias: np.ndarray


def _laid_out(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes, each text padded with zeros to whole chunks, and their first steps."""
    data = [t.encode("utf-8", "surrogatepass") for t in texts]
    steps = np.array([-(-len(d) // STEP) + PARTS for d in data])
    flat = b"".join(d.ljust(n * STEP, b"\0") for d, n in zip(data, steps))
    return np.frombuffer(flat, np.uint8), np.concatenate([[0], np.cumsum(steps)])


def _responses(net: Network, flat: np.ndarray) -> np.ndarray:
    """Each filter's response to the chunk that starts at each step."""
    blocks = net.bytes[flat].reshape(-1, STEP * DEPTH)
    parts = blocks @ net.filters.reshape(PARTS, STEP * DEPTH, FILTERS).transpose(1, 0, 2).reshape(STEP * DEPTH, -1)
    total = parts[: len(blocks) - PARTS + 1, :FILTERS].copy()
    for k in range(1, PARTS):
        total += parts[k : k + len(total), k * FILTERS : (k + 1) * FILTERS]
    return total


def _strongest(net: Network, flat: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each filter's strongest response within each text.

    Stretches of bounded size keep a running maximum, so one very long text needs no more memory than many short ones.
    """
    best = np.full((len(first) - 1, FILTERS), -np.inf, np.float32)
    for lo in range(0, int(first[-1]) - PARTS + 1, STRETCH):
        responses = _responses(net, flat[lo * STEP : (lo + STRETCH + PARTS - 1) * STEP])
        starts = lo + np.arange(len(responses))
        owner = np.searchsorted(first, starts, side="right") - 1
        responses[starts + PARTS > first[owner + 1]] = -np.inf  # these reach into the next text
        begins = np.flatnonzero(np.diff(owner, prepend=-1))
        texts = owner[begins]
        best[texts] = np.maximum(best[texts], np.maximum.reduceat(responses, begins, axis=0))
    return best


def _probability(net: Network, strongest: np.ndarray) -> np.ndarray:
    z = np.maximum(strongest + net.offsets, 0) @ net.out + net.bias[0]
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def score(net: Network, texts: list[str]) -> np.ndarray:
    """Probability that each text is of good quality."""
    found = [np.zeros(0)]
    for lo, hi in slices(texts, 1 << 18):
        flat, first = _laid_out(texts[lo:hi])
        found.append(_probability(net, _strongest(net, flat, first)))
    return np.concatenate(found)


def fit(texts: list[str], labels: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 4e-3, seed: int = 7) -> Network:
    """Learn from texts and their 0/1 labels; without both classes every text gets their share of ones."""
    y, rng = np.asarray(labels, np.float32), np.random.default_rng(seed)
    shapes = [(256, DEPTH), (PARTS * STEP * DEPTH, FILTERS), (FILTERS,), (FILTERS,), (1,)]
    scales = [0.5, (PARTS * STEP * DEPTH) ** -0.5, 0, FILTERS**-0.5, 0]
    weights = [(rng.standard_normal(s) * k).astype(np.float32) for s, k in zip(shapes, scales)]
    if not len(y) or y.min() == y.max():
        weights[3][:], weights[4][:] = 0, 9 * (2 * y.mean() - 1) if len(y) else 0
        return Network(*weights)
    first_moment, second_moment = ([np.zeros_like(w) for w in weights] for _ in range(2))
    count, steps = 0, epochs * -(-len(y) // batch)
    chunk = np.arange(PARTS * STEP)
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(y), batch):
            rows, count, net = order[at : at + batch], count + 1, Network(*weights)
            flat, first = _laid_out([texts[i] for i in rows])
            responses = _responses(net, flat)
            # Only the chunk with a filter's maximum passes the error back to it.
            best = np.stack([lo + responses[lo : hi - PARTS + 1].argmax(0) for lo, hi in zip(first[:-1], first[1:])])
            strongest = np.take_along_axis(responses, best, 0)
            active = np.maximum(strongest + net.offsets, 0)
            error = (_probability(net, strongest) - y[rows]) / len(rows)
            back = error[:, None] * net.out * (active > 0)
            seen = flat[best[:, :, None] * STEP + chunk]
            inputs = net.bytes[seen].reshape(*best.shape, -1)
            to_bytes = np.zeros((256, DEPTH), np.float32)
            np.add.at(to_bytes, seen, (back[:, :, None] * net.filters.T).reshape(*seen.shape, DEPTH))
            gradients = [to_bytes, np.einsum("df,dfx->xf", back, inputs), back.sum(0), error @ active, error.sum(keepdims=True)]
            pace = rate * min(1, 2 * (1 - count / (steps + 1)))
            for w, g, m, v in zip(weights, gradients, first_moment, second_moment):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= pace * (m / (1 - 0.9**count)) / (np.sqrt(v / (1 - 0.99**count)) + 1e-8)
    return Network(*weights)


def quality(net: Network, text: str, spark: SparkSession) -> Column:
    """The score of the whole text in column ``text``; a null text scores as an empty one."""
    shared = spark.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(score(shared.value, part.fillna("").tolist()), dtype=float)

    return scored(F.col(text))


def learn(documents: DataFrame, labels: DataFrame, per_class: int = 1500) -> Network:
    """Fit on at most ``per_class`` documents of each quality, named by ``labels.quality``.

    Texts over 10,000 characters are scored like all others but not learnt from.
    """
    sample = labelled_texts(documents, labels, "quality", per_class, max_chars=10_000)
    return fit(sample["text"].tolist(), sample["y"].to_numpy())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality; a fifth of the documents is held out of training."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    net = learn(documents, labels.where(fold("doc_id", 5) != 0))
    scored = documents.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), quality(net, "text", spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
