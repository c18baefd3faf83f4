"""Language of texts from word frequencies, backing off to character n-grams for unknown words.

A word that the training texts contain counts by its log frequency in each
language.  For any other word the longest of its character n-grams that are
known decide, then shorter ones, down to single letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.samples import fold
from creditlens.llm.words import ngrams, slices, words_of

#: What a text without letters gets.
UNDETERMINED = "und"
#: N-gram lengths in the order they are tried.
BACKOFF = (5, 4, 3, 2, 1)


class Table(NamedTuple):
    """Sorted hashes, and for each the log frequency in every language less their mean."""

    keys: np.ndarray
    evidence: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The row of each key, and whether the table has it."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys


class Model(NamedTuple):
    languages: list[str]
    words: Table
    grams: dict[int, Table]


def _table(keys: np.ndarray, language: np.ndarray, languages: int, least: int) -> Table:
    """Frequencies of the keys that occur ``least`` times or more."""
    known, at, counts = np.unique(keys, return_inverse=True, return_counts=True)
    by = np.bincount(at * languages + language, minlength=len(known) * languages).reshape(-1, languages)
    logs = np.log(by + 0.5) - np.log(by.sum(0) + 0.5 * len(known))
    kept = counts >= least
    return Table(known[kept], (logs - logs.mean(1, keepdims=True))[kept].astype(np.float32))


def fit(texts: list[str], languages: list[str], least: int = 2) -> Model:
    """Count words and n-grams of texts in known languages."""
    names = sorted(set(languages))
    w = words_of(texts)
    language = np.repeat(np.array([names.index(x) for x in languages], np.int64), np.diff(w.offsets))
    grams = {}
    for n in BACKOFF:
        found, bounds = ngrams(w.letters, w.letter_offsets, n)
        grams[n] = _table(found, np.repeat(language, np.diff(bounds)), len(names), least)
    return Model(names, _table(w.hashes, language, len(names), least), grams)


def _unknown_words(model: Model, letters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Evidence of words by the longest known n-grams of each, averaged."""
    total = np.zeros((len(offsets) - 1, len(model.languages)), np.float32)
    left = np.arange(len(total))
    for n in BACKOFF:
        if not len(left):
            break
        found, bounds = ngrams(letters, offsets, n)
        at, known = model.grams[n].find(found)
        word = np.repeat(np.arange(len(left)), np.diff(bounds))[known]
        counts = np.bincount(word, minlength=len(left))
        for k in range(total.shape[1] if len(word) else 0):
            sums = np.bincount(word, weights=model.grams[n].evidence[at[known], k], minlength=len(left))
            total[left, k] = sums / np.maximum(counts, 1)
        missing = counts == 0
        sizes = np.diff(offsets)
        letters, left = letters[np.repeat(missing, sizes)], left[missing]
        offsets = np.concatenate([[0], np.cumsum(sizes[missing])])
    return total


def predict(model: Model, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its probability."""
    names, scores = [], [np.zeros(0)]
    for lo, hi in slices(texts):
        part = texts[lo:hi]
        w = words_of(part)
        at, known = model.words.find(w.hashes)
        evidence = np.zeros((len(at) + 1, len(model.languages)), np.float32)
        evidence[:-1][known] = model.words.evidence[at[known]]
        if not known.all():
            sizes = np.diff(w.letter_offsets)
            bounds = np.concatenate([[0], np.cumsum(sizes[~known])])
            evidence[:-1][~known] = _unknown_words(model, w.letters[np.repeat(~known, sizes)], bounds)
        sums = np.add.reduceat(evidence, w.offsets[:-1], axis=0, dtype=float)
        sums[np.diff(w.offsets) == 0] = 0
        odds = np.exp(sums - sums.max(1, keepdims=True))
        lettered = np.array([any(map(str.isalpha, t)) for t in part])
        best = odds.argmax(1)
        names += [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, lettered)]
        scores.append(np.where(lettered, odds.max(1) / odds.sum(1), 0.0))
    return names, np.concatenate(scores)


def language(model: Model, text: str, spark: SparkSession) -> Column:
    """Struct of ``lang_pred`` and ``score`` for the whole text in column ``text``.

    Texts that are null or have no letter get ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            names, scores = predict(shared.value, part.fillna("").tolist())
            yield pd.DataFrame({"lang_pred": pd.Series(names, dtype=object), "score": scores})

    return predicted(F.col(text))


def learn(documents: DataFrame, most_rows: int = 2500, per_language: int = 1000, max_chars: int = 5000) -> Model:
    """Fit on at most ``most_rows`` documents with known ``lang`` and at most ``max_chars`` characters.

    The languages take turns, so a rare one is learnt from as many documents as a common one, or from all that it has.
    None gives more than ``per_language``.  Up to 1,000 Spark keeps the first of each task before it shuffles, so a
    very common language moves few rows.
    """
    usable = documents.where("lang IS NOT NULL AND text <> ''").where(F.length("text") <= max_chars)
    # Drawn from ids alone, so only the sample's own texts reach Spark's driver; ``most_rows`` ids are safe to broadcast.
    turns = usable.select("doc_id", F.expr("row_number() OVER (PARTITION BY lang ORDER BY xxhash64(doc_id), doc_id)").alias("turn"))
    ids = turns.where(F.col("turn") <= per_language).orderBy("turn", F.xxhash64("doc_id"), "doc_id").limit(most_rows).select("doc_id").distinct()
    sample = usable.join(F.broadcast(ids), "doc_id").groupBy("doc_id").agg(F.min(F.struct("text", "lang")).alias("row")).select("row.*").toPandas()
    if sample.empty:
        return fit([""], [UNDETERMINED])
    return fit(sample["text"].tolist(), sample["lang"].tolist())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language; a third of the documents is held out of training."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn(documents.where(fold("doc_id", 3) != 1))
    found = documents.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), language(model, "text", spark).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
