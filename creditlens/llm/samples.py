"""Bounded training samples of labelled documents, drawn by hash so that they are the same on every run."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """A row's cross-validation fold: the CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int = 20_000) -> pd.DataFrame:
    """At most ``per_class`` distinct texts of label 0 and as many of label 1: columns ``text`` and ``y``.

    ``labels`` has ``doc_id`` and the 0/1 column ``label``.  Texts over ``max_chars``
    characters are not learnt from, so the sample fits in memory whatever the corpus holds.
    """
    # The sample is drawn from ids alone, so no text is shuffled but those of the sample.
    # It has 2 * per_class ids at most, which is safe to broadcast.
    known = labels.select("doc_id", F.col(label).cast("int").alias("y")).where("doc_id IS NOT NULL")
    texts = documents.select("doc_id", "text").where((F.length("text") <= max_chars) & (F.col("text") != ""))
    rows = known.join(texts.select("doc_id"), "doc_id")
    drawn = [rows.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)]
    ids = reduce(DataFrame.unionAll, drawn).distinct()
    found = texts.join(F.broadcast(ids), "doc_id").groupBy("doc_id", "y").agg(F.min("text").alias("text"))
    found = found.orderBy("y", F.xxhash64("doc_id"), "doc_id").select("text", "y").toPandas()
    return found.drop_duplicates("text", ignore_index=True)
