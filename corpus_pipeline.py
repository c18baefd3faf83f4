"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir), works on all that the stage before it kept
and returns a DataFrame; all but the last return the columns of ``documents``.

Documents with a null or empty text pass every filter, but those with equal empty texts count as copies.
Equal rows stay together: a filter keeps or drops all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import decontamination, near_duplicates, packing, passages, toxicity
from creditlens.llm.work import Work


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that a classifier fitted on the labelled ones finds unlikely to be toxic, and all without text."""
    model = toxicity.learn(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = docs.withColumn("__toxicity", toxicity.toxicity(model, "text", spark))
    return scored.where("__toxicity < 0.5 OR text IS NULL OR text = ''").drop("__toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take passages out of all documents but the first that has them."""
    return passages.cut_passages(docs, passages.find_passages(docs)).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that contain no benchmark item."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences: a row per piece, with its token ids."""
    return packing.pack_words(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing what each stage returns."""
    work = Work(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = work.table(stage(spark, docs, tables_dir))
    return docs
