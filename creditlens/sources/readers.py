"""Readers: Parquet tables, dump text files, link tables, folder trees and CSV.

Inputs are read by declared schemas (no inference pass) and by column name.
Readers stay lazy; filters and projections applied later reach the Parquet
scan as pushed filters and a pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens import schemas
from creditlens.functions.columns import dump_text
from creditlens.sources import storage

# A null marker that never occurs in a written report (the NUL character).
_NEVER = "\u0000"


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """One Parquet table as stored; with ``schema``, only those columns, by name."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Input table ``name`` from a folder of ``<name>.parquet`` tables, by its declared schema."""
    return scan_parquet(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", schemas.INPUT_SCHEMAS[name])


def as_dump_read(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Apply the dump reader's field rules to the string ``columns`` (default: all).

    See ``functions.columns.dump_text``: trim, then empty or ``NA`` is NULL,
    ``\\N`` kept.
    """
    names = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: dump_text(c) for c in names})


def scan_tsv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """A tab-separated dump with a header line, every field as text.

    Quoting and escaping are off, so a field that starts with an unclosed
    double quote is taken literally and the later columns stay in place.  Fields
    then follow the dump reader's rules (``as_dump_read``).  Columns are
    matched by header name.  A gzip file is unpacked by one task, which deals its
    rows to many tasks for the field rules and all later steps.  To read a dump
    several times, convert it to Parquet once.
    """
    raw = (
        spark.read.option("header", True)
        .option("sep", "\t")
        .option("quote", "")
        .option("escape", "\u0000")
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("multiLine", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    names = columns or raw.columns
    fields = raw.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in names])
    return as_dump_read(fields.repartition(*[F.col(f"`{c}`") for c in names]))


def scan_crosswalk(spark: SparkSession, path: str, order: str = "ord") -> DataFrame:
    """Link pairs ``(imdb, QID, ord)`` in stored order (ascending ``order``)."""
    links = scan_parquet(spark, path, schemas.LINKS)
    return links.select("imdb", "QID", order).orderBy(order)


def scan_parquet_tree(spark: SparkSession, root: str, schema: T.StructType = schemas.CREDITS) -> DataFrame:
    """Every Parquet file under ``root``, at any depth, as one table by column name.

    The declared schema is applied to each file: a column a file lacks reads as
    NULL, and narrower stored types (a 32-bit integer year) are widened to the
    declared type by the Parquet reader.
    """
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.parquet")
        .parquet(root)
    )


def scan_by_file(
    spark: SparkSession,
    root: str,
    schema: T.StructType = schemas.CREDITS,
    file_column: str = "batch",
) -> DataFrame:
    """The tree of ``scan_parquet_tree`` with each row's file name (no folders) in ``file_column``."""
    # Spark reports the name URL-encoded, except that a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return scan_parquet_tree(spark, root, schema).withColumn(file_column, name)


def file_names(spark: SparkSession, root: str, pattern: str = "*.parquet", file_column: str = "batch") -> DataFrame:
    """One row per data file under ``root``, so that empty files still form a group."""
    names = sorted({p.rsplit("/", 1)[-1] for p in storage.list_files(spark, root, pattern)})
    return spark.createDataFrame([(n,) for n in names], T.StructType([T.StructField(file_column, T.StringType())]))


def scan_csv(spark: SparkSession, path: str, null_text: str = "NA") -> DataFrame:
    """A published CSV report read back as text rows, in file order.

    The header names the columns; every column is text; a field that is exactly
    ``NA`` is NULL; an empty field is empty text; quoted fields lose their
    quotes and doubled inner quotes become one.

    Spark's CSV parser returns NULL for an unquoted empty field whatever the
    options, so the file is read with a null marker that never occurs (so that
    only empty fields come back NULL) and the two cases are mapped afterwards.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("nullValue", _NEVER)
        .option("emptyValue", "")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    cols = raw.columns
    fields = {
        c: F.when(F.col(c).isNull(), F.lit("")).when(F.col(c) == F.lit(null_text), F.lit(None)).otherwise(F.col(c))
        for c in cols
    }
    ordered = raw.withColumns(fields).withColumn("_file", F.col("_metadata.file_path"))
    ordered = ordered.withColumn("_pos", F.monotonically_increasing_id())
    return ordered.orderBy("_file", "_pos").select(*cols)
