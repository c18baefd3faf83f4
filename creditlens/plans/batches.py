"""Queries over exported credit batches (one row per person and title, one file per batch).

The hot title holds about a tenth of all rows and a few people several percent.
Every aggregate here is decomposable: Spark computes partial results map-side,
and distinct counts are planned as two-level aggregates whose first level is
keyed on ``(group, value)``, so no hot group is ever gathered raw in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens import schemas
from creditlens.functions.aggregates import (
    count_distinct,
    count_distinct_where,
    count_distinct_with_null,
    count_rows,
    sum_or_null,
    sum_or_zero,
)
from creditlens.functions.columns import bucket_floor, infinite_to_null
from creditlens.operators.relational import agg_with_subtotals, filter_not_null, join_left, join_lookup, pivot_prefixed
from creditlens.plans.profiles import profile_flags


def spread(credits: DataFrame) -> DataFrame:
    """Credits dealt over the shuffle's partitions by person and title.

    Distinct counts keep a task's values in memory before the first exchange.  Tasks
    that read large files whole would hold many; dealt out, each holds a small share.
    """
    return credits.repartition("nconst", "tconst")


def title_popularity(credits: DataFrame) -> DataFrame:
    """Per title, the number of credit rows ``n`` (repeats and second copies counted)."""
    return credits.groupBy("tconst").agg(count_rows().alias("n"))


def title_headcount(credits: DataFrame) -> DataFrame:
    """Per title, the number of distinct people credited."""
    return credits.groupBy("tconst").agg(count_distinct("nconst").alias("people"))


def kinds_per_batch(credits: DataFrame) -> DataFrame:
    """Per batch, distinct title kinds, a missing kind counting as one kind."""
    return credits.groupBy("batch").agg(count_distinct_with_null("iType").alias("kinds"))


def linked_people_per_batch(credits: DataFrame) -> DataFrame:
    """Per batch, distinct people with a credit on a title that has a QID (0 if none)."""
    return credits.groupBy("batch").agg(
        count_distinct_where("nconst", F.col("QID").isNotNull()).alias("linked_people")
    )


def year_range(credits: DataFrame) -> DataFrame:
    """Per person over all batches, the least and greatest credit year (NULL if none)."""
    y = F.col("iYear").cast("int")
    return credits.groupBy("nconst").agg(F.min(y).alias("min_year"), F.max(y).alias("max_year"))


def adult_rows_or_zero(credits: DataFrame) -> DataFrame:
    """Per title, the sum of adult flags; 0 when every flag is NULL."""
    return credits.groupBy("tconst").agg(sum_or_zero("isAdult").alias("adult_rows"))


def adult_rows(credits: DataFrame) -> DataFrame:
    """Per title, the sum of adult flags; NULL when every flag is NULL."""
    return credits.groupBy("tconst").agg(sum_or_null("isAdult").alias("adult_rows"))


def kind_subtotals(credits: DataFrame) -> DataFrame:
    """Rows and people per batch and kind, plus one subtotal row per batch (no grand total)."""
    out = agg_with_subtotals(
        spread(credits.select("batch", "iType", "nconst", "tconst")),
        ["batch", "iType"],
        ["batch"],
        [count_rows().alias("n"), count_distinct("nconst").alias("people")],
        flag="subtotal",
    )
    return out.select("batch", "iType", "subtotal", "n", "people")


def credits_with_year(credits: DataFrame) -> DataFrame:
    """Credit rows that carry a year."""
    return filter_not_null(credits, "iYear")


def decades_per_batch(credits: DataFrame, decades: Sequence[int] = schemas.DEFAULT_DECADES) -> DataFrame:
    """Per batch, credit rows per decade as one wide row (empty cells NULL)."""
    return pivot_prefixed(credits, ["batch"], bucket_floor("iYear"), list(decades), "decade_")


def credits_with_title_qid(credits: DataFrame, title_xwalk: DataFrame) -> DataFrame:
    """Every credit row with its title's collapsed QID, NULL for unlinked titles.

    ``join_lookup`` lets Spark spread a hot title's rows over several tasks.
    """
    lookup = title_xwalk.select("tconst", F.col("QID").alias("title_QID"))
    joined = join_lookup(credits.select("batch", "nconst", "tconst"), lookup, "tconst")
    return joined.select("batch", "nconst", "tconst", "title_QID")


def batch_rollup(credits: DataFrame, batch: str = "batch") -> DataFrame:
    """Per batch and person: distinct titles, distinct QID texts and the year range.

    Titles and QIDs are each made distinct on their own and then counted together.  Two distinct
    counts in one aggregate would first copy every credit once for each of them.
    """
    year = F.col("iYear").cast("int")
    titles = spread(credits.select(batch, "nconst", "tconst", "iYear")).groupBy(batch, "nconst", "tconst").agg(
        F.min(year).alias("first"), F.max(year).alias("last")
    )
    qids = filter_not_null(credits, "QID").select(batch, "nconst", "QID").repartition("nconst", "QID").distinct()
    return titles.unionByName(qids, allowMissingColumns=True).groupBy(batch, "nconst").agg(
        F.count("tconst").alias("content"),
        F.count("QID").alias("contentQID"),
        F.min("first").alias("minReleaseYear"),
        F.max("last").alias("maxReleaseYear"),
    )


def finite_year_range(rollup: DataFrame) -> DataFrame:
    """A rollup whose year range was stored with infinities, made integer with NULLs."""
    return rollup.select(
        "batch",
        "nconst",
        infinite_to_null("minReleaseYear").cast("int").alias("minReleaseYear"),
        infinite_to_null("maxReleaseYear").cast("int").alias("maxReleaseYear"),
    )


def file_stats(rows: DataFrame, files: DataFrame, file_column: str = "batch") -> DataFrame:
    """Per file: stored rows and distinct people; files without rows give 0 and 0."""
    counts = rows.groupBy(file_column).agg(count_rows().alias("rows"), count_distinct("nconst").alias("people"))
    joined = join_left(files, counts, file_column)
    return joined.select(
        file_column,
        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
        F.coalesce("people", F.lit(0).cast("long")).alias("people"),
    )


def export_profiles(credits: DataFrame) -> DataFrame:
    """One profile per person over all credit files, repeated credits counted once.

    ``iYears`` has the least known year of each distinct title, ``NA`` last.  Titles are
    counted per year before a person's years are gathered, so no task holds the
    credits of a prolific person, only their distinct years.
    """
    titles = credits.groupBy("nconst", "tconst").agg(F.min("iYear").cast("int").alias("year"))
    years = titles.groupBy("nconst", "year").agg(count_rows().alias("n"))
    label = F.struct(F.col("year").isNull().alias("unknown"), F.col("year"), F.col("n"))
    texts = F.transform(
        F.array_sort(F.collect_list(label)),
        lambda y: F.array_repeat(F.coalesce(y["year"].cast("string"), F.lit("NA")), y["n"].cast("int")),
    )
    listed = years.groupBy("nconst").agg(F.sum("n").alias("content"), F.array_join(F.flatten(texts), ",").alias("iYears"))
    year = F.col("iYear").cast("int")
    measured = credits.groupBy("nconst").agg(
        count_distinct("QID").alias("contentQID"), F.min(year).alias("minReleaseYear"), F.max(year).alias("maxReleaseYear"), *profile_flags()
    )
    return listed.join(measured, "nconst").select(
        "nconst", "content", "contentQID", "minReleaseYear", "maxReleaseYear", "iYears", *schemas.FLAG_COLUMNS
    )
