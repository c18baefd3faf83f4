"""Where links to the knowledge base are missing: repaired links, coverage over time and
by title kind, the genres of each profession, and a worklist for editors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.aggregates import count_distinct, count_rows
from creditlens.functions.columns import bucket_floor, label_as_text, percent_rounded
from creditlens.operators.relational import (
    agg_with_subtotals,
    distinct_rows,
    explode_delimited,
    join_anti,
    join_left,
    join_lookup,
    join_matched,
    join_null_safe,
)
from creditlens.plans.catalog import known_for_tokens
from creditlens.plans.reports import SUMMARY
from creditlens.sources.readers import as_dump_read


def repaired_id(column: str = "imdb") -> Column:
    """A link's id in lower case, without white space at either end."""
    return F.lower(F.regexp_replace(column, r"(?U)\A\s+|\s+\z", ""))


def repaired_links(links: DataFrame, known_ids: DataFrame, source: str) -> DataFrame:
    """One row per repaired id and QID: ``source, id, QID, ord, fetched_at, repaired, known``.

    ``ord`` and ``fetched_at`` are those of the link's earliest row.  ``repaired`` tells
    that no row held the id in repaired form; ``known`` that ``known_ids`` (one column) has it.
    """
    stored = F.coalesce(F.col("imdb") == F.col("id"), F.lit(False))
    merged = links.withColumn("id", repaired_id()).groupBy("id", "QID").agg(
        F.min(F.struct("ord", "fetched_at")).alias("first"), (~F.bool_or(stored)).alias("repaired")
    )
    ids = known_ids.toDF("id").distinct().withColumn("known", F.lit(True))
    return join_left(merged, ids, "id").select(
        F.lit(source).alias("source"), "id", "QID", "first.ord", "first.fetched_at", "repaired",
        F.coalesce("known", F.lit(False)).alias("known"),
    )


def coverage_history(professions: DataFrame, wd_people: DataFrame) -> DataFrame:
    """Per profession and calendar month (UTC), the people linked by the month's end.

    Every month from the first to the last fetch has a row.  One aggregate finds the
    people first linked in each month; the rest works on these few rows.
    """
    day = F.floor(F.unix_micros("fetched_at") / F.lit(86_400_000_000)).cast("int")  # UTC in any session time zone
    month = F.trunc(F.date_from_unix_date(day), "month")
    months = wd_people.select("imdb", month.alias("month"))
    since = months.groupBy(F.col("imdb").alias("nconst")).agg(F.min("month").alias("month"))
    first_linked = join_left(professions.select("nconst", "knownForProfession"), since, "nconst")
    counted = first_linked.groupBy("knownForProfession", "month").agg(count_rows().alias("n"), count_distinct("nconst").alias("new"))
    added = F.collect_list(F.when(F.col("month").isNotNull(), F.struct("month", "new")))
    span = months.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    calendar = F.sequence(span.select("first").scalar(), span.select("last").scalar(), F.expr("INTERVAL 1 MONTH"))
    rows = counted.groupBy("knownForProfession").agg(F.sum("n").alias("n"), F.map_from_entries(added).alias("added"))
    rows = rows.withColumn("month", F.explode(calendar))
    rows = rows.withColumn("newQID", F.coalesce(F.try_element_at("added", "month"), F.lit(0).cast("long")))
    so_far = Window.partitionBy("knownForProfession").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("nQID", F.sum("newQID").over(so_far))
    return rows.select("knownForProfession", "month", "n", "nQID", "newQID", percent_rounded("nQID", "n").alias("per_nQID"))


def title_coverage(titles: DataFrame, people: DataFrame) -> DataFrame:
    """Per title kind and decade, and per kind: titles, those somebody is known for, those with a QID."""
    listed = known_for_tokens(people).select("tconst").distinct().withColumn("listed", F.lit(1))
    rows = join_left(titles, listed, "tconst").withColumn("decade", label_as_text(bucket_floor("iYear")))
    measures = [count_rows().alias("titles"), F.count("listed").alias("known"), F.count("QID").alias("nQID")]
    report = agg_with_subtotals(rows, ["iType", "decade"], ["iType"], measures, flag="_summary")
    decade = F.when(F.col("_summary"), F.lit(SUMMARY)).otherwise(F.col("decade"))
    return report.select("iType", decade.alias("decade"), "titles", "known", "nQID", percent_rounded("nQID", "titles").alias("per_nQID"))


def profession_genres(professions: DataFrame, people: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Per profession and genre of its members' known-for titles: people, credits and share of credits.

    Credits are counted per person and genre before they meet the professions, so a
    person's titles are not repeated for each profession.
    """
    genres = as_dump_read(title_basics.select("tconst", "genres")).select("tconst", F.array_distinct(F.split("genres", ",")).alias("genres"))
    credits = known_for_tokens(people).distinct()
    by_genre = join_lookup(credits, genres, "tconst").select("nconst", F.explode_outer("genres").alias("genre"))
    by_genre = by_genre.groupBy("nconst", "genre").agg(count_rows().alias("credits"))
    members = distinct_rows(professions, "nconst", "knownForProfession")
    report = join_matched(members, by_genre, "nconst").groupBy("knownForProfession", "genre").agg(
        count_rows().alias("people"), F.sum("credits").alias("credits")
    )
    by_person = credits.groupBy("nconst").agg(count_rows().alias("all_credits"))
    totals = join_matched(members, by_person, "nconst").groupBy("knownForProfession").agg(F.sum("all_credits").alias("all_credits"))
    return join_null_safe(report, totals, ["knownForProfession"]).select(
        "knownForProfession", "genre", "people", "credits", percent_rounded("credits", "all_credits").alias("share")
    )


def missing_links(
    people: DataFrame, titles: DataFrame, names: DataFrame, links: DataFrame, credits: DataFrame, length: int = 100
) -> DataFrame:
    """The most credited people per profession and titles per kind that no link names.

    ``names`` holds ``id, name`` of people and titles, ``links`` all link rows.  Every
    category lists its first ``length`` entries by credits, ties by id.
    """
    pairs = credits.select("nconst", "tconst").distinct()
    linked = links.select(repaired_id().alias("id"))
    professions = explode_delimited(people.select("nconst", F.col("primaryProfession").alias("category")), "category").distinct()
    listed_people = join_matched(professions, pairs.groupBy("nconst").agg(count_rows().alias("credits")), "nconst")
    listed_titles = join_matched(titles.select("tconst", F.col("iType").alias("category")),
                                 pairs.groupBy("tconst").agg(count_rows().alias("credits")), "tconst")
    rows = listed_people.select(F.lit("person").alias("kind"), "category", F.col("nconst").alias("id"), "credits").unionByName(
        listed_titles.select(F.lit("title").alias("kind"), "category", F.col("tconst").alias("id"), "credits"))
    order = Window.partitionBy("kind", "category").orderBy(F.desc("credits"), "id")
    first = join_anti(rows, linked, "id").withColumn("place", F.row_number().over(order)).where(F.col("place") <= length)
    return join_left(first, names, "id").select("kind", "category", "place", "id", "name", "credits")
