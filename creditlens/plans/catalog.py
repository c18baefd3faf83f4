"""The enriched catalog: crosswalks, people, titles, professions and credits.

Flow::

    wd_people -> people_crosswalk -> people_enriched -> person_professions -> profession_coverage
    wd_films  -> title_crosswalk  -> titles_enriched -> person_credits     -> unreferenced_titles

Ids are matched exactly as stored; the link tables are collapsed to one row per
id before any join, so a join never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.aggregates import collapse_distinct, count_distinct_where, count_rows
from creditlens.functions.columns import parse_number, percent_rounded
from creditlens.operators.relational import (
    explode_delimited,
    filter_equals,
    filter_not_sentinel,
    join_anti,
    join_left,
    join_lookup,
    join_matched,
    project_rename,
)
from creditlens.schemas import MISSING
from creditlens.sources.readers import as_dump_read

# Longer than a few joined QIDs, shorter than a digest.
LONGEST_SHORT_QID = 64

# Characters of long QID texts that one task adds to its credits.
TEXT_PER_PARTITION = 128_000_000


def people_crosswalk(wd_people: DataFrame) -> DataFrame:
    """``(nconst, QID)``: one row per person id with its distinct QIDs in first-seen order."""
    return collapse_distinct(wd_people, "imdb", "QID", "ord", out_key="nconst", out_value="QID")


def title_crosswalk(wd_films: DataFrame) -> DataFrame:
    """``(tconst, QID)``: one row per title id with its distinct QIDs in first-seen order."""
    return collapse_distinct(wd_films, "imdb", "QID", "ord", out_key="tconst", out_value="QID")


def ids_per_qid(links: DataFrame) -> DataFrame:
    """``(QID, imdb)``: one row per QID with the distinct ids linked to it, first-seen order."""
    return collapse_distinct(links, "QID", "imdb", "ord")


def shared_qids(links: DataFrame) -> DataFrame:
    """``(QID, imdb, ids)``: QIDs linked to more than one id, with those ids in first-seen order.

    One QID naming several people (or titles) is an ambiguous link: each of
    those ids carries the same QID into the reports, so the set is reviewed
    before publishing.  ``ids`` is the number of distinct ids.
    """
    collapsed = collapse_distinct(links, "QID", "imdb", "ord", count_as="ids")
    return collapsed.where(F.col("ids") > 1)


def people_enriched(name_basics: DataFrame, people_xwalk: DataFrame) -> DataFrame:
    """Every person as the dump reader reads them, with their collapsed QID or NULL."""
    people = as_dump_read(name_basics.select("nconst", "primaryName", "primaryProfession", "knownForTitles"))
    return join_left(people, people_xwalk, "nconst")


def titles_enriched(title_basics: DataFrame, title_xwalk: DataFrame) -> DataFrame:
    """Every title with kind, parsed start year, adult flag and collapsed QID or NULL."""
    titles = as_dump_read(title_basics.select("tconst", "titleType", "startYear", "isAdult"), ["tconst", "titleType", "startYear"])
    renamed = project_rename(
        titles,
        {"tconst": "tconst", "iType": "titleType", "iYear": parse_number("startYear"), "isAdult": "isAdult"},
    )
    return join_left(renamed, title_xwalk, "tconst")


def unknown_profession(people: DataFrame) -> DataFrame:
    """People whose profession field is exactly the missing marker."""
    return filter_equals(people, "primaryProfession", MISSING).select("nconst", "QID")


def person_professions(people: DataFrame) -> DataFrame:
    """A row per person and profession token; ``\\N``, NULL, repeats and empty tokens kept."""
    rows = people.select("nconst", "QID", F.col("primaryProfession").alias("knownForProfession"))
    return explode_delimited(rows, "knownForProfession")


def profession_coverage(professions: DataFrame) -> DataFrame:
    """Per profession: rows ``n``, distinct linked people ``nQID`` and their share ``per_nQID``.

    The distinct count is planned by Spark as a two-level aggregate keyed first
    on ``(profession, nconst)``, so a dominant profession is spread over many
    tasks before its final merge.
    """
    agg = professions.groupBy("knownForProfession").agg(
        count_rows().alias("n"),
        count_distinct_where("nconst", F.col("QID").isNotNull()).alias("nQID"),
    )
    return agg.withColumn("per_nQID", percent_rounded("nQID", "n"))


def known_for_tokens(people: DataFrame) -> DataFrame:
    """``(nconst, tconst)``: one row per listed known-for title of people who list any."""
    listing = filter_not_sentinel(people, "knownForTitles", MISSING).select(
        "nconst", F.col("knownForTitles").alias("tconst")
    )
    return explode_delimited(listing, "tconst")


def person_credits(people: DataFrame, titles: DataFrame) -> DataFrame:
    """A row per person and listed title with the title's kind, year, adult flag and QID.

    Titles absent from the catalog keep NULL attributes.  A title that many
    people list makes one join key hold a large share of rows, which
    ``join_lookup`` lets Spark spread over several tasks.
    """
    return join_lookup(known_for_tokens(people), titles, "tconst").select(
        "nconst", "tconst", "iType", "iYear", "isAdult", "QID"
    )


def _is_long(text: str) -> Column:
    return F.coalesce(F.length(text) > LONGEST_SHORT_QID, F.lit(False))


def with_short_qids(titles: DataFrame) -> DataFrame:
    """Titles with each long QID text replaced by its digest, for credits that are only counted or moved.

    A much linked title has a long text, and each of its many credits would carry a
    copy through every join and sort.  Digests differ as the texts do, so distinct counts stay the same.
    """
    digest = F.concat(F.lit("sha256:"), F.sha2("QID", 256))
    return titles.withColumn("QID", F.when(_is_long("QID"), digest).otherwise(F.col("QID")))


def with_full_qids(credits: DataFrame, titles: DataFrame) -> DataFrame:
    """Credits found with ``with_short_qids(titles)``, with the titles' QID texts as they were.

    Credits with long texts stay in partitions of their own.  Stored, they are files with
    few different texts, each of which Parquet then keeps once.  How many partitions depends on
    how much text they get, which their stored size does not show.
    """
    texts = titles.where(_is_long("QID")).select("QID", F.col("QID").alias("text"))
    texts = with_short_qids(texts).dropDuplicates(["QID"])
    linked = credits.where(_is_long("QID"))
    sizes = join_matched(linked.groupBy("QID").agg(count_rows().alias("n")), texts.select("QID", F.length("text").alias("length")), "QID")
    total = sizes.agg(F.sum(F.col("n") * F.col("length"))).first()[0] or 0
    dealt = linked.repartition(total // TEXT_PER_PARTITION + 1, "nconst", "tconst")
    restored = join_lookup(dealt, texts, "QID").withColumn("QID", F.col("text"))
    return credits.where(~_is_long("QID")).unionByName(restored.select(*credits.columns))


def unreferenced_titles(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """Titles that no credit names (an anti-join; NULL keys on the credit side hide nothing)."""
    return join_anti(titles, credits.select("tconst"), "tconst")
