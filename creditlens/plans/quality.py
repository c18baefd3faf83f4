"""Input checks, edge-case counts and the approximate coverage report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens import schemas
from creditlens.functions.aggregates import count_rows, sum_or_zero
from creditlens.functions.columns import dump_text, percent_rounded
from creditlens.operators.relational import join_lookup, union_by_name
from creditlens.plans.catalog import known_for_tokens
from creditlens.plans.profiles import by_person

# Id shapes the joins rely on: a lower-case prefix and seven or more ASCII digits,
# nothing else (anchored at both ends of the whole text).
PERSON_ID = r"\Anm[0-9]{7,}\z"
TITLE_ID = r"\Att[0-9]{7,}\z"
YEAR = r"\A[0-9]{4}\z"


def _bad_ids(df: DataFrame, source: str, column: str, pattern: str) -> DataFrame:
    ok = F.coalesce(F.col(column).rlike(pattern), F.lit(False))
    first = df.columns[0]
    return df.where(~ok).select(
        F.lit(source).alias("source"),
        F.col(first).alias("id"),
        F.lit("bad_id").alias("problem"),
        F.col(column).alias("value"),
    )


def input_problems(
    name_basics: DataFrame, title_basics: DataFrame, wd_people: DataFrame, wd_films: DataFrame
) -> DataFrame:
    """One row per offending input row and problem (``bad_id`` or ``bad_year``), repeats included."""
    read_year = dump_text("startYear")
    year_ok = read_year.isNull() | (read_year == F.lit(schemas.MISSING)) | read_year.rlike(YEAR)
    bad_years = title_basics.where(~year_ok).select(
        F.lit("title_basics").alias("source"),
        F.col("tconst").alias("id"),
        F.lit("bad_year").alias("problem"),
        F.col("startYear").alias("value"),
    )
    return (
        _bad_ids(name_basics, "name_basics", "nconst", PERSON_ID)
        .unionByName(_bad_ids(title_basics, "title_basics", "tconst", TITLE_ID))
        .unionByName(bad_years)
        .unionByName(_bad_ids(wd_people, "wd_people", "imdb", PERSON_ID))
        .unionByName(_bad_ids(wd_films, "wd_films", "imdb", TITLE_ID))
    )


def edge_case_profile(people: DataFrame, titles: DataFrame, wd_people: DataFrame) -> DataFrame:
    """Counts of the irregular cases behind the reports' edge behaviour, one row per measure.

    Credits meet their titles once, and links are grouped once; all measures are sums
    over these two.
    """
    listed = titles.select("tconst", "iType", "iYear").withColumn("listed", F.lit(True))
    credits = by_person(join_lookup(known_for_tokens(people), listed, "tconst"))
    in_segment = F.coalesce(F.col("iType").isin(list(schemas.SEGMENT_KINDS)), F.lit(False))
    by_credit = credits.groupBy("nconst").agg(
        F.count_if(F.col("listed").isNull()).alias("unmatched"),
        F.count_if(F.col("listed").isNotNull() & ~in_segment).alias("no_segment"),
        F.min("iYear").alias("first_year"),
    ).agg(
        sum_or_zero("unmatched").alias("credits_unmatched_title"),
        sum_or_zero("no_segment").alias("credits_no_segment"),
        F.count_if(F.col("first_year").isNull()).alias("people_without_years"),
    )
    by_field = people.agg(F.count_if(F.col("primaryProfession").isNull()).alias("null_professions"))
    pairs = wd_people.groupBy("imdb", "QID").agg(count_rows().alias("rows"))
    by_link = pairs.groupBy("imdb").agg(F.count("QID").alias("qids"), F.count_if(F.col("rows") > 1).alias("repeated")).agg(
        F.count_if(F.col("qids") >= 2).alias("people_several_qids"),
        sum_or_zero("repeated").alias("repeated_person_qid_pairs"),
    )
    return union_by_name(*[t.unpivot([], t.columns, "metric", "value") for t in (by_credit, by_field, by_link)])


def profession_coverage_approx(professions: DataFrame, log_size: int = 14) -> DataFrame:
    """Profession coverage with the linked-people count estimated by a theta sketch.

    ``n`` is exact.  A sketch keeps up to ``2 ** log_size`` hashes per group: smaller
    counts are exact, larger ones within about 1%.  Sketches merge map-side, so one
    pass suffices and its cost does not grow with the largest group.
    """
    linked = F.when(F.col("QID").isNotNull(), F.col("nconst"))
    out = professions.groupBy("knownForProfession").agg(
        count_rows().alias("n"), F.theta_sketch_estimate(F.theta_sketch_agg(linked, log_size)).alias("nQID")
    )
    return out.select("knownForProfession", "n", "nQID", percent_rounded("nQID", "n").alias("per_nQID"))
