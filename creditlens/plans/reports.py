"""Profession reports: who holds which profession, how many credits, in which
media and decades, and how many are linked to a QID.

A person counts under each distinct profession they list, so totals across
professions double-count.  Detail rows (per profession and credit count) and
Summary rows (per profession) come from one grouping-sets aggregate, so the
member table is read and shuffled once for both levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens import schemas
from creditlens.functions.aggregates import count_distinct, count_distinct_with_null, count_rows, sum_or_null, sum_or_zero
from creditlens.functions.columns import format_thousands, label_as_text
from creditlens.operators.relational import (
    agg_with_subtotals,
    derive_columns,
    distinct_rows,
    join_matched,
    join_null_safe,
    sort_nulls_last,
    union_by_name,
)
from creditlens.plans.profiles import decade_columns

SUMMARY = "Summary"

PROFILE_MEASURES = ("content", "contentQID", "minReleaseYear", "maxReleaseYear", *schemas.FLAG_COLUMNS, "QID")


def profession_members(professions: DataFrame, profile: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Distinct ``(nconst, knownForProfession)`` of credited people, with their profile measures.

    ``extra`` names further per-person columns of ``profile`` to carry, such as
    the decade cells of ``profiles.person_rollup``.

    A person's professions come from their own row, so the profession rows are
    partitioned by person once; the distinct and the join with the profile
    both run inside that partitioning instead of shuffling twice.
    """
    memberships = distinct_rows(professions.repartition("nconst"), "nconst", "knownForProfession")
    return join_matched(memberships, profile.select("nconst", *PROFILE_MEASURES, *extra), "nconst")


def member_measures(
    qid_null_counts: bool = False,
    year_names: tuple[str, str] = ("minReleaseYear", "maxReleaseYear"),
    qid_measure: Column | None = None,
) -> list[Column]:
    """Report measures over members, in column order.

    ``people`` is a plain row count: members are unique per person and
    profession, so it equals the distinct count without a second distinct
    aggregate.  ``in_wikidata`` counts distinct person QID texts, plus one for
    NULL when ``qid_null_counts``; ``qid_measure`` replaces that count.
    """
    qid = count_distinct_with_null("QID") if qid_null_counts else count_distinct("QID")
    qid = qid if qid_measure is None else qid_measure
    lo, hi = year_names
    return [
        count_rows().alias("people"),
        sum_or_zero("content").alias("credits"),
        qid.alias("in_wikidata"),
        F.min("minReleaseYear").alias(lo),
        F.max("maxReleaseYear").alias(hi),
        *[sum_or_zero(f).cast("int").alias(f) for f in schemas.FLAG_COLUMNS],
    ]


def profession_summary(members: DataFrame) -> DataFrame:
    """Per profession: members, credits, linked people, year range, flag counts."""
    return members.groupBy("knownForProfession").agg(*member_measures())


def profession_by_content(members: DataFrame) -> DataFrame:
    """Per profession and per-person credit count: the same measures."""
    return members.groupBy("knownForProfession", "content").agg(*member_measures())


def with_summary_label(summary: DataFrame) -> DataFrame:
    """The per-profession summary with the constant ``content`` label ``Summary``."""
    return derive_columns(summary, {"content": F.lit(SUMMARY)})


def content_as_text(by_content: DataFrame) -> DataFrame:
    """Detail rows with the credit count written as plain decimal text."""
    return derive_columns(by_content, {"content": label_as_text("content")})


def _report(
    members: DataFrame,
    measures: list[Column],
    extra: Sequence[Column] = (),
) -> DataFrame:
    rows = agg_with_subtotals(
        members, ["knownForProfession", "content"], ["knownForProfession"], [*measures, *extra], flag="_summary"
    )
    labelled = rows.withColumn(
        "content", F.when(F.col("_summary"), F.lit(SUMMARY)).otherwise(label_as_text("content"))
    ).drop("_summary")
    return labelled


def order_report(report: DataFrame) -> DataFrame:
    """Profession in byte order with NULL last, then content as text ('10' < '2' < 'Summary')."""
    return sort_nulls_last(report, "knownForProfession", "content")


def profession_report(members: DataFrame) -> DataFrame:
    """The published report: per-count detail rows and a Summary row per profession.

    ``in_wikidata`` also counts NULL as one value when a member lacks a QID.
    """
    measures = member_measures(qid_null_counts=True)
    report = _report(members, measures)
    names = [m for m in ("knownForProfession", "content", "people", "credits", "in_wikidata",
                         "minReleaseYear", "maxReleaseYear", *schemas.FLAG_COLUMNS)]
    return order_report(report.select(*names))


def profession_report_approx(members: DataFrame, log_size: int = 14) -> DataFrame:
    """``profession_report`` with ``in_wikidata`` estimated by a theta sketch, in the same single pass.

    A sketch keeps up to ``2 ** log_size`` hashes per row: smaller counts are exact, larger
    ones within about 1%.  Every other column is exact.
    """
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg("QID", log_size)) + F.coalesce(
        F.max(F.col("QID").isNull().cast("long")), F.lit(0).cast("long")
    )
    report = _report(members, member_measures(qid_measure=estimate))
    names = ["knownForProfession", "content", "people", "credits", "in_wikidata",
             "minReleaseYear", "maxReleaseYear", *schemas.FLAG_COLUMNS]
    return order_report(report.select(*names))


def members_with_decades(members: DataFrame, decades_wide: DataFrame | None) -> DataFrame:
    """Members with their person's decade cells (every credited person has a row).

    With ``decades_wide`` None the members already carry the cells (built
    from ``profiles.person_rollup``), and no join is needed.
    """
    return members if decades_wide is None else join_matched(members, decades_wide, "nconst")


def profession_decades(
    members: DataFrame, decades_wide: DataFrame | None = None, decades=schemas.DEFAULT_DECADES
) -> DataFrame:
    """Per profession, the members' credits per decade; all-NULL cells stay NULL."""
    cols = decade_columns(decades)
    return members_with_decades(members, decades_wide).groupBy("knownForProfession").agg(
        *[sum_or_null(c).alias(c) for c in cols]
    )


def profession_content_decades(
    members: DataFrame, decades_wide: DataFrame | None = None, decades=schemas.DEFAULT_DECADES
) -> DataFrame:
    """Per profession and credit count, the members' credits per decade."""
    cols = decade_columns(decades)
    return members_with_decades(members, decades_wide).groupBy("knownForProfession", "content").agg(
        *[sum_or_null(c).alias(c) for c in cols]
    )


def profession_decade_report(
    members: DataFrame, decades_wide: DataFrame | None = None, decades=schemas.DEFAULT_DECADES
) -> DataFrame:
    """The decade report: the report's rows and order, QIDs counted without NULL,
    years as ``minKnownForYear``/``maxKnownForYear``, then the decade sums.

    The decade sums are computed in the same grouping-sets aggregate as the
    other measures, which gives the same cells as joining the per-content and
    per-profession decade tables on the (nullable) profession key.
    """
    cols = decade_columns(decades)
    measures = member_measures(qid_null_counts=False, year_names=("minKnownForYear", "maxKnownForYear"))
    report = _report(members_with_decades(members, decades_wide), measures, [sum_or_null(c).alias(c) for c in cols])
    names = ["knownForProfession", "content", "people", "credits", "in_wikidata",
             "minKnownForYear", "maxKnownForYear", *schemas.FLAG_COLUMNS, *cols]
    return order_report(report.select(*names))


def published_decade_cells(report: DataFrame) -> DataFrame:
    """The decade cells of a decade report read back as text: a row per report row and decade column."""
    names = [c for c in report.columns if c.startswith("decade_")]
    cells = [F.struct(F.lit(c.removeprefix("decade_")).alias("decade"), F.lit(i).alias("place"), F.col(c).cast("long").alias("credits"))
             for i, c in enumerate(names, 1)]
    return report.select("knownForProfession", "content", F.inline(F.array(*cells)))


def summary_view(report: DataFrame) -> DataFrame:
    """Summary rows of the report, in report order, with counts formatted for display."""
    rows = report.where(F.col("content") == F.lit(SUMMARY))
    return order_report(rows).select(
        "knownForProfession",
        format_thousands("people").alias("people"),
        format_thousands("credits").alias("credits"),
        F.col("minReleaseYear").cast("int").alias("minReleaseYear"),
        F.col("maxReleaseYear").cast("int").alias("maxReleaseYear"),
        format_thousands("anyAdult").alias("anyAdult"),
    )


def formatted_counts(summary: DataFrame) -> DataFrame:
    """Per profession, headcount and credits as text with thousands separators."""
    return summary.select(
        "knownForProfession",
        format_thousands("people").alias("people_text"),
        format_thousands("credits").alias("credits_text"),
    )


def coverage_beside_summary(summary: DataFrame, coverage: DataFrame) -> DataFrame:
    """Each summary row's headcount beside the profession's coverage row count (NULL matches NULL)."""
    return join_null_safe(
        summary.select("knownForProfession", "people"),
        coverage.select("knownForProfession", "n"),
        ["knownForProfession"],
    )


def residual_review(unreferenced: DataFrame, unknown: DataFrame) -> DataFrame:
    """The two leftover sets stacked for review: titles nobody is known for and
    people whose profession is the missing marker; QIDs are not carried."""
    titles = unreferenced.select(
        F.lit("unknown_for").alias("kind"), "tconst", "iType", F.col("iYear").cast("int").alias("iYear"), "isAdult"
    )
    people = unknown.select(F.lit("unknown_profession").alias("kind"), "nconst")
    stacked = union_by_name(titles, people)
    return stacked.select("kind", "tconst", "iType", "iYear", "isAdult", "nconst")
