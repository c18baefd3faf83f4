"""Media segments and per-person rollups of known-for credits.

Segments are rules over a credit row (see ``schemas.SEGMENTS``); they overlap,
since an adult credit is also in the segment of its kind.  All segments are
labelled in one pass and rolled up in one aggregate keyed on
``(segment, nconst)``, instead of one filter and one aggregate per segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens import schemas
from creditlens.functions.aggregates import any_flag
from creditlens.functions.columns import bucket_floor, infinite_to_null
from creditlens.operators.relational import filter_equals, filter_in_list, join_left, pivot_cells, pivot_prefixed
from creditlens.sources.sinks import label_segments, segment_rules


# ------------------------------------------------------------------ segments

def credits_tv(credits: DataFrame) -> DataFrame:
    """Credits on television titles of any television kind."""
    return filter_in_list(credits, "iType", schemas.TV_KINDS)


def credits_games(credits: DataFrame) -> DataFrame:
    """Credits on video games."""
    return filter_equals(credits, "iType", "videoGame")


def credits_shorts(credits: DataFrame) -> DataFrame:
    """Credits on short films (television shorts excluded)."""
    return filter_equals(credits, "iType", "short")


def credits_videos(credits: DataFrame) -> DataFrame:
    """Credits on direct-to-video titles."""
    return filter_equals(credits, "iType", "video")


def credits_movies(credits: DataFrame) -> DataFrame:
    """Credits on feature films (television films excluded)."""
    return filter_equals(credits, "iType", "movie")


def credits_adult(credits: DataFrame) -> DataFrame:
    """Credits on adult titles of any kind; overlaps every other segment."""
    return filter_equals(credits, "isAdult", 1)


SEGMENT_FILTERS = {
    "tv": credits_tv,
    "games": credits_games,
    "shorts": credits_shorts,
    "videos": credits_videos,
    "movies": credits_movies,
    "adult": credits_adult,
}


def segmented_credits(credits: DataFrame) -> DataFrame:
    """Credits labelled with every segment whose rule they meet, in one pass."""
    return label_segments(credits)


# ------------------------------------------------------------------- rollups

def person_measures(year: str = "iYear") -> list[Column]:
    """Distinct titles, distinct non-NULL QID texts, least and greatest year of one person's known-for credits.

    Such a group is bounded by one input row, so its distinct titles and QIDs
    are counted as the sizes of the group's value sets.  Unlike distinct
    counts, sets need no row expansion, and they share one aggregate with the
    year list and the flags.
    """
    y = F.col(year).cast("int")
    return [
        F.size(F.collect_set("tconst")).cast("long").alias("content"),
        F.size(F.collect_set("QID")).cast("long").alias("contentQID"),
        F.min(y).alias("minReleaseYear"),
        F.max(y).alias("maxReleaseYear"),
    ]


def by_person(credits: DataFrame) -> DataFrame:
    """Known-for credits hash-partitioned by person.

    All known-for credits of a person come from the title list in that
    person's own input row, so a person's share of the credits is bounded by
    one row.  Partitioning the raw credits by person once lets the per-person
    rollups below (two distinct counts, the year list, the flags) run inside
    that partitioning, with no further exchange.  Rollups over arbitrary credit
    exports, where one person can hold a large share of all rows, keep the
    partially aggregated plan instead (``plans.batches``).
    """
    return credits.repartition("nconst")


def segment_person_stats(credits: DataFrame) -> DataFrame:
    """Per segment and person: ``content``, ``contentQID`` and the year range."""
    return segmented_credits(by_person(credits)).groupBy("segment", "nconst").agg(*person_measures())


def person_stats(credits: DataFrame) -> DataFrame:
    """Per person over all credits: ``content``, ``contentQID`` and the year range."""
    return by_person(credits).groupBy("nconst").agg(*person_measures())


def years_list(year: str = "iYear") -> Column:
    """Every credit's year, ascending as numbers, NULL years as ``NA`` last, comma-joined."""
    y = F.col(year).cast("int")
    known = F.transform(F.array_sort(F.collect_list(y)), lambda v: v.cast("string"))
    missing = F.array_repeat(F.lit("NA"), (F.count(F.lit(1)) - F.count(y)).cast("int"))
    return F.array_join(F.concat(known, missing), ",")


def profile_flags() -> list[Column]:
    """One 0/1 flag per segment: does the person have a credit in it."""
    flag_of = {name: flag for name, flag, *_ in schemas.SEGMENTS}
    return [any_flag(rule).alias(flag_of[name]) for name, rule in segment_rules()]


PROFILE_COLUMNS = (
    "nconst", "content", "contentQID", "minReleaseYear", "maxReleaseYear", "iYears", *schemas.FLAG_COLUMNS, "QID",
)


def decade_columns(decades: Sequence[int] = schemas.DEFAULT_DECADES, prefix: str = "decade_") -> list[str]:
    """Decade column names in order, ``decade_NA`` last."""
    return [f"{prefix}{d}" for d in decades] + [f"{prefix}NA"]


def observed_decades(credits: DataFrame, year: str = "iYear") -> tuple[list[int], bool]:
    """The decades in which there are credits, ascending, and whether a credit lacks its year.

    There are as many as a report can have columns, so the driver may hold them.
    """
    found = [r[0] for r in credits.select(bucket_floor(year).cast("int")).distinct().collect()]
    return sorted(d for d in found if d is not None), None in found


def decade_cells(decades: Sequence[int] = schemas.DEFAULT_DECADES, year: str = "iYear") -> list[Column]:
    """Credit rows per listed decade, NULL-year rows under ``decade_NA``; empty cells NULL."""
    return pivot_cells(bucket_floor(year), list(decades), "decade_")


def person_rollup(
    credits: DataFrame, people_xwalk: DataFrame, decades: Sequence[int] = schemas.DEFAULT_DECADES
) -> DataFrame:
    """Per credited person, the profile columns followed by the decade cells, in one aggregate.

    The profile and the decade histogram group the same credits by the same
    person, so one shuffle of the credits serves both; selecting either part
    alone lets Catalyst drop the other part's aggregates.
    """
    rolled = by_person(credits).groupBy("nconst").agg(
        *person_measures(), years_list().alias("iYears"), *profile_flags(), *decade_cells(decades)
    )
    return join_left(rolled, people_xwalk, "nconst").select(*PROFILE_COLUMNS, *decade_columns(decades))


def person_profile(credits: DataFrame, people_xwalk: DataFrame) -> DataFrame:
    """Per credited person: rollup, all years, six segment flags and the person's own QID."""
    return person_rollup(credits, people_xwalk).select(*PROFILE_COLUMNS)


def decades_of(rollup: DataFrame, decades: Sequence[int] = schemas.DEFAULT_DECADES) -> DataFrame:
    """The per-person decade histogram part of ``person_rollup``."""
    return rollup.select("nconst", *decade_columns(decades))


def person_decades(credits: DataFrame, decades: Sequence[int] = schemas.DEFAULT_DECADES) -> DataFrame:
    """Per credited person, credit rows per decade as one wide row (empty cells NULL)."""
    return pivot_prefixed(credits, ["nconst"], bucket_floor("iYear"), list(decades), "decade_")


def from_stored(profile: DataFrame, people_xwalk: DataFrame, decades: Sequence[int] = schemas.DEFAULT_DECADES) -> DataFrame:
    """Stored profiles as ``person_rollup`` gives them: finite years, the person's QID, decade cells.

    The cells come from ``iYears``; each entry counts once, ``NA`` under ``decade_NA``.
    """
    bounds = {c: infinite_to_null(c).cast("int") for c in ("minReleaseYear", "maxReleaseYear")}
    starts = F.transform(F.split("iYears", ","), lambda y: bucket_floor(y.try_cast("int")))
    rows = profile.drop("QID").withColumns(bounds | {"_decades": starts})

    def entries(decade: str) -> Column:
        others = F.array_compact("_decades") if decade == "NA" else F.array_remove("_decades", int(decade))
        return F.nullif((F.size("_decades") - F.size(others)).cast("long"), F.lit(0).cast("long"))

    cells = {c: entries(c.removeprefix("decade_")) for c in decade_columns(decades)}
    return join_left(rows.withColumns(cells), people_xwalk, "nconst").select(*PROFILE_COLUMNS, *cells)


def profile_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """People whose profile was added, removed or changed in any column, with both days' credits and years."""
    old = before.select("nconst", F.struct(*PROFILE_COLUMNS).alias("old"))
    new = after.select("nconst", F.struct(*PROFILE_COLUMNS).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return old.join(new, "nconst", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "nconst", change.alias("change"),
        F.col("old.content").alias("content_before"), F.col("old.iYears").alias("iYears_before"),
        F.col("new.content").alias("content_after"), F.col("new.iYears").alias("iYears_after"),
    )
