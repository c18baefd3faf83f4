"""Input schemas, markers and the media segment rules shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The two-character missing marker of the upstream text dumps: backslash, N.
MISSING = "\\N"

# Separator between the ids of a collapsed id list.
SEP = " || "

# Title kinds that count as television (exact, case-sensitive).
TV_KINDS = ("tvEpisode", "tvSeries", "tvShort", "tvMiniSeries", "tvSpecial", "tvMovie", "tvPilot")

# Media segments in output order: segment name, the profile flag it drives, and
# its rule as (column, allowed values).  The adult segment overlaps the others.
SEGMENTS = (
    ("tv", "anyTV", "iType", TV_KINDS),
    ("games", "anyGame", "iType", ("videoGame",)),
    ("shorts", "anyShort", "iType", ("short",)),
    ("videos", "anyVideo", "iType", ("video",)),
    ("movies", "anyFilm", "iType", ("movie",)),
    ("adult", "anyAdult", "isAdult", (1,)),
)

SEGMENT_NAMES = tuple(s[0] for s in SEGMENTS)

# Title kinds covered by some kind-based segment.
SEGMENT_KINDS = tuple(k for s in SEGMENTS if s[2] == "iType" for k in s[3])

# Profile flags in report column order.
FLAG_COLUMNS = ("anyAdult", "anyTV", "anyGame", "anyShort", "anyFilm", "anyVideo")

# Default decade columns of the histograms: 1890 to 2020, then decade_NA.
DEFAULT_DECADES = tuple(range(1890, 2021, 10))


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


NAME_BASICS = T.StructType(
    _strings("nconst", "primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles")
)

TITLE_BASICS = T.StructType(
    _strings("tconst", "titleType", "primaryTitle", "originalTitle")
    + [T.StructField("isAdult", T.IntegerType(), True)]
    + _strings("startYear", "endYear", "runtimeMinutes", "genres")
)

LINKS = T.StructType(
    _strings("imdb", "QID")
    + [
        T.StructField("ord", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
    ]
)

CREDITS = T.StructType(
    _strings("nconst", "tconst", "iType")
    + [
        T.StructField("iYear", T.DoubleType(), True),
        T.StructField("isAdult", T.IntegerType(), True),
    ]
    + _strings("QID")
)

CREDIT_BATCHES = T.StructType([T.StructField("batch", T.StringType(), True)] + CREDITS.fields)

# Known-for credits after the title lookup (person_credits and its segments).
PERSON_CREDITS = T.StructType(
    _strings("nconst", "tconst", "iType")
    + [
        T.StructField("iYear", T.IntegerType(), True),
        T.StructField("isAdult", T.IntegerType(), True),
    ]
    + _strings("QID")
)

INPUT_SCHEMAS = {
    "name_basics": NAME_BASICS,
    "title_basics": TITLE_BASICS,
    "wd_people": LINKS,
    "wd_films": LINKS,
    "credit_batches": CREDIT_BATCHES,
}
