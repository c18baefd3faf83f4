"""DuckDB reference SQL: what each dataset returns, stated over the input tables
registered as views under their own names (name_basics, title_basics,
wd_people, wd_films, credit_batches).

The test suite runs these next to the Spark plans and compares the results.
Shared steps are common table expressions; each constant is a complete query.
"""

from __future__ import annotations

from creditlens import schemas

_TAB = "chr(9)"


def _read(c: str) -> str:
    """The dump reader's rule: trim spaces and tabs, then empty or NA is NULL."""
    t = f"trim({c}, ' ' || {_TAB})"
    return f"CASE WHEN {t} IN ('', 'NA') THEN NULL ELSE {t} END"


def _year(c: str) -> str:
    """Whole decimal text to an integer, anything else NULL."""
    t = f"trim({c}, ' ' || {_TAB})"
    d = f"try_cast({t} AS DOUBLE)"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"AND {d} = floor({d}) THEN CAST({d} AS INTEGER) END"
    )


def _in(values) -> str:
    return "(" + ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values) + ")"


_TV = _in(schemas.TV_KINDS)
_DECADES = list(schemas.DEFAULT_DECADES)
_DECADE_COLS = [f"decade_{d}" for d in _DECADES] + ["decade_NA"]


def _collapse(table: str, key: str, value: str, out_key: str, out_value: str) -> str:
    return f"""SELECT {key} AS {out_key}, string_agg(coalesce({value}, 'NA'), ' || ' ORDER BY first_ord, {value}) AS {out_value}
    FROM (SELECT {key}, {value}, min(ord) AS first_ord FROM {table} GROUP BY {key}, {value}) GROUP BY {key}"""


_FLAGS_FROM_CREDITS = f"""
    max(CASE WHEN isAdult = 1 THEN 1 ELSE 0 END) AS anyAdult,
    max(CASE WHEN iType IN {_TV} THEN 1 ELSE 0 END) AS anyTV,
    max(CASE WHEN iType = 'videoGame' THEN 1 ELSE 0 END) AS anyGame,
    max(CASE WHEN iType = 'short' THEN 1 ELSE 0 END) AS anyShort,
    max(CASE WHEN iType = 'movie' THEN 1 ELSE 0 END) AS anyFilm,
    max(CASE WHEN iType = 'video' THEN 1 ELSE 0 END) AS anyVideo"""

_DECADE_CELLS = ",\n    ".join(
    [f"CAST(sum(CASE WHEN CAST(floor(iYear / 10) * 10 AS INTEGER) = {d} THEN 1 END) AS BIGINT) AS decade_{d}" for d in _DECADES]
    + ["CAST(sum(CASE WHEN iYear IS NULL THEN 1 END) AS BIGINT) AS decade_NA"]
)

_BASE = f"""WITH
people_xwalk AS ({_collapse('wd_people', 'imdb', 'QID', 'nconst', 'QID')}),
title_xwalk AS ({_collapse('wd_films', 'imdb', 'QID', 'tconst', 'QID')}),
people AS (
  SELECT p.nconst, p.primaryName, p.primaryProfession, p.knownForTitles, x.QID
  FROM (SELECT {_read('nconst')} AS nconst, {_read('primaryName')} AS primaryName,
               {_read('primaryProfession')} AS primaryProfession, {_read('knownForTitles')} AS knownForTitles
        FROM name_basics) p
  LEFT JOIN people_xwalk x ON x.nconst = p.nconst
),
titles AS (
  SELECT t.tconst, t.iType, t.iYear, t.isAdult, x.QID
  FROM (SELECT {_read('tconst')} AS tconst, {_read('titleType')} AS iType, {_year(_read('startYear'))} AS iYear, isAdult
        FROM title_basics) t
  LEFT JOIN title_xwalk x ON x.tconst = t.tconst
),
professions AS (
  SELECT nconst, QID, unnest(coalesce(string_split(primaryProfession, ','), [NULL::VARCHAR])) AS knownForProfession
  FROM people
),
tokens AS (
  SELECT nconst, unnest(string_split(knownForTitles, ',')) AS tconst FROM people WHERE knownForTitles <> '\\N'
),
credits AS (
  SELECT k.nconst, k.tconst, t.iType, t.iYear, t.isAdult, t.QID FROM tokens k LEFT JOIN titles t ON t.tconst = k.tconst
),
stats AS (
  SELECT nconst, count(DISTINCT tconst) AS content, count(DISTINCT QID) AS contentQID,
         min(iYear) AS minReleaseYear, max(iYear) AS maxReleaseYear
  FROM credits GROUP BY nconst
),
profile AS (
  SELECT r.*, x.QID FROM (
    SELECT nconst, count(DISTINCT tconst) AS content, count(DISTINCT QID) AS contentQID,
           min(iYear) AS minReleaseYear, max(iYear) AS maxReleaseYear,
           string_agg(coalesce(CAST(iYear AS VARCHAR), 'NA'), ',' ORDER BY iYear NULLS LAST) AS iYears,
           {_FLAGS_FROM_CREDITS}
    FROM credits GROUP BY nconst) r
  LEFT JOIN people_xwalk x ON x.nconst = r.nconst
),
decades AS (
  SELECT nconst,
    {_DECADE_CELLS}
  FROM credits GROUP BY nconst
),
members AS (
  SELECT m.nconst, m.knownForProfession, p.content, p.contentQID, p.minReleaseYear, p.maxReleaseYear,
         p.anyAdult, p.anyTV, p.anyGame, p.anyShort, p.anyFilm, p.anyVideo, p.QID
  FROM (SELECT DISTINCT nconst, knownForProfession FROM professions) m JOIN profile p ON p.nconst = m.nconst
),
segmented AS (
  SELECT 'tv' AS segment, * FROM credits WHERE iType IN {_TV}
  UNION ALL SELECT 'games', * FROM credits WHERE iType = 'videoGame'
  UNION ALL SELECT 'shorts', * FROM credits WHERE iType = 'short'
  UNION ALL SELECT 'videos', * FROM credits WHERE iType = 'video'
  UNION ALL SELECT 'movies', * FROM credits WHERE iType = 'movie'
  UNION ALL SELECT 'adult', * FROM credits WHERE isAdult = 1
)
"""


def _measures(qid_nulls: bool, lo: str = "minReleaseYear", hi: str = "maxReleaseYear") -> str:
    qid = "count(DISTINCT QID)" + (" + max(CASE WHEN QID IS NULL THEN 1 ELSE 0 END)" if qid_nulls else "")
    flags = ", ".join(f"CAST(sum({f}) AS INTEGER) AS {f}" for f in schemas.FLAG_COLUMNS)
    return (
        f"count(*) AS people, CAST(sum(content) AS BIGINT) AS credits, CAST({qid} AS BIGINT) AS in_wikidata, "
        f"min(minReleaseYear) AS {lo}, max(maxReleaseYear) AS {hi}, {flags}"
    )


_DECADE_SUMS = ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in _DECADE_COLS)

PEOPLE_CROSSWALK = _BASE + "SELECT * FROM people_xwalk"
TITLE_CROSSWALK = _BASE + "SELECT * FROM title_xwalk"
QID_TO_PEOPLE = "WITH q AS (" + _collapse("wd_people", "QID", "imdb", "QID", "imdb") + ") SELECT * FROM q"
def _shared(table: str) -> str:
    return f"""SELECT QID, string_agg(coalesce(imdb, 'NA'), ' || ' ORDER BY first_ord, imdb) AS imdb, count(*) AS ids
    FROM (SELECT QID, imdb, min(ord) AS first_ord FROM {table} GROUP BY QID, imdb) GROUP BY QID HAVING count(*) > 1"""


QIDS_SHARED_BY_PEOPLE = _shared("wd_people")
QIDS_SHARED_BY_TITLES = _shared("wd_films")
PEOPLE_ENRICHED = _BASE + "SELECT * FROM people"
TITLES_ENRICHED = _BASE + "SELECT * FROM titles"
UNKNOWN_PROFESSION = _BASE + "SELECT nconst, QID FROM people WHERE primaryProfession = '\\N'"
PERSON_PROFESSIONS = _BASE + "SELECT nconst, QID, knownForProfession FROM professions"
PROFESSION_COVERAGE = _BASE + """SELECT knownForProfession, count(*) AS n,
  count(DISTINCT CASE WHEN QID IS NOT NULL THEN nconst END) AS nQID,
  round_even(count(DISTINCT CASE WHEN QID IS NOT NULL THEN nconst END) / count(*) * 100, 2) AS per_nQID
FROM professions GROUP BY knownForProfession"""
PERSON_CREDITS = _BASE + "SELECT * FROM credits"
UNREFERENCED_TITLES = _BASE + "SELECT * FROM titles WHERE tconst NOT IN (SELECT tconst FROM credits WHERE tconst IS NOT NULL)"
CREDITS_BY_SEGMENT = {
    s: _BASE + f"SELECT nconst, tconst, iType, iYear, isAdult, QID FROM segmented WHERE segment = '{s}'"
    for s in schemas.SEGMENT_NAMES
}
SEGMENT_PERSON_STATS = _BASE + """SELECT segment, nconst, count(DISTINCT tconst) AS content, count(DISTINCT QID) AS contentQID,
  min(iYear) AS minReleaseYear, max(iYear) AS maxReleaseYear FROM segmented GROUP BY segment, nconst"""
SEGMENTED_CREDITS = _BASE + "SELECT * FROM segmented"
PERSON_STATS = _BASE + "SELECT * FROM stats"
PERSON_PROFILE = _BASE + """SELECT nconst, content, contentQID, minReleaseYear, maxReleaseYear, iYears,
  anyAdult, anyTV, anyGame, anyShort, anyFilm, anyVideo, QID FROM profile"""
PERSON_DECADES = _BASE + "SELECT * FROM decades"
PROFESSION_MEMBERS = _BASE + "SELECT * FROM members"
PROFESSION_SUMMARY = _BASE + f"SELECT knownForProfession, {_measures(False)} FROM members GROUP BY knownForProfession"
PROFESSION_BY_CONTENT = _BASE + f"SELECT knownForProfession, content, {_measures(False)} FROM members GROUP BY knownForProfession, content"
PROFESSION_REPORT = _BASE + f"""SELECT * FROM (
  SELECT knownForProfession, CAST(content AS VARCHAR) AS content, {_measures(True)} FROM members GROUP BY knownForProfession, content
  UNION ALL
  SELECT knownForProfession, 'Summary' AS content, {_measures(True)} FROM members GROUP BY knownForProfession
) ORDER BY knownForProfession NULLS LAST, content"""
PROFESSION_DECADES = _BASE + f"""SELECT knownForProfession, {_DECADE_SUMS}
FROM members JOIN decades USING (nconst) GROUP BY knownForProfession"""
PROFESSION_CONTENT_DECADES = _BASE + f"""SELECT knownForProfession, content, {_DECADE_SUMS}
FROM members JOIN decades USING (nconst) GROUP BY knownForProfession, content"""
_DECADE_MEASURES = _measures(False, "minKnownForYear", "maxKnownForYear")
PROFESSION_DECADE_REPORT = _BASE + f"""SELECT * FROM (
  SELECT knownForProfession, CAST(content AS VARCHAR) AS content, {_DECADE_MEASURES}, {_DECADE_SUMS}
  FROM members JOIN decades USING (nconst) GROUP BY knownForProfession, content
  UNION ALL
  SELECT knownForProfession, 'Summary' AS content, {_DECADE_MEASURES}, {_DECADE_SUMS}
  FROM members JOIN decades USING (nconst) GROUP BY knownForProfession
) ORDER BY knownForProfession NULLS LAST, content"""


def _thousands(c: str) -> str:
    return f"format('{{:,d}}', CAST({c} AS BIGINT))"


SUMMARY_VIEW = f"""SELECT knownForProfession, {_thousands('people')} AS people, {_thousands('credits')} AS credits,
  minReleaseYear, maxReleaseYear, {_thousands('anyAdult')} AS anyAdult
FROM ({PROFESSION_REPORT}) WHERE content = 'Summary' ORDER BY knownForProfession NULLS LAST"""
FORMATTED_COUNTS = f"""SELECT knownForProfession, {_thousands('people')} AS people_text, {_thousands('credits')} AS credits_text
FROM ({PROFESSION_SUMMARY})"""
SUMMARY_LABELLED = f"SELECT *, 'Summary' AS content FROM ({PROFESSION_SUMMARY})"
CONTENT_AS_TEXT = f"SELECT knownForProfession, CAST(content AS VARCHAR) AS content, people FROM ({PROFESSION_BY_CONTENT})"
COVERAGE_BESIDE_SUMMARY = f"""SELECT s.knownForProfession, s.people, c.n
FROM ({PROFESSION_SUMMARY}) s LEFT JOIN ({PROFESSION_COVERAGE}) c ON s.knownForProfession IS NOT DISTINCT FROM c.knownForProfession"""
COVERAGE_SORTED = f"SELECT * FROM ({PROFESSION_COVERAGE}) ORDER BY knownForProfession NULLS LAST"
MEMBERSHIPS = _BASE + "SELECT DISTINCT nconst, knownForProfession FROM professions"
PROFESSIONS_WITHOUT_ID = _BASE + "SELECT QID, knownForProfession FROM professions"
PROFESSIONS_WITH_CONTENT = _BASE + """SELECT p.nconst, p.knownForProfession, s.content FROM professions p JOIN stats s ON s.nconst = p.nconst"""
CROSSWALKS_STACKED = _BASE + """SELECT nconst, NULL::VARCHAR AS tconst, QID FROM people_xwalk
UNION ALL SELECT NULL::VARCHAR, tconst, QID FROM title_xwalk"""
RESIDUAL_REVIEW = _BASE + """SELECT 'unknown_for' AS kind, tconst, iType, iYear, isAdult, NULL::VARCHAR AS nconst
FROM titles WHERE tconst NOT IN (SELECT tconst FROM credits WHERE tconst IS NOT NULL)
UNION ALL
SELECT 'unknown_profession', NULL, NULL, NULL, NULL, nconst FROM people WHERE primaryProfession = '\\N'"""
UNLINKED_PEOPLE = "SELECT nconst FROM name_basics WHERE nconst NOT IN (SELECT imdb FROM wd_people)"
KNOWN_FOR_TOKENS = f"""SELECT nconst, unnest(coalesce(string_split(k, ','), [NULL::VARCHAR])) AS token
FROM (SELECT nconst, {_read('knownForTitles')} AS k FROM name_basics)"""
LISTING_PEOPLE = f"""SELECT * FROM (SELECT {', '.join(f'{_read(c)} AS {c}' for c in schemas.NAME_BASICS.fieldNames())} FROM name_basics)
WHERE knownForTitles <> '\\N'"""
TITLE_COLUMNS = "SELECT tconst, titleType AS iType, isAdult FROM title_basics"
FEATURE_FILMS = "SELECT * FROM title_basics WHERE titleType = 'movie'"
TELEVISION_TITLES = f"SELECT * FROM title_basics WHERE titleType IN {_TV}"
TITLES_AS_STORED = "SELECT * FROM title_basics"
LINKS_IN_ORDER = "SELECT imdb, QID, ord FROM wd_people ORDER BY ord"
START_YEARS = f"SELECT tconst, {_read('startYear')} AS startYear, {_year(_read('startYear'))} AS iYear FROM title_basics"
TITLE_DECADES = f"SELECT tconst, CAST(floor({_year(_read('startYear'))} / 10) * 10 AS INTEGER) AS decade FROM title_basics"
ADULT_SHARE = f"""SELECT titleType, count(*) AS titles, count(*) FILTER (WHERE isAdult = 1) AS adult,
  round_even(count(*) FILTER (WHERE isAdult = 1) / count(*) * 100, 2) AS adult_pct
FROM (SELECT {_read('titleType')} AS titleType, isAdult FROM title_basics) GROUP BY titleType"""

# Credit batches.
TITLE_POPULARITY = "SELECT tconst, count(*) AS n FROM credit_batches GROUP BY tconst"
TITLE_HEADCOUNT = "SELECT tconst, count(DISTINCT nconst) AS people FROM credit_batches GROUP BY tconst"
KINDS_PER_BATCH = """SELECT batch, count(DISTINCT iType) + max(CASE WHEN iType IS NULL THEN 1 ELSE 0 END) AS kinds
FROM credit_batches GROUP BY batch"""
LINKED_PEOPLE_PER_BATCH = """SELECT batch, count(DISTINCT CASE WHEN QID IS NOT NULL THEN nconst END) AS linked_people
FROM credit_batches GROUP BY batch"""
YEAR_RANGE = """SELECT nconst, CAST(min(iYear) AS INTEGER) AS min_year, CAST(max(iYear) AS INTEGER) AS max_year
FROM credit_batches GROUP BY nconst"""
ADULT_ROWS_OR_ZERO = "SELECT tconst, CAST(coalesce(sum(isAdult), 0) AS BIGINT) AS adult_rows FROM credit_batches GROUP BY tconst"
ADULT_ROWS = "SELECT tconst, CAST(sum(isAdult) AS BIGINT) AS adult_rows FROM credit_batches GROUP BY tconst"
KIND_SUBTOTALS = """SELECT batch, iType, false AS subtotal, count(*) AS n, count(DISTINCT nconst) AS people
FROM credit_batches GROUP BY batch, iType
UNION ALL
SELECT batch, NULL, true, count(*), count(DISTINCT nconst) FROM credit_batches GROUP BY batch"""
CREDITS_WITH_YEAR = "SELECT * FROM credit_batches WHERE iYear IS NOT NULL"
DECADES_PER_BATCH = f"SELECT batch, {_DECADE_CELLS} FROM credit_batches GROUP BY batch"
CREDITS_WITH_TITLE_QID = f"""WITH title_xwalk AS ({_collapse('wd_films', 'imdb', 'QID', 'tconst', 'QID')})
SELECT c.batch, c.nconst, c.tconst, x.QID AS title_QID FROM credit_batches c LEFT JOIN title_xwalk x ON x.tconst = c.tconst"""
BATCH_ROLLUP = """SELECT batch, nconst, count(DISTINCT tconst) AS content, count(DISTINCT QID) AS contentQID,
  CAST(min(iYear) AS INTEGER) AS minReleaseYear, CAST(max(iYear) AS INTEGER) AS maxReleaseYear
FROM credit_batches GROUP BY batch, nconst"""
BATCH_YEAR_RANGE = "SELECT batch, nconst, minReleaseYear, maxReleaseYear FROM (" + BATCH_ROLLUP + ")"
FILE_STATS = "SELECT batch, count(*) AS rows, count(DISTINCT nconst) AS people FROM credit_batches GROUP BY batch"
CREDIT_TREE = """SELECT nconst, tconst, iType, iYear, isAdult,
  CASE WHEN batch = 'unsorted.parquet' THEN NULL ELSE QID END AS QID FROM credit_batches"""

# Checks.
_ID_CHECKS = [
    ("name_basics", "nconst", "nconst", "nm"),
    ("title_basics", "tconst", "tconst", "tt"),
    ("wd_people", "imdb", "imdb", "nm"),
    ("wd_films", "imdb", "imdb", "tt"),
]
INPUT_PROBLEMS = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS source, {first} AS id, 'bad_id' AS problem, {c} AS value FROM {t} "
        f"WHERE NOT coalesce(regexp_full_match({c}, '{p}[0-9]{{7,}}'), false)"
        for t, first, c, p in _ID_CHECKS
    ]
    + [
        f"SELECT 'title_basics', tconst, 'bad_year', startYear FROM title_basics WHERE NOT ("
        f"{_read('startYear')} IS NULL OR {_read('startYear')} = '\\N' OR regexp_full_match({_read('startYear')}, '[0-9]{{4}}'))"
    ]
)
_KINDS = _in(schemas.SEGMENT_KINDS)
EDGE_CASE_PROFILE = _BASE + f"""
SELECT 'credits_unmatched_title' AS metric, count(*) AS value FROM credits WHERE tconst NOT IN (SELECT tconst FROM titles WHERE tconst IS NOT NULL)
UNION ALL SELECT 'credits_no_segment', count(*) FROM credits
  WHERE tconst IN (SELECT tconst FROM titles) AND (iType IS NULL OR iType NOT IN {_KINDS})
UNION ALL SELECT 'people_without_years', count(*) FROM profile WHERE minReleaseYear IS NULL
UNION ALL SELECT 'null_professions', count(*) FROM people WHERE primaryProfession IS NULL
UNION ALL SELECT 'people_several_qids', count(*) FROM (SELECT imdb FROM wd_people GROUP BY imdb HAVING count(DISTINCT QID) >= 2)
UNION ALL SELECT 'repeated_person_qid_pairs', count(*) FROM (SELECT imdb, QID FROM wd_people GROUP BY imdb, QID HAVING count(*) > 1)"""

REFRESH_MANIFEST = _BASE + "\nUNION ALL\n".join(
    [
        "SELECT 'unknown_profession' AS dataset, count(*) AS rows FROM people WHERE primaryProfession = '\\N'",
        "SELECT 'person_professions', count(*) FROM professions",
        "SELECT 'profession_coverage', count(DISTINCT coalesce(knownForProfession, chr(0))) FROM professions",
        "SELECT 'unreferenced_titles', count(*) FROM titles WHERE tconst NOT IN (SELECT tconst FROM credits WHERE tconst IS NOT NULL)",
    ]
    + [f"SELECT 'credits_{s}', count(*) FROM segmented WHERE segment = '{s}'" for s in schemas.SEGMENT_NAMES]
    + [
        f"SELECT 'segment_person_stats/{s}', count(DISTINCT nconst) FROM segmented WHERE segment = '{s}'"
        for s in schemas.SEGMENT_NAMES
    ]
    + [
        "SELECT 'person_profile', count(*) FROM profile",
        "SELECT 'person_decades', count(*) FROM decades",
        "SELECT 'residual_review', (SELECT count(*) FROM titles WHERE tconst NOT IN (SELECT tconst FROM credits WHERE tconst IS NOT NULL))"
        " + (SELECT count(*) FROM people WHERE primaryProfession = '\\N')",
        "SELECT 'profession_report', count(DISTINCT (coalesce(knownForProfession, chr(0)), content))"
        " + count(DISTINCT coalesce(knownForProfession, chr(0))) FROM members",
        "SELECT 'profession_decade_report', count(DISTINCT (coalesce(knownForProfession, chr(0)), content))"
        " + count(DISTINCT coalesce(knownForProfession, chr(0))) FROM members",
    ]
)
INGEST_MANIFEST = _BASE + "SELECT * FROM (" + REFRESH_MANIFEST[len(_BASE):] + ") WHERE dataset NOT IN " + _in(
    ["person_profile", "person_decades", "residual_review", "profession_report", "profession_decade_report"]
)


_REPAIRED = r"lower(regexp_replace(imdb, '^\s+|\s+$', '', 'g'))"


def _repaired(table: str, base: str, key: str) -> str:
    return f"""SELECT '{table}' AS source, {_REPAIRED} AS id, QID, min(ord) AS ord, arg_min(fetched_at, ord) AS fetched_at,
      NOT bool_or(imdb = {_REPAIRED}) AS repaired, {_REPAIRED} IN (SELECT {key} FROM {base}) AS known
    FROM {table} GROUP BY {_REPAIRED}, QID"""


REPAIRED_LINKS = f"""{_repaired('wd_people', 'name_basics', 'nconst')} UNION ALL {_repaired('wd_films', 'title_basics', 'tconst')}"""

COVERAGE_HISTORY = f"""{_BASE},
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(fetched_at)), max(fetched_at), INTERVAL 1 MONTH)) AS DATE) AS month FROM wd_people),
totals AS (SELECT knownForProfession, count(*) AS n FROM professions GROUP BY 1),
linked AS (
  SELECT t.knownForProfession, m.month, t.n,
    (SELECT count(DISTINCT p.nconst) FROM professions p JOIN wd_people w ON w.imdb = p.nconst
     WHERE p.knownForProfession IS NOT DISTINCT FROM t.knownForProfession AND w.fetched_at < m.month + INTERVAL 1 MONTH) AS nQID
  FROM totals t, months m
)
SELECT knownForProfession, month, n, nQID,
  nQID - coalesce(lag(nQID) OVER (PARTITION BY knownForProfession ORDER BY month), 0) AS newQID,
  round_even(nQID / n * 100, 2) AS per_nQID
FROM linked"""

TITLE_COVERAGE = f"""{_BASE},
rows AS (
  SELECT iType, CAST(CAST(floor(iYear / 10) * 10 AS INTEGER) AS VARCHAR) AS decade, QID, tconst IN (SELECT tconst FROM tokens) AS listed
  FROM titles
),
both_levels AS (SELECT * FROM rows UNION ALL SELECT iType, 'Summary', QID, listed FROM rows)
SELECT iType, decade, count(*) AS titles, count(*) FILTER (listed) AS known, count(QID) AS nQID,
  round_even(count(QID) / count(*) * 100, 2) AS per_nQID
FROM both_levels GROUP BY iType, decade"""

PROFESSION_GENRES = f"""{_BASE},
genres AS (SELECT tconst, unnest(coalesce(string_split({_read('genres')}, ','), [NULL::VARCHAR])) AS genre FROM title_basics),
facts AS (
  SELECT DISTINCT p.knownForProfession, g.genre, k.nconst, k.tconst
  FROM tokens k JOIN professions p ON p.nconst = k.nconst LEFT JOIN genres g ON g.tconst = k.tconst
),
totals AS (SELECT knownForProfession, count(DISTINCT (nconst, tconst)) AS n FROM facts GROUP BY 1)
SELECT f.knownForProfession, f.genre, count(DISTINCT f.nconst) AS people, count(*) AS credits,
  round_even(count(*) / any_value(t.n) * 100, 2) AS share
FROM facts f JOIN totals t ON t.knownForProfession IS NOT DISTINCT FROM f.knownForProfession GROUP BY 1, 2"""

MISSING_LINKS = f"""{_BASE},
linked AS (SELECT {_REPAIRED} AS id FROM wd_people UNION SELECT {_REPAIRED} FROM wd_films),
candidates AS (
  SELECT DISTINCT 'person' AS kind, p.knownForProfession AS category, p.nconst AS id, n.primaryName AS name, c.credits
  FROM professions p JOIN people n ON n.nconst = p.nconst
  JOIN (SELECT nconst, count(DISTINCT tconst) AS credits FROM credit_batches GROUP BY 1) c ON c.nconst = p.nconst
  UNION ALL
  SELECT 'title', t.iType, t.tconst, {_read('b.primaryTitle')}, c.credits
  FROM titles t JOIN title_basics b ON b.tconst = t.tconst
  JOIN (SELECT tconst, count(DISTINCT nconst) AS credits FROM credit_batches GROUP BY 1) c ON c.tconst = t.tconst
)
SELECT kind, category, CAST(row_number() OVER (PARTITION BY kind, category ORDER BY credits DESC, id) AS INTEGER) AS place, id, name, credits
FROM candidates WHERE id NOT IN (SELECT id FROM linked WHERE id IS NOT NULL) QUALIFY place <= 100"""

EXPORT_PROFILES = f"""WITH years AS (
  SELECT nconst, string_agg(coalesce(CAST(y AS VARCHAR), 'NA'), ',' ORDER BY y NULLS LAST) AS iYears
  FROM (SELECT nconst, tconst, CAST(min(iYear) AS INTEGER) AS y FROM credit_batches GROUP BY 1, 2) GROUP BY 1
)
SELECT c.nconst, count(DISTINCT tconst) AS content, count(DISTINCT QID) AS contentQID, CAST(min(iYear) AS INTEGER) AS minReleaseYear,
  CAST(max(iYear) AS INTEGER) AS maxReleaseYear, any_value(y.iYears) AS iYears, {_FLAGS_FROM_CREDITS}
FROM credit_batches c JOIN years y ON y.nconst = c.nconst GROUP BY c.nconst"""


def reference_sql() -> dict[str, str]:
    """``{query name: DuckDB SQL}`` for every result the SQL can state."""
    out = {
        "people_crosswalk": PEOPLE_CROSSWALK,
        "title_crosswalk": TITLE_CROSSWALK,
        "agg_collapse_distinct": QID_TO_PEOPLE,
        "qid_shared_by_people": QIDS_SHARED_BY_PEOPLE,
        "qid_shared_by_titles": QIDS_SHARED_BY_TITLES,
        "people_enriched": PEOPLE_ENRICHED,
        "titles_enriched": TITLES_ENRICHED,
        "unknown_profession": UNKNOWN_PROFESSION,
        "person_professions": PERSON_PROFESSIONS,
        "profession_coverage": PROFESSION_COVERAGE,
        "sink_parquet": PROFESSION_COVERAGE,
        "person_credits": PERSON_CREDITS,
        "unreferenced_titles": UNREFERENCED_TITLES,
        "segment_person_stats": SEGMENT_PERSON_STATS,
        "sink_segments": SEGMENTED_CREDITS,
        "person_stats": PERSON_STATS,
        "person_profile": PERSON_PROFILE,
        "person_decades": PERSON_DECADES,
        "profession_members": PROFESSION_MEMBERS,
        "profession_summary": PROFESSION_SUMMARY,
        "profession_by_content": PROFESSION_BY_CONTENT,
        "profession_report": PROFESSION_REPORT,
        "profession_report_job": PROFESSION_REPORT,
        "profession_decades": PROFESSION_DECADES,
        "profession_content_decades": PROFESSION_CONTENT_DECADES,
        "profession_decade_report": PROFESSION_DECADE_REPORT,
        "decade_report_job": PROFESSION_DECADE_REPORT,
        "summary_view": SUMMARY_VIEW,
        "summary_page_job": SUMMARY_VIEW,
        "format_thousands": FORMATTED_COUNTS,
        "derive_columns": SUMMARY_LABELLED,
        "label_as_text": CONTENT_AS_TEXT,
        "join_null_safe": COVERAGE_BESIDE_SUMMARY,
        "sort_nulls_last": COVERAGE_SORTED,
        "distinct_rows": MEMBERSHIPS,
        "drop_columns": PROFESSIONS_WITHOUT_ID,
        "join_matched": PROFESSIONS_WITH_CONTENT,
        "union_by_name": CROSSWALKS_STACKED,
        "residual_review": RESIDUAL_REVIEW,
        "join_anti": UNLINKED_PEOPLE,
        "explode_delimited": KNOWN_FOR_TOKENS,
        "filter_not_sentinel": LISTING_PEOPLE,
        "project_rename": TITLE_COLUMNS,
        "filter_equals": FEATURE_FILMS,
        "filter_in_list": TELEVISION_TITLES,
        "scan_parquet": TITLES_AS_STORED,
        "scan_crosswalk": LINKS_IN_ORDER,
        "parse_number": START_YEARS,
        "bucket_floor": TITLE_DECADES,
        "percent_rounded": ADULT_SHARE,
        "agg_count": TITLE_POPULARITY,
        "agg_distinct": TITLE_HEADCOUNT,
        "agg_distinct_with_null": KINDS_PER_BATCH,
        "agg_distinct_where": LINKED_PEOPLE_PER_BATCH,
        "agg_min_max": YEAR_RANGE,
        "agg_sum_or_zero": ADULT_ROWS_OR_ZERO,
        "agg_sum_across": ADULT_ROWS,
        "agg_with_subtotals": KIND_SUBTOTALS,
        "filter_not_null": CREDITS_WITH_YEAR,
        "pivot_prefixed": DECADES_PER_BATCH,
        "join_left": CREDITS_WITH_TITLE_QID,
        "batch_folder_rollup_job": BATCH_ROLLUP,
        "infinite_to_null": BATCH_YEAR_RANGE,
        "scan_by_file": FILE_STATS,
        "scan_parquet_tree": CREDIT_TREE,
        "input_validation": INPUT_PROBLEMS,
        "edge_case_profile": EDGE_CASE_PROFILE,
        "full_refresh_job": REFRESH_MANIFEST,
        "rerun_after_stop": REFRESH_MANIFEST,
        "ingest_and_segment_job": INGEST_MANIFEST,
        "people_crosswalk_stream": PEOPLE_CROSSWALK,
        "title_crosswalk_stream": TITLE_CROSSWALK,
        "link_repair_job": REPAIRED_LINKS,
        "coverage_history": COVERAGE_HISTORY,
        "title_coverage_report": TITLE_COVERAGE,
        "profession_genre_report": PROFESSION_GENRES,
        "missing_link_worklist_job": MISSING_LINKS,
        "dump_refresh_job": PROFESSION_DECADE_REPORT,
    }
    out.update({f"credits_{s}": sql for s, sql in CREDITS_BY_SEGMENT.items()})
    return out
