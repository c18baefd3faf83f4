"""The seven-person catalog: every dataset checked against hand-derived results."""

import pytest

from creditlens import schemas
from creditlens.plans import catalog, profiles, reports
from tests.helpers import by_key

MISSING = schemas.MISSING


@pytest.fixture(scope="module")
def golden(spark):
    # Made-up people, titles and links, small enough to work out every result by hand.
    people = spark.createDataFrame(
        [
            ("nm1", "Ada", None, None, "actor,writer", "tt1,tt2,tt3,tt4"),
            ("nm2", "Bo", None, None, "actor", "tt1,tt5"),
            ("nm3", "Cy", None, None, MISSING, "tt6"),
            ("nm4", "Di", None, None, "writer", MISSING),
            ("nm5", "Ed", None, None, None, "tt9"),
            ("nm6", "Flo", None, None, "actor", "tt3,tt7"),
            ("nm7", "Gus", None, None, "actor", "tt2"),
        ],
        schemas.NAME_BASICS,
    )
    titles = spark.createDataFrame(
        [
            ("tt1", "movie", None, None, 0, "1994", None, None, None),
            ("tt2", "tvSeries", None, None, 0, "2005", None, None, None),
            ("tt3", "short", None, None, 0, MISSING, None, None, None),
            ("tt4", "movie", None, None, 1, "1999", None, None, None),
            ("tt5", "videoGame", None, None, 0, "2010", None, None, None),
            ("tt6", "video", None, None, 1, MISSING, None, None, None),
            ("tt7", "tvMovie", None, None, 0, "2001", None, None, None),
            ("tt8", "movie", None, None, 0, "1950", None, None, None),
        ],
        schemas.TITLE_BASICS,
    )
    wd_people = spark.createDataFrame(
        [("nm1", "Q9", 1, None), ("nm1", "Q10", 2, None), ("nm1", "Q9", 3, None), ("nm2", "Q20", 4, None), ("nm4", "Q40", 5, None)],
        schemas.LINKS,
    )
    wd_films = spark.createDataFrame(
        [("tt1", "Q100", 1, None), ("tt4", "Q100", 2, None), ("tt2", "Q200", 3, None), ("tt2", "Q201", 4, None)],
        schemas.LINKS,
    )
    px = catalog.people_crosswalk(wd_people)
    tx = catalog.title_crosswalk(wd_films)
    ppl = catalog.people_enriched(people, px)
    ttl = catalog.titles_enriched(titles, tx)
    credits = catalog.person_credits(ppl, ttl)
    professions = catalog.person_professions(ppl)
    profile = profiles.person_profile(credits, px)
    members = reports.profession_members(professions, profile)
    decades = profiles.person_decades(credits)
    return dict(px=px, tx=tx, people=ppl, titles=ttl, credits=credits, professions=professions,
                profile=profile, members=members, decades=decades)


def test_crosswalks_keep_first_seen_order(golden):
    assert {r.nconst: r.QID for r in golden["px"].collect()} == {"nm1": "Q9 || Q10", "nm2": "Q20", "nm4": "Q40"}
    assert {r.tconst: r.QID for r in golden["tx"].collect()} == {"tt1": "Q100", "tt2": "Q200 || Q201", "tt4": "Q100"}


def test_catalog_counts(golden):
    assert [r.nconst for r in catalog.unknown_profession(golden["people"]).collect()] == ["nm3"]
    assert golden["professions"].count() == 8
    assert golden["credits"].count() == 11
    assert [r.tconst for r in catalog.unreferenced_titles(golden["titles"], golden["credits"]).collect()] == ["tt8"]


def test_profession_coverage(golden):
    got = {r.knownForProfession: (r.n, r.nQID, r.per_nQID) for r in catalog.profession_coverage(golden["professions"]).collect()}
    assert got == {MISSING: (1, 0, 0.0), "actor": (4, 2, 50.0), "writer": (2, 2, 100.0), None: (1, 0, 0.0)}


def test_segments_overlap(golden):
    sizes = {name: f(golden["credits"]).count() for name, f in profiles.SEGMENT_FILTERS.items()}
    assert sizes == {"tv": 3, "games": 1, "shorts": 2, "videos": 1, "movies": 3, "adult": 2}
    stats = profiles.segment_person_stats(golden["credits"])
    assert stats.count() == 11
    nm1_movies = stats.where("segment = 'movies' AND nconst = 'nm1'").first()
    assert (nm1_movies.content, nm1_movies.contentQID, nm1_movies.minReleaseYear, nm1_movies.maxReleaseYear) == (2, 1, 1994, 1999)


def test_person_stats_and_profile(golden):
    stats = by_key(profiles.person_stats(golden["credits"]), "nconst")
    assert len(stats) == 6 and "nm4" not in stats
    assert (stats["nm1"]["content"], stats["nm1"]["contentQID"]) == (4, 2)
    assert (stats["nm1"]["minReleaseYear"], stats["nm1"]["maxReleaseYear"]) == (1994, 2005)
    prof = by_key(golden["profile"], "nconst")
    assert prof["nm1"]["iYears"] == "1994,1999,2005,NA"
    assert prof["nm1"]["QID"] == "Q9 || Q10"
    assert prof["nm3"]["minReleaseYear"] is None and prof["nm3"]["iYears"] == "NA"
    assert [prof["nm1"][f] for f in schemas.FLAG_COLUMNS] == [1, 1, 0, 1, 1, 0]


# Profession, content, people, credits, in_wikidata (report), in_wikidata (decade report),
# min year, max year, flags Adult TV Game Short Film Video.
REPORT = [
    (MISSING, "1", 1, 1, 1, 0, None, None, (1, 0, 0, 0, 0, 1)),
    (MISSING, "Summary", 1, 1, 1, 0, None, None, (1, 0, 0, 0, 0, 1)),
    ("actor", "1", 1, 1, 1, 0, 2005, 2005, (0, 1, 0, 0, 0, 0)),
    ("actor", "2", 2, 4, 2, 1, 1994, 2010, (0, 1, 1, 1, 1, 0)),
    ("actor", "4", 1, 4, 1, 1, 1994, 2005, (1, 1, 0, 1, 1, 0)),
    ("actor", "Summary", 4, 9, 3, 2, 1994, 2010, (1, 3, 1, 2, 2, 0)),
    ("writer", "4", 1, 4, 1, 1, 1994, 2005, (1, 1, 0, 1, 1, 0)),
    ("writer", "Summary", 1, 4, 1, 1, 1994, 2005, (1, 1, 0, 1, 1, 0)),
    (None, "1", 1, 1, 1, 0, None, None, (0, 0, 0, 0, 0, 0)),
    (None, "Summary", 1, 1, 1, 0, None, None, (0, 0, 0, 0, 0, 0)),
]


def test_profession_report_rows_and_order(golden):
    got = [
        (r.knownForProfession, r.content, r.people, r.credits, r.in_wikidata, r.minReleaseYear, r.maxReleaseYear,
         tuple(r[f] for f in schemas.FLAG_COLUMNS))
        for r in reports.profession_report(golden["members"]).collect()
    ]
    assert got == [row[:4] + (row[4],) + row[6:] for row in REPORT]


def test_decade_report_rows_and_order(golden):
    out = reports.profession_decade_report(golden["members"], golden["decades"]).collect()
    got = [
        (r.knownForProfession, r.content, r.people, r.credits, r.in_wikidata, r.minKnownForYear, r.maxKnownForYear,
         tuple(r[f] for f in schemas.FLAG_COLUMNS))
        for r in out
    ]
    assert got == [row[:4] + (row[5],) + row[6:] for row in REPORT]
    summary = {r.knownForProfession: (r.decade_1990, r.decade_2000, r.decade_2010, r.decade_NA)
               for r in out if r.content == "Summary"}
    assert summary == {MISSING: (None, None, None, 1), "actor": (3, 3, 1, 2), "writer": (2, 1, None, 1), None: (None, None, None, 1)}


def test_profession_decades_match_report_summary(golden):
    got = {r.knownForProfession: (r.decade_1990, r.decade_2000, r.decade_2010, r.decade_NA)
           for r in reports.profession_decades(golden["members"], golden["decades"]).collect()}
    assert got == {MISSING: (None, None, None, 1), "actor": (3, 3, 1, 2), "writer": (2, 1, None, 1), None: (None, None, None, 1)}


def test_summary_view_formats_counts(golden):
    view = reports.summary_view(reports.profession_report(golden["members"])).collect()
    assert [(r.knownForProfession, r.people, r.credits, r.anyAdult) for r in view] == [
        (MISSING, "1", "1", "1"), ("actor", "4", "9", "1"), ("writer", "1", "4", "1"), (None, "1", "1", "0")
    ]
