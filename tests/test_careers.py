"""Careers by debut decade and the review sample, against SQL and on made-up people."""

import os

import duckdb
import pytest
from tests.helpers import as_bag

from creditlens import runners
from creditlens.plans import careers


@pytest.mark.parametrize("query, sql", [("career_cohorts", careers.CAREER_COHORTS_SQL), ("review_sample", careers.REVIEW_SAMPLE_SQL)])
def test_queries_match_sql(spark, sf001, query, sql):
    con = duckdb.connect()
    for name in ("name_basics", "wd_people", "credit_batches"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf001, name)}.parquet')")
    got = getattr(runners, query)(spark, sf001)
    want = con.execute(f"SELECT {', '.join(got.columns)} FROM ({sql})").fetchall()
    assert want and as_bag(got.collect()) == as_bag(want)


def test_gap_does_not_end_a_career(spark):
    professions = spark.createDataFrame([("a", "actor"), ("a", "actor"), ("a", None), ("b", "actor"), ("c", "actor")], "nconst string, knownForProfession string")
    credits = spark.createDataFrame([("a", 1955), ("a", 1951), ("a", 1978), ("b", 1959), ("c", None), ("d", 1950)], "nconst string, iYear int")
    got = {tuple(r) for r in careers.career_cohorts(professions, credits).collect()}
    assert got == {("actor", 1950, 0, 2, 2, 100.0), ("actor", 1950, 2, 2, 1, 50.0), (None, 1950, 0, 1, 1, 100.0), (None, 1950, 2, 1, 1, 100.0)}
    assert careers.career_cohorts(professions, credits.limit(0)).isEmpty()


def test_samples_of_parts_hold_the_sample_of_all(spark):
    people = spark.createDataFrame([(f"nm{i}", f"Q{i}" if i % 5 else None, "actor") for i in range(300)], "nconst string, QID string, knownForProfession string")
    credits = spark.createDataFrame([(f"nm{i}", f"tt{t}") for i in range(300) for t in range(1 + 20 * (i % 3 == 0))], "nconst string, tconst string")

    def drawn(rows):
        return {r.nconst for r in careers.review_sample(rows, credits, size=30).collect()}

    whole = drawn(people)
    assert len(whole) == 30 and whole <= drawn(people.where("hash(nconst) % 2 = 0")) | drawn(people.where("hash(nconst) % 2 <> 0"))
    assert whole == drawn(people.unionByName(people).repartition(5))
    assert sum(int(n[2:]) % 3 == 0 for n in whole) > 20  # a third of the people, with 21 times the weight
