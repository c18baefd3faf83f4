"""Careers by profession: how long people stay credited, and a fair sample of linked people to review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.aggregates import count_rows
from creditlens.functions.columns import bucket_floor, percent_rounded
from creditlens.plans.reference_sql import PERSON_PROFESSIONS

#: Careers by debut decade, from all pairs of a person's decades, in DuckDB.
CAREER_COHORTS_SQL = f"""
WITH active AS (SELECT DISTINCT nconst, CAST(floor(iYear / 10) * 10 AS INTEGER) AS decade FROM credit_batches WHERE iYear IS NOT NULL),
debuts AS (SELECT nconst, min(decade) AS debut FROM active GROUP BY 1),
counted AS (
  SELECT knownForProfession, debut, CAST((decade - debut) // 10 AS INTEGER) AS later, count(*) AS people
  FROM (SELECT DISTINCT nconst, knownForProfession FROM ({PERSON_PROFESSIONS})) JOIN debuts USING (nconst) JOIN active USING (nconst)
  GROUP BY 1, 2, 3
)
SELECT c.knownForProfession, c.debut, c.later, d.people AS cohort, c.people, round_even(c.people / d.people * 100, 2) AS share
FROM counted c JOIN counted d ON c.knownForProfession IS NOT DISTINCT FROM d.knownForProfession AND c.debut = d.debut AND d.later = 0
"""

#: The 50 linked people with the least tickets in each profession, in DuckDB.
REVIEW_SAMPLE_SQL = f"""
WITH weighted AS (SELECT nconst, count(DISTINCT tconst) AS weight FROM credit_batches GROUP BY 1),
tickets AS (SELECT nconst, weight, -ln((CAST('0x' || sha256(nconst)[:13] AS BIGINT) + 0.5::DOUBLE) / 4503599627370496) / weight AS ticket FROM weighted),
placed AS (
  SELECT knownForProfession, row_number() OVER (PARTITION BY knownForProfession ORDER BY ticket, nconst) AS place, nconst, QID, weight, ticket
  FROM (SELECT DISTINCT nconst, QID, knownForProfession FROM ({PERSON_PROFESSIONS}) WHERE QID IS NOT NULL) JOIN tickets USING (nconst)
)
SELECT * FROM placed WHERE place <= 50
"""


def career_cohorts(professions: DataFrame, credits: DataFrame) -> DataFrame:
    """People still credited so many decades after their debut: ``knownForProfession, debut, later, cohort, people, share``.

    ``cohort`` counts the people of a profession whose first credit with a year is in decade ``debut``,
    ``people`` those of them with a credit ``later`` decades after it, and ``share`` is the percentage.
    A gap does not end a career.  Someone with several professions counts once in each; repeated rows change nothing.
    """
    # A person has as many decades as there are in the data, so the set stays small however many credits they have.
    decades = credits.where("iYear IS NOT NULL").groupBy("nconst").agg(F.collect_set(bucket_floor("iYear")).alias("decades"))
    members = professions.select("nconst", "knownForProfession").distinct().join(decades, "nconst")
    spread = members.select("knownForProfession", F.array_min("decades").alias("debut"), F.explode("decades").alias("decade"))
    later = ((F.col("decade") - F.col("debut")) / 10).cast("int").alias("later")
    people = spread.groupBy("knownForProfession", "debut", later).agg(count_rows().alias("people"))
    # Everybody is active in their first decade, so its count is the cohort.
    cohort = F.expr("max(if(later = 0, people, NULL)) OVER (PARTITION BY knownForProfession, debut)")
    return people.withColumn("cohort", cohort).select(
        "knownForProfession", "debut", "later", "cohort", "people", percent_rounded("people", "cohort").alias("share"))


def review_sample(professions: DataFrame, credits: DataFrame, size: int = 50) -> DataFrame:
    """A sample of linked people for each profession: ``knownForProfession, place, nconst, QID, weight, ticket``.

    Everybody draws a ticket from a hash of their id, divided by ``weight``, their number of titles, and the
    ``size`` least tickets win.  So people with more credits are likelier to be checked, every run draws the
    same people, and the samples of parts of the people together hold the sample of all.
    Spark keeps the least tickets of each task before it shuffles, so a very common profession moves few rows.
    """
    weights = credits.groupBy("nconst").agg(F.count_distinct("tconst").alias("weight"))
    drawn = (F.conv(F.substring(F.sha2("nconst", 256), 1, 13), 16, 10).cast("long") + F.lit(0.5)) / F.lit(2.0**52)
    tickets = weights.withColumn("ticket", -F.log(drawn) / F.col("weight"))
    candidates = professions.where("QID IS NOT NULL").select("knownForProfession", "nconst", "QID").distinct().join(tickets, "nconst")
    placed = candidates.withColumn("place", F.expr("row_number() OVER (PARTITION BY knownForProfession ORDER BY ticket, nconst)"))
    return placed.where(F.col("place") <= size).select("knownForProfession", "place", "nconst", "QID", "weight", "ticket")
