"""Reports that follow their inputs: updates from changed people, and columns for the decades that occur."""

import os

import pytest
from pyspark.sql import functions as F
from tests.helpers import as_bag

from creditlens import runners, schemas
from creditlens.plans import jobs, reports
from creditlens.sources import readers, storage


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def _without(inputs):
    """The inputs before some people, links and years were known."""
    people = inputs.name_basics.where(~F.col("nconst").endswith("1")).withColumn(
        "primaryProfession", F.when(F.col("nconst").endswith("5"), "director,of one").otherwise(F.col("primaryProfession")))
    titles = inputs.title_basics.withColumn("startYear", F.when(F.col("tconst").endswith("1"), "1891").otherwise(F.col("startYear")))
    return jobs.Inputs(people, titles, inputs.wd_people.where(~F.col("imdb").endswith("3")), inputs.wd_films)


def test_updated_reports_equal_new_ones(spark, tables, tmp_dir):
    today = jobs.Inputs.load(spark, tables)
    first = jobs.report_update_job(spark, _without(today), tmp_dir)
    assert {r.change for r in first.collect()} == {"added"}
    before = {(r.knownForProfession, r.content): r for r in spark.read.parquet(f"{tmp_dir}/profession_decade_report").collect()}
    before_names = {(r.knownForProfession, r.content): r for r in spark.read.parquet(f"{tmp_dir}/profession_report").collect()}

    changes = {(r.knownForProfession, r.content): r for r in jobs.report_update_job(spark, today, tmp_dir).collect()}
    for name in ("profession_report", "profession_decade_report"):
        stored, new = spark.read.parquet(f"{tmp_dir}/{name}"), getattr(runners, name)(spark, tables)
        assert stored.dtypes == new.dtypes and as_bag(stored.collect()) == as_bag(new.collect())
        assert len(storage.list_files(spark, f"{tmp_dir}/{name}_csv", "*.csv")) == 1

    after = {(r.knownForProfession, r.content): r for r in runners.profession_decade_report(spark, tables).collect()}
    after_names = {(r.knownForProfession, r.content): r for r in runners.profession_report(spark, tables).collect()}
    differ = {k for k in before | after if before.get(k) != after.get(k) or before_names.get(k) != after_names.get(k)}
    assert set(changes) == differ and ("of one", "Summary") in differ
    for k, r in changes.items():
        assert r.change == ("added" if k not in before else "removed" if k not in after else "changed")
        assert (r.people_before, r.in_wikidata_after) == (k in before and before[k].people or None, after[k].in_wikidata if k in after else None)
    assert jobs.report_update_job(spark, today, tmp_dir).isEmpty()


def test_first_report_update_writes_each_stored_table_once(spark, tables, tmp_dir, monkeypatch):
    staged, stage = {}, jobs._Run.stage

    def spy(run, name, df):
        table = stage(run, name, df)
        staged[name] = {f.rsplit("/", 1)[-1] for f in table.inputFiles()}
        return table

    monkeypatch.setattr(jobs._Run, "stage", spy)
    jobs.report_update_job(spark, jobs.Inputs.load(spark, tables), tmp_dir)
    assert "changed_members" not in staged
    for name in ("members", "sums", "values", "rows", "changes"):
        kept = storage.list_files(spark, f"{tmp_dir}/report_state/{name}", "*.parquet")
        assert {f.rsplit("/", 1)[-1] for f in kept} == staged[name]


def test_every_decade_that_occurs_has_a_column(spark, tmp_dir):
    people = [("nm1", "A", "actor", "tt1,tt2"), ("nm2", "B", None, "tt2")]
    titles = [("tt1", "movie", "1888", 0), ("tt2", "movie", "2031", 0)]
    inputs = jobs.Inputs(
        spark.createDataFrame([(*p[:2], "\\N", "\\N", *p[2:]) for p in people], schemas.NAME_BASICS),
        spark.createDataFrame([(t, k, "T", "T", a, y, "\\N", "\\N", "\\N") for t, k, y, a in titles], "tconst string, titleType string, primaryTitle string, originalTitle string, isAdult int, startYear string, endYear string, runtimeMinutes string, genres string"),
        *(spark.createDataFrame([], "imdb string, QID string, ord long, fetched_at timestamp") for _ in range(2)))
    rows, csv_file = jobs.observed_decade_report_job(spark, inputs, tmp_dir)
    assert [c for c in rows.columns if c.startswith("decade_")] == ["decade_1880", "decade_2030"]
    cells = reports.published_decade_cells(readers.scan_csv(spark, csv_file))
    assert [tuple(r) for r in cells.where("content = 'Summary'").collect()] == [
        ("actor", "Summary", "1880", 1, 1), ("actor", "Summary", "2030", 2, 1), (None, "Summary", "1880", 1, None), (None, "Summary", "2030", 2, 1)]
