"""Jobs: atomic replacement, reruns after a stop, single-file reports, the stream."""

import os
import time

import pytest
from pyspark.sql import functions as F

from creditlens import schemas
from creditlens.plans import jobs
from creditlens.sources import sinks, storage
from creditlens.streaming import crosswalk_stream
from creditlens.plans.catalog import people_crosswalk


class Stop(Exception):
    pass


@pytest.fixture(scope="module")
def small_inputs(spark, data_root):
    return jobs.Inputs.load(spark, os.path.join(data_root, "sf0.001"))


def _manifest(df):
    return {r.dataset: r.rows for r in df.collect()}


def test_rerun_after_stop_equals_clean_run(spark, small_inputs, tmp_dir):
    clean = _manifest(jobs.full_refresh_job(spark, small_inputs, f"{tmp_dir}/clean"))
    assert set(clean) == set(jobs.REFRESH_DATASETS) and len(clean) == 21

    seen = []

    def stop(name, _path):
        seen.append(name)
        if len(seen) == 9:
            raise Stop(name)

    with pytest.raises(Stop):
        jobs.full_refresh_job(spark, small_inputs, f"{tmp_dir}/rerun", on_written=stop)
    rerun = _manifest(jobs.full_refresh_job(spark, small_inputs, f"{tmp_dir}/rerun"))
    assert rerun == clean
    for name in jobs.REFRESH_DATASETS:
        a = spark.read.parquet(f"{tmp_dir}/clean/{name}")
        b = spark.read.parquet(f"{tmp_dir}/rerun/{name}")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    csvs = storage.list_files(spark, f"{tmp_dir}/rerun/profession_report_csv", "*.csv")
    assert len(csvs) == 1


def test_sink_parquet_replaces(spark, tmp_dir):
    df = spark.range(5)
    sinks.sink_parquet(df, f"{tmp_dir}/t")
    sinks.sink_parquet(df, f"{tmp_dir}/t")
    assert spark.read.parquet(f"{tmp_dir}/t").count() == 5


def test_ingest_writes_empty_segments(spark, tmp_dir):
    # Made-up catalog with movie credits only, so five segments are empty.
    people = spark.createDataFrame([("nm0000001", "A", None, None, "actor", "tt0000001")], schemas.NAME_BASICS)
    titles = spark.createDataFrame([("tt0000001", "movie", "x", "x", 0, "1999", None, None, None)], schemas.TITLE_BASICS)
    links = spark.createDataFrame([], schemas.LINKS)
    manifest = _manifest(jobs.ingest_and_segment_job(spark, jobs.Inputs(people, titles, links, links), tmp_dir))
    assert manifest["credits_movies"] == 1 and manifest["credits_games"] == 0
    games = spark.read.parquet(f"{tmp_dir}/credits_games")
    assert games.columns == schemas.PERSON_CREDITS.fieldNames()
    assert manifest["segment_person_stats/movies"] == 1 and manifest["segment_person_stats/tv"] == 0


def test_long_qid_texts_are_not_copied_to_every_staged_credit(spark, tmp_dir):
    # Made-up catalog: two people known for a title with many links, one for a title with a single link.
    people = spark.createDataFrame(
        [(f"nm{i}", "A", None, None, "actor", t) for i, t in enumerate(("tt1", "tt1,tt2", "tt2,tt3"))], schemas.NAME_BASICS)
    titles = spark.createDataFrame([(t, "movie", "x", "x", 0, "1999", None, None, None) for t in ("tt1", "tt2", "tt3")], schemas.TITLE_BASICS)
    links = [("tt1", f"Q{i}", i) for i in range(100, 150)] + [("tt2", "Q7", 1)]
    films = spark.createDataFrame(links, "imdb string, QID string, ord long").withColumn("fetched_at", F.current_timestamp())
    staged = []

    def look(name, _path):
        if name == "credits_movies":
            [run] = storage.list_dirs(spark, f"{tmp_dir}/_staging")
            staged.extend(spark.read.parquet(f"{tmp_dir}/_staging/{run}/work/person_credits").collect())

    inputs = jobs.Inputs(people, titles, spark.createDataFrame([], schemas.LINKS), films)
    jobs.ingest_and_segment_job(spark, inputs, tmp_dir, on_written=look)
    assert len(staged) == 5 and max(len(r.QID or "") for r in staged) < 100
    text = " || ".join(f"Q{i}" for i in range(100, 150))
    movies = spark.read.parquet(f"{tmp_dir}/credits_movies").select("nconst", "tconst", "QID").collect()
    assert sorted(movies, key=lambda r: r[:2]) == [
        ("nm0", "tt1", text), ("nm1", "tt1", text), ("nm1", "tt2", "Q7"), ("nm2", "tt2", "Q7"), ("nm2", "tt3", None)]
    stats = spark.read.parquet(f"{tmp_dir}/segment_person_stats/movies").collect()
    assert {r.nconst: (r.content, r.contentQID) for r in stats} == {"nm0": (1, 1), "nm1": (2, 2), "nm2": (2, 1)}


def test_stream_survives_restart_and_late_rows(spark, tmp_dir):
    # Made-up link rows: the late row (fetched first, stored last) and a repeat.
    batches = [
        [("nm1", "Q2", 5, "2024-01-02 00:00:00"), ("nm2", "Q7", 1, "2024-01-02 00:00:00")],
        [("nm1", "Q1", 9, "2024-01-03 00:00:00"), ("nm1", "Q2", 5, "2024-01-03 00:00:00")],
        [("nm1", "Q1", 2, "2023-12-01 00:00:00")],
    ]
    landing, changes, ckpt = f"{tmp_dir}/landing", f"{tmp_dir}/changes", f"{tmp_dir}/ckpt"
    all_rows = []
    for i, batch in enumerate(batches):
        df = spark.createDataFrame(batch, "imdb string, QID string, ord long, fetched_at string").withColumn(
            "fetched_at", F.to_timestamp("fetched_at"))
        df.write.parquet(f"{landing}/arrival{i}")
        all_rows.extend(batch)
        q = crosswalk_stream.start_crosswalk_stream(spark, f"{landing}/*", changes, ckpt)
        q.awaitTermination()
    got = {r.nconst: r.QID for r in crosswalk_stream.current_people_crosswalk(spark, changes).collect()}
    batch_view = people_crosswalk(spark.createDataFrame([r[:3] for r in all_rows], "imdb string, QID string, ord long"))
    assert got == {r.nconst: r.QID for r in batch_view.collect()} == {"nm1": "Q1 || Q2", "nm2": "Q7"}


def test_stream_reads_files_dated_long_before_others(spark, tmp_dir):
    landing = f"{tmp_dir}/landing"
    for i, link in enumerate([("nm1", "Q1", 1), ("nm2", "Q2", 2)]):
        row = spark.createDataFrame([link], "imdb string, QID string, ord long").withColumn("fetched_at", F.current_timestamp())
        row.coalesce(1).write.parquet(f"{landing}/arrival{i}")
        if i:
            for name in os.listdir(f"{landing}/arrival{i}"):
                os.utime(f"{landing}/arrival{i}/{name}", (time.time() - 30 * 86400,) * 2)
        crosswalk_stream.start_crosswalk_stream(spark, f"{landing}/*", f"{tmp_dir}/changes", f"{tmp_dir}/ckpt").awaitTermination()
    assert {r.nconst for r in crosswalk_stream.current_people_crosswalk(spark, f"{tmp_dir}/changes").collect()} == {"nm1", "nm2"}


def test_profile_update_keeps_only_differences(spark, small_inputs, tmp_dir):
    jobs.full_refresh_job(spark, small_inputs, tmp_dir)
    assert jobs.profile_update_job(spark, small_inputs, tmp_dir).isEmpty()
    gone = small_inputs.name_basics.where(~F.col("nconst").endswith("7"))
    later = jobs.Inputs(gone, small_inputs.title_basics, small_inputs.wd_people, small_inputs.wd_films)
    before = {r.nconst for r in spark.read.parquet(f"{tmp_dir}/person_profile").collect()}
    changes = jobs.profile_update_job(spark, later, tmp_dir).collect()
    assert {r.nconst for r in changes} == {n for n in before if n.endswith("7")}
    assert {r.change for r in changes} == {"removed"}
    assert {r.nconst for r in spark.read.parquet(f"{tmp_dir}/person_profile").collect()} == {n for n in before if not n.endswith("7")}


def test_reports_from_stored_profiles_equal_those_from_credits(spark, small_inputs, tmp_dir):
    jobs.full_refresh_job(spark, small_inputs, f"{tmp_dir}/refresh")
    inf = float("inf")
    stored = spark.read.parquet(f"{tmp_dir}/refresh/person_profile").withColumns({
        "minReleaseYear": F.coalesce(F.col("minReleaseYear").cast("double"), F.lit(inf)),
        "maxReleaseYear": F.coalesce(F.col("maxReleaseYear").cast("double"), F.lit(-inf)),
    })
    stored.repartition(3).write.parquet(f"{tmp_dir}/profiles/nested")
    got = jobs.stored_profile_reports_job(
        spark, f"{tmp_dir}/profiles", small_inputs.name_basics, small_inputs.wd_people, f"{tmp_dir}/reports")
    for name in ("profession_report", "profession_decade_report"):
        a, b = (spark.read.parquet(f"{tmp_dir}/{run}/{name}") for run in ("refresh", "reports"))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert got.count() == b.count()
