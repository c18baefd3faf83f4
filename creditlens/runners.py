"""Ready-to-run queries: each function takes a ``SparkSession`` and the folder
holding the input tables (``<name>.parquet``) and returns a lazy DataFrame.

They wire the readers, plans and jobs of this package together for one named
result.  Jobs that write write under a fresh folder of the session's shared
work root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens import schemas
from creditlens.functions.columns import bucket_floor, parse_number, percent_rounded
from creditlens.functions.aggregates import count_rows
from creditlens.operators import relational as ops
from creditlens.plans import batches, careers, catalog, coverage, jobs, person_pairs, profiles, quality, reports
from creditlens.sources import readers, sinks, storage


# ------------------------------------------------------------------ helpers

def _table(spark: SparkSession, d: str, name: str) -> DataFrame:
    return readers.read_input(spark, d, name)


def _people_xwalk(spark, d):
    return catalog.people_crosswalk(_table(spark, d, "wd_people"))


def _title_xwalk(spark, d):
    return catalog.title_crosswalk(_table(spark, d, "wd_films"))


def _people(spark, d):
    return catalog.people_enriched(_table(spark, d, "name_basics"), _people_xwalk(spark, d))


def _titles(spark, d):
    return catalog.titles_enriched(_table(spark, d, "title_basics"), _title_xwalk(spark, d))


def _credits(spark, d):
    return catalog.person_credits(_people(spark, d), _titles(spark, d))


def _counted_credits(spark, d):
    """Credits for rollups, which count QID texts but do not return them."""
    return catalog.person_credits(_people(spark, d), catalog.with_short_qids(_titles(spark, d)))


def _professions(spark, d):
    return catalog.person_professions(_people(spark, d))


def _profile(spark, d):
    return profiles.person_profile(_counted_credits(spark, d), _people_xwalk(spark, d))


def _members(spark, d):
    return reports.profession_members(_professions(spark, d), _profile(spark, d))


def _members_decades(spark, d):
    rollup = profiles.person_rollup(_counted_credits(spark, d), _people_xwalk(spark, d))
    return reports.profession_members(_professions(spark, d), rollup, profiles.decade_columns())


def _decades(spark, d):
    return profiles.person_decades(_credits(spark, d))


def _batches(spark, d):
    return _table(spark, d, "credit_batches")


def _report(spark, d):
    return reports.profession_report(_members(spark, d))


# ------------------------------------------------------------------ catalog

def people_crosswalk(spark: SparkSession, d: str) -> DataFrame:
    return _people_xwalk(spark, d)


def title_crosswalk(spark: SparkSession, d: str) -> DataFrame:
    return _title_xwalk(spark, d)


def agg_collapse_distinct(spark: SparkSession, d: str) -> DataFrame:
    return catalog.ids_per_qid(_table(spark, d, "wd_people"))


def qid_shared_by_people(spark: SparkSession, d: str) -> DataFrame:
    return catalog.shared_qids(_table(spark, d, "wd_people"))


def qid_shared_by_titles(spark: SparkSession, d: str) -> DataFrame:
    return catalog.shared_qids(_table(spark, d, "wd_films"))


def people_enriched(spark: SparkSession, d: str) -> DataFrame:
    return _people(spark, d)


def titles_enriched(spark: SparkSession, d: str) -> DataFrame:
    return _titles(spark, d)


def unknown_profession(spark: SparkSession, d: str) -> DataFrame:
    return catalog.unknown_profession(_people(spark, d))


def person_professions(spark: SparkSession, d: str) -> DataFrame:
    return _professions(spark, d)


def profession_coverage(spark: SparkSession, d: str) -> DataFrame:
    return catalog.profession_coverage(_professions(spark, d))


def person_credits(spark: SparkSession, d: str) -> DataFrame:
    return _credits(spark, d)


def unreferenced_titles(spark: SparkSession, d: str) -> DataFrame:
    # Only the credits' title ids matter, and they are the listed known-for ids.
    return catalog.unreferenced_titles(_titles(spark, d), catalog.known_for_tokens(_people(spark, d)))


def explode_delimited(spark: SparkSession, d: str) -> DataFrame:
    people = readers.as_dump_read(_table(spark, d, "name_basics").select("nconst", "knownForTitles"))
    return ops.explode_delimited(people, "knownForTitles", ",", out="token").select("nconst", "token")


def distinct_rows(spark: SparkSession, d: str) -> DataFrame:
    return ops.distinct_rows(_professions(spark, d), "nconst", "knownForProfession")


def drop_columns(spark: SparkSession, d: str) -> DataFrame:
    return ops.drop_columns(_professions(spark, d), "nconst").select("QID", "knownForProfession")


def join_anti(spark: SparkSession, d: str) -> DataFrame:
    people = _table(spark, d, "name_basics").select("nconst")
    return ops.join_anti(people, _table(spark, d, "wd_people"), "nconst", "imdb")


# ----------------------------------------------------------- title columns

def project_rename(spark: SparkSession, d: str) -> DataFrame:
    return ops.project_rename(_table(spark, d, "title_basics"), {"tconst": "tconst", "iType": "titleType", "isAdult": "isAdult"})


def filter_equals(spark: SparkSession, d: str) -> DataFrame:
    return ops.filter_equals(_table(spark, d, "title_basics"), "titleType", "movie")


def filter_in_list(spark: SparkSession, d: str) -> DataFrame:
    return ops.filter_in_list(_table(spark, d, "title_basics"), "titleType", schemas.TV_KINDS)


def filter_not_sentinel(spark: SparkSession, d: str) -> DataFrame:
    people = readers.as_dump_read(_table(spark, d, "name_basics"))
    return ops.filter_not_sentinel(people, "knownForTitles", schemas.MISSING)


def parse_number_query(spark: SparkSession, d: str) -> DataFrame:
    titles = readers.as_dump_read(_table(spark, d, "title_basics").select("tconst", "startYear"))
    return titles.select("tconst", "startYear", parse_number("startYear").alias("iYear"))


def bucket_floor_query(spark: SparkSession, d: str) -> DataFrame:
    titles = readers.as_dump_read(_table(spark, d, "title_basics").select("tconst", "startYear"))
    return titles.select("tconst", bucket_floor(parse_number("startYear")).alias("decade"))


def percent_rounded_query(spark: SparkSession, d: str) -> DataFrame:
    titles = readers.as_dump_read(_table(spark, d, "title_basics").select("titleType", "isAdult"), ["titleType"])
    agg = titles.groupBy("titleType").agg(
        count_rows().alias("titles"), F.count(F.when(F.col("isAdult") == 1, F.lit(1))).alias("adult")
    )
    return agg.withColumn("adult_pct", percent_rounded("adult", "titles"))


def scan_parquet(spark: SparkSession, d: str) -> DataFrame:
    return readers.scan_parquet(spark, f"{d.rstrip('/')}/title_basics.parquet")


def scan_crosswalk(spark: SparkSession, d: str) -> DataFrame:
    return readers.scan_crosswalk(spark, f"{d.rstrip('/')}/wd_people.parquet")


# ----------------------------------------------------------- credit batches

def agg_count(spark: SparkSession, d: str) -> DataFrame:
    return batches.title_popularity(_batches(spark, d))


def agg_distinct(spark: SparkSession, d: str) -> DataFrame:
    return batches.title_headcount(_batches(spark, d))


def agg_distinct_with_null(spark: SparkSession, d: str) -> DataFrame:
    return batches.kinds_per_batch(_batches(spark, d))


def agg_distinct_where(spark: SparkSession, d: str) -> DataFrame:
    return batches.linked_people_per_batch(_batches(spark, d))


def agg_min_max(spark: SparkSession, d: str) -> DataFrame:
    return batches.year_range(_batches(spark, d))


def agg_sum_or_zero(spark: SparkSession, d: str) -> DataFrame:
    return batches.adult_rows_or_zero(_batches(spark, d))


def agg_sum_across(spark: SparkSession, d: str) -> DataFrame:
    return batches.adult_rows(_batches(spark, d))


def agg_with_subtotals(spark: SparkSession, d: str) -> DataFrame:
    return batches.kind_subtotals(_batches(spark, d))


def filter_not_null(spark: SparkSession, d: str) -> DataFrame:
    return batches.credits_with_year(_batches(spark, d))


def pivot_prefixed(spark: SparkSession, d: str) -> DataFrame:
    return batches.decades_per_batch(_batches(spark, d))


def join_left(spark: SparkSession, d: str) -> DataFrame:
    return batches.credits_with_title_qid(_batches(spark, d), _title_xwalk(spark, d))


def batch_folder_rollup_job(spark: SparkSession, d: str) -> DataFrame:
    out = storage.new_work_dir(spark, "batch-rollup")
    return jobs.batch_folder_rollup_job(spark, _batches(spark, d), out)


# ----------------------------------------------------------- segments, profiles

def credits_tv(spark: SparkSession, d: str) -> DataFrame:
    return profiles.credits_tv(_credits(spark, d))


def credits_games(spark: SparkSession, d: str) -> DataFrame:
    return profiles.credits_games(_credits(spark, d))


def credits_shorts(spark: SparkSession, d: str) -> DataFrame:
    return profiles.credits_shorts(_credits(spark, d))


def credits_videos(spark: SparkSession, d: str) -> DataFrame:
    return profiles.credits_videos(_credits(spark, d))


def credits_movies(spark: SparkSession, d: str) -> DataFrame:
    return profiles.credits_movies(_credits(spark, d))


def credits_adult(spark: SparkSession, d: str) -> DataFrame:
    return profiles.credits_adult(_credits(spark, d))


def segment_person_stats(spark: SparkSession, d: str) -> DataFrame:
    return profiles.segment_person_stats(_counted_credits(spark, d))


def person_stats(spark: SparkSession, d: str) -> DataFrame:
    return profiles.person_stats(_counted_credits(spark, d))


def person_profile(spark: SparkSession, d: str) -> DataFrame:
    return _profile(spark, d)


def person_decades(spark: SparkSession, d: str) -> DataFrame:
    return _decades(spark, d)


def join_matched(spark: SparkSession, d: str) -> DataFrame:
    stats = profiles.person_stats(_credits(spark, d)).select("nconst", "content")
    return ops.join_matched(_professions(spark, d).select("nconst", "knownForProfession"), stats, "nconst")


# ------------------------------------------------------------------ reports

def profession_members(spark: SparkSession, d: str) -> DataFrame:
    return _members(spark, d)


def profession_summary(spark: SparkSession, d: str) -> DataFrame:
    return reports.profession_summary(_members(spark, d))


def profession_by_content(spark: SparkSession, d: str) -> DataFrame:
    return reports.profession_by_content(_members(spark, d))


def profession_decades(spark: SparkSession, d: str) -> DataFrame:
    return reports.profession_decades(_members_decades(spark, d))


def profession_content_decades(spark: SparkSession, d: str) -> DataFrame:
    return reports.profession_content_decades(_members_decades(spark, d))


def profession_report(spark: SparkSession, d: str) -> DataFrame:
    return _report(spark, d)


def profession_report_approx(spark: SparkSession, d: str) -> DataFrame:
    return reports.profession_report_approx(_members(spark, d))


def profession_decade_report(spark: SparkSession, d: str) -> DataFrame:
    return reports.profession_decade_report(_members_decades(spark, d))


def derive_columns(spark: SparkSession, d: str) -> DataFrame:
    return reports.with_summary_label(reports.profession_summary(_members(spark, d)))


def label_as_text(spark: SparkSession, d: str) -> DataFrame:
    detail = reports.content_as_text(reports.profession_by_content(_members(spark, d)))
    return detail.select("knownForProfession", "content", "people")


def format_thousands(spark: SparkSession, d: str) -> DataFrame:
    return reports.formatted_counts(reports.profession_summary(_members(spark, d)))


def join_null_safe(spark: SparkSession, d: str) -> DataFrame:
    summary = reports.profession_summary(_members(spark, d))
    coverage = catalog.profession_coverage(_professions(spark, d))
    return reports.coverage_beside_summary(summary, coverage)


def sort_nulls_last(spark: SparkSession, d: str) -> DataFrame:
    return ops.sort_nulls_last(catalog.profession_coverage(_professions(spark, d)), "knownForProfession")


def union_by_name(spark: SparkSession, d: str) -> DataFrame:
    stacked = ops.union_by_name(_people_xwalk(spark, d), _title_xwalk(spark, d))
    return stacked.select("nconst", "tconst", "QID")


def summary_view(spark: SparkSession, d: str) -> DataFrame:
    return reports.summary_view(_report(spark, d))


def residual_review(spark: SparkSession, d: str) -> DataFrame:
    out = storage.new_work_dir(spark, "residual-review")
    unref = sinks.sink_parquet(unreferenced_titles(spark, d), f"{out}/unreferenced_titles")
    unknown = sinks.sink_parquet(unknown_profession(spark, d), f"{out}/unknown_profession")
    return reports.residual_review(spark.read.parquet(unref), spark.read.parquet(unknown))


def profession_coverage_approx(spark: SparkSession, d: str) -> DataFrame:
    return quality.profession_coverage_approx(_professions(spark, d))


def edge_case_profile(spark: SparkSession, d: str) -> DataFrame:
    return quality.edge_case_profile(_people(spark, d), _titles(spark, d), _table(spark, d, "wd_people"))


# ------------------------------------------------------------------- sinks

def sink_parquet(spark: SparkSession, d: str) -> DataFrame:
    path = f"{storage.new_work_dir(spark, 'sink-parquet')}/profession_coverage"
    coverage = catalog.profession_coverage(_professions(spark, d))
    sinks.sink_parquet(coverage, path)
    sinks.sink_parquet(coverage, path)
    return spark.read.parquet(path)


def sink_segments(spark: SparkSession, d: str) -> DataFrame:
    path = f"{storage.new_work_dir(spark, 'sink-segments')}/credits"
    sinks.sink_segments(_credits(spark, d), path, together=["tconst"])
    return spark.read.parquet(path).select("segment", *schemas.PERSON_CREDITS.fieldNames())


def sink_csv(spark: SparkSession, d: str) -> DataFrame:
    folder = f"{storage.new_work_dir(spark, 'sink-csv')}/profession_report"
    csv_file = sinks.sink_csv(_report(spark, d), folder)
    lines = spark.read.text(csv_file).withColumn("_pos", F.monotonically_increasing_id())
    # The report file is one file by design; numbering its lines is one ordered pass.
    numbered = lines.withColumn("line", F.row_number().over(Window.orderBy("_pos")).cast("long"))
    return numbered.select("line", F.col("value").alias("text")).orderBy("line")


def scan_csv(spark: SparkSession, d: str) -> DataFrame:
    folder = f"{storage.new_work_dir(spark, 'scan-csv')}/profession_report"
    return readers.scan_csv(spark, sinks.sink_csv(_report(spark, d), folder))


# -------------------------------------------------------------------- jobs

def ingest_and_segment_job(spark: SparkSession, d: str) -> DataFrame:
    return jobs.ingest_and_segment_job(spark, jobs.Inputs.load(spark, d), storage.new_work_dir(spark, "ingest"))


def full_refresh_job(spark: SparkSession, d: str) -> DataFrame:
    return jobs.full_refresh_job(spark, jobs.Inputs.load(spark, d), storage.new_work_dir(spark, "refresh"))


def profession_report_job(spark: SparkSession, d: str) -> DataFrame:
    report, _csv, _review = jobs.profession_report_job(
        spark, jobs.Inputs.load(spark, d), storage.new_work_dir(spark, "report")
    )
    return report


def decade_report_job(spark: SparkSession, d: str) -> DataFrame:
    report, _csv = jobs.decade_report_job(spark, jobs.Inputs.load(spark, d), storage.new_work_dir(spark, "decade-report"))
    return report


def summary_page_job(spark: SparkSession, d: str) -> DataFrame:
    _report_rows, csv_file, _review = jobs.profession_report_job(
        spark, jobs.Inputs.load(spark, d), storage.new_work_dir(spark, "summary-page")
    )
    return jobs.summary_page_job(spark, csv_file)


def input_validation(spark: SparkSession, d: str) -> DataFrame:
    return jobs.input_validation_job(spark, jobs.Inputs.load(spark, d), storage.new_work_dir(spark, "validation"))


# ------------------------------------------------------- coverage and missing links

def link_repair_job(spark: SparkSession, d: str) -> DataFrame:
    links = jobs.link_repair_job(spark, jobs.Inputs.load(spark, d), storage.new_work_dir(spark, "link-repair"))
    utc = F.expr("timestampadd(MICROSECOND, unix_micros(fetched_at), TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    return links.withColumn("fetched_at", utc)


def coverage_history(spark: SparkSession, d: str) -> DataFrame:
    return coverage.coverage_history(_professions(spark, d), _table(spark, d, "wd_people"))


def title_coverage_report(spark: SparkSession, d: str) -> DataFrame:
    return coverage.title_coverage(_titles(spark, d), _people(spark, d))


def profession_genre_report(spark: SparkSession, d: str) -> DataFrame:
    return coverage.profession_genres(_professions(spark, d), _people(spark, d), _table(spark, d, "title_basics"))


def missing_link_worklist_job(spark: SparkSession, d: str) -> DataFrame:
    people, titles = _people(spark, d), readers.as_dump_read(_table(spark, d, "title_basics").select("tconst", "primaryTitle"))
    names = people.select(F.col("nconst").alias("id"), F.col("primaryName").alias("name")).unionByName(
        titles.select(F.col("tconst").alias("id"), F.col("primaryTitle").alias("name")))
    links = _table(spark, d, "wd_people").unionByName(_table(spark, d, "wd_films"))
    return coverage.missing_links(people, _titles(spark, d), names, links, _batches(spark, d))


# ------------------------------------------------------------------- pairs of people

def similar_filmographies(spark: SparkSession, d: str) -> DataFrame:
    return person_pairs.similar_filmographies(_batches(spark, d))


# ------------------------------------------------------------------- careers

def career_cohorts(spark: SparkSession, d: str) -> DataFrame:
    return careers.career_cohorts(_professions(spark, d), _batches(spark, d))


def review_sample(spark: SparkSession, d: str) -> DataFrame:
    return careers.review_sample(_professions(spark, d), _batches(spark, d))
