"""Batch jobs: ingest and segmentation, the two reports, the summary page, the
batch-folder rollup, input validation and the full refresh.

Jobs take DataFrames (or a tables folder) and an output root, write their
datasets through a ``StagedPublisher`` and return a manifest or the published
rows.  Shared intermediates are written once to the run's staging folder and
read back, which cuts the lineage (a lost executor recomputes from the last
written table, not from the raw inputs) and lets every later dataset reuse
them instead of re-running the joins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens import schemas
from creditlens.functions.columns import parse_number
from creditlens.plans import catalog, coverage, profiles, reports, updates
from creditlens.plans.batches import batch_rollup, export_profiles
from creditlens.plans.quality import input_problems
from creditlens.sources import readers, storage
from creditlens.sources.sinks import StagedPublisher

Progress = Callable[[str, str], None]


@dataclass
class Inputs:
    """The four inputs of the catalog jobs."""

    name_basics: DataFrame
    title_basics: DataFrame
    wd_people: DataFrame
    wd_films: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "Inputs":
        """Read ``<tables_dir>/<name>.parquet`` for each input by its declared schema."""
        return cls(*(readers.read_input(spark, tables_dir, n) for n in ("name_basics", "title_basics", "wd_people", "wd_films")))

    @classmethod
    def from_dumps(cls, spark: SparkSession, people_dump: str, title_dump: str, wd_people: DataFrame, wd_films: DataFrame) -> "Inputs":
        """Read both gzipped text dumps into typed tables.

        One task has to unpack a gzip file, so each dump is stored as Parquet once, in
        many parts, and all later steps read that.  Both are unpacked at the same time.
        """
        work = storage.new_work_dir(spark, "dumps")
        people = readers.scan_tsv(spark, people_dump, schemas.NAME_BASICS.fieldNames())
        titles = readers.scan_tsv(spark, title_dump, schemas.TITLE_BASICS.fieldNames())
        titles = titles.withColumn("isAdult", parse_number("isAdult"))
        with ThreadPoolExecutor(2) as pool:
            list(pool.map(lambda table, name: table.write.parquet(f"{work}/{name}"), (people, titles), ("people", "titles")))
        return cls(spark.read.parquet(f"{work}/people"), spark.read.parquet(f"{work}/titles"), wd_people, wd_films)


SEGMENT_DATASETS = {name: f"credits_{name}" for name in schemas.SEGMENT_NAMES}

INGEST_DATASETS = (
    "unknown_profession",
    "person_professions",
    "profession_coverage",
    "unreferenced_titles",
    *SEGMENT_DATASETS.values(),
    *[f"segment_person_stats/{s}" for s in schemas.SEGMENT_NAMES],
)

REFRESH_DATASETS = (
    *INGEST_DATASETS,
    "person_profile",
    "person_decades",
    "residual_review",
    "profession_report",
    "profession_decade_report",
)


class _Run:
    """One job run: a publisher plus helpers to stage and reread intermediates."""

    def __init__(self, spark: SparkSession, out_root: str, on_written: Progress | None):
        self.spark = spark
        self.pub = StagedPublisher(spark, out_root)
        self.on_written = on_written
        self.written: dict[str, str] = {}

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write an intermediate to this run's staging folder and read it back."""
        path = f"{self.pub.staging}/work/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def keep(self, name: str, dataset: str) -> None:
        """Move a staged intermediate that no later step reads into the staged copy of ``dataset``."""
        if not storage.rename(self.spark, f"{self.pub.staging}/work/{name}", self.pub.staged(f"{dataset}/{name}")):
            raise RuntimeError(f"could not keep {name} in {dataset}")

    def _done(self, name: str, path: str) -> None:
        self.written[name] = path
        if self.on_written is not None:
            self.on_written(name, path)

    def publish(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        path = self.pub.write_parquet(name, df, *partition_by)
        self._done(name, path)
        return self.spark.read.parquet(path)

    def publish_parts(self, names: dict[str, str], df: DataFrame, column: str) -> None:
        """Write ``df`` once, partitioned by ``column``; publish part ``v`` as ``names[v]``."""
        staged = self.pub.staged(f"_parts_{column}_{len(self.written)}")
        df.write.mode("overwrite").partitionBy(column).parquet(staged)
        empty = df.drop(column).limit(0)
        for value, name in names.items():
            part = f"{staged}/{column}={value}"
            if not storage.exists(self.spark, part):
                empty.write.mode("overwrite").parquet(part)
            storage.rename(self.spark, part, self.pub.staged(name))
            self._done(name, self.pub.publish(name))

    def publish_csv(self, name: str, df: DataFrame) -> str:
        return self.pub.write_csv(name, df)

    def manifest(self, names) -> DataFrame:
        """One row per dataset with its row count, read back from what was published."""
        rows = [(n, self.spark.read.parquet(self.written[n]).count()) for n in names]
        schema = T.StructType([T.StructField("dataset", T.StringType()), T.StructField("rows", T.LongType())])
        return self.spark.createDataFrame(rows, schema)


@dataclass
class Catalog:
    """Intermediates shared by the datasets of one run; ``credits`` have short QIDs (``catalog.with_short_qids``)."""

    people_xwalk: DataFrame
    people: DataFrame
    titles: DataFrame
    credits: DataFrame


def _catalog(run: _Run, inputs: Inputs) -> Catalog:
    people_xwalk = run.stage("people_crosswalk", catalog.people_crosswalk(inputs.wd_people))
    title_xwalk = catalog.title_crosswalk(inputs.wd_films)
    people = run.stage("people_enriched", catalog.people_enriched(inputs.name_basics, people_xwalk))
    titles = run.stage("titles_enriched", catalog.titles_enriched(inputs.title_basics, title_xwalk))
    credits = run.stage("person_credits", catalog.person_credits(people, catalog.with_short_qids(titles)))
    return Catalog(people_xwalk, people, titles, credits)


def _ingest(run: _Run, cat: Catalog) -> DataFrame:
    run.publish("unknown_profession", catalog.unknown_profession(cat.people))
    professions = run.publish("person_professions", catalog.person_professions(cat.people))
    run.publish("profession_coverage", catalog.profession_coverage(professions))
    run.publish("unreferenced_titles", catalog.unreferenced_titles(cat.titles, cat.credits))
    # Written one by one: a write of all segments at once would first sort the credits with their QID texts.
    credits = catalog.with_full_qids(cat.credits, cat.titles)
    for segment, name in SEGMENT_DATASETS.items():
        run.publish(name, profiles.SEGMENT_FILTERS[segment](credits))
    stats = profiles.segment_person_stats(cat.credits)
    run.publish_parts({s: f"segment_person_stats/{s}" for s in schemas.SEGMENT_NAMES}, stats, "segment")
    return professions


def ingest_and_segment_job(
    spark: SparkSession, inputs: Inputs, out_root: str, on_written: Progress | None = None
) -> DataFrame:
    """Load people, titles and both link tables; write the sixteen stage datasets.

    Returns the manifest: one row per written dataset with its row count.
    """
    run = _Run(spark, out_root, on_written)
    _ingest(run, _catalog(run, inputs))
    manifest = run.manifest(INGEST_DATASETS)
    run.pub.finish()
    return manifest


def _members(run: _Run, cat: Catalog, professions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Publish the profile; stage the members with their decade cells.

    Profile and decade cells come from one per-person aggregate, staged once.
    """
    rollup = run.stage("person_rollup", profiles.person_rollup(cat.credits, cat.people_xwalk))
    run.publish("person_profile", rollup.select(*profiles.PROFILE_COLUMNS))
    members = run.stage(
        "profession_members", reports.profession_members(professions, rollup, profiles.decade_columns())
    )
    return rollup, members


def _leftovers(run: _Run) -> DataFrame:
    """Reload the two leftover sets from their published folders, for review."""
    unref = run.spark.read.parquet(run.written["unreferenced_titles"])
    unknown = run.spark.read.parquet(run.written["unknown_profession"])
    return run.publish("residual_review", reports.residual_review(unref, unknown))


def full_refresh_job(
    spark: SparkSession, inputs: Inputs, out_root: str, on_written: Progress | None = None
) -> DataFrame:
    """Ingest, segmentation, profiles and both reports in one run; returns the manifest.

    Every dataset is replaced atomically, so rerunning after a stop, with no
    cleanup, ends with the same outputs as one uninterrupted run.
    """
    run = _Run(spark, out_root, on_written)
    cat = _catalog(run, inputs)
    professions = _ingest(run, cat)
    rollup, members = _members(run, cat, professions)
    run.publish("person_decades", profiles.decades_of(rollup))
    _leftovers(run)
    report = run.publish("profession_report", reports.profession_report(members))
    run.publish_csv("profession_report_csv", reports.order_report(report))
    decade_report = run.publish("profession_decade_report", reports.profession_decade_report(members))
    run.publish_csv("profession_decade_report_csv", reports.order_report(decade_report))
    manifest = run.manifest(REFRESH_DATASETS)
    run.pub.finish()
    return manifest


def profession_report_job(spark: SparkSession, inputs: Inputs, out_root: str) -> tuple[DataFrame, str, DataFrame]:
    """Build the profession report, publish it as one ordered CSV, reload the leftovers.

    Returns ``(report rows in order, CSV file path, residual review rows)``.
    """
    run = _Run(spark, out_root, None)
    cat = _catalog(run, inputs)
    run.publish("unknown_profession", catalog.unknown_profession(cat.people))
    run.publish("unreferenced_titles", catalog.unreferenced_titles(cat.titles, cat.credits))
    professions = run.stage("person_professions", catalog.person_professions(cat.people))
    _rollup, members = _members(run, cat, professions)
    report = run.publish("profession_report", reports.profession_report(members))
    csv_file = run.publish_csv("profession_report_csv", reports.order_report(report))
    review = _leftovers(run)
    run.pub.finish()
    return reports.order_report(report), csv_file, review


def decade_report_job(spark: SparkSession, inputs: Inputs, out_root: str) -> tuple[DataFrame, str]:
    """Build the decade profession report and publish it as one ordered CSV."""
    run = _Run(spark, out_root, None)
    cat = _catalog(run, inputs)
    professions = run.stage("person_professions", catalog.person_professions(cat.people))
    _rollup, members = _members(run, cat, professions)
    report = run.publish("profession_decade_report", reports.profession_decade_report(members))
    csv_file = run.publish_csv("profession_decade_report_csv", reports.order_report(report))
    run.pub.finish()
    return reports.order_report(report), csv_file


def observed_decade_report_job(spark: SparkSession, inputs: Inputs, out_root: str) -> tuple[DataFrame, str]:
    """The decade report with a column for each decade that occurs in the credits, and no other.

    ``decade_NA`` is there if a credit lacks a year.  Returns the rows in order and the CSV file's path.
    """
    run = _Run(spark, out_root, None)
    cat = _catalog(run, inputs)
    decades, years_missing = profiles.observed_decades(cat.credits)
    professions = run.stage("person_professions", catalog.person_professions(cat.people))
    rollup = run.stage("person_rollup", profiles.person_rollup(cat.credits, cat.people_xwalk, decades))
    members = run.stage("members", reports.profession_members(professions, rollup, profiles.decade_columns(decades)))
    report = reports.profession_decade_report(members, decades=decades)
    report = run.publish("profession_decade_report", report if years_missing else report.drop("decade_NA"))
    csv_file = run.publish_csv("profession_decade_report_csv", reports.order_report(report))
    run.pub.finish()
    return reports.order_report(report), csv_file


def report_update_job(spark: SparkSession, inputs: Inputs, out_root: str) -> DataFrame:
    """Bring both profession reports under ``out_root`` to the state of ``inputs``; return the rows that changed.

    Today's members are compared with the stored ones, and only those that differ reach the
    reports (see ``plans.updates``).  The first run stores all there is, so every row is added.  What the next run
    starts from is replaced last and at once: a run that was stopped is done anew and finds the same changes.
    """
    run = _Run(spark, out_root, None)
    cat = _catalog(run, inputs)
    professions = run.stage("person_professions", catalog.person_professions(cat.people))
    rollup = run.stage("person_rollup", profiles.person_rollup(cat.credits, cat.people_xwalk))
    kept = {"members": run.stage("members", reports.profession_members(professions, rollup, profiles.decade_columns()))}

    def stored(name: str, like: DataFrame) -> DataFrame:
        path = f"{run.pub.path('report_state')}/{name}"
        return spark.read.parquet(path) if storage.exists(spark, path) else like.limit(0)

    if storage.exists(spark, run.pub.path("report_state")):
        changed = run.stage("changed_members", updates.member_changes(stored("members", kept["members"]), kept["members"]))
    else:
        changed = kept["members"].withColumn("times", F.lit(1))
    for name, added, keys in (("sums", updates.summed(changed), updates.ROW), ("values", updates.counted(changed), updates.VALUE)):
        kept[name] = run.stage(name, updates.merged(stored(name, added), added, keys))
    kept["rows"] = run.stage("rows", updates.report_rows(kept["sums"], kept["values"]))
    kept["changes"] = run.stage("changes", updates.report_changes(stored("rows", kept["rows"]), kept["rows"]))
    for name, report in (("profession_report", updates.as_profession_report), ("profession_decade_report", updates.as_decade_report)):
        rows = run.publish(name, report(kept["rows"]))
        run.publish_csv(f"{name}_csv", reports.order_report(rows))
    for name in kept:
        run.keep(name, "report_state")
    state = run.pub.publish("report_state")
    run.pub.finish()
    return spark.read.parquet(f"{state}/changes")


def summary_page_job(spark: SparkSession, csv_path: str) -> DataFrame:
    """The page's summary table from a published report CSV (read as text, NA as NULL)."""
    rows = readers.scan_csv(spark, csv_path)
    summary = rows.where(F.col("content") == F.lit(reports.SUMMARY))
    return summary.select(
        "knownForProfession",
        reports.format_thousands(F.col("people").cast("long")).alias("people"),
        reports.format_thousands(F.col("credits").cast("long")).alias("credits"),
        F.col("minReleaseYear").cast("int").alias("minReleaseYear"),
        F.col("maxReleaseYear").cast("int").alias("maxReleaseYear"),
        reports.format_thousands(F.col("anyAdult").cast("long")).alias("anyAdult"),
    )


def batch_folder_rollup_job(spark: SparkSession, credits: DataFrame, out_root: str, batch: str = "batch") -> DataFrame:
    """Roll up each credit file on its own; write one rollup per file and their union.

    ``credits`` carries the file name in ``batch`` (see ``readers.scan_by_file``).
    All files are rolled up in one aggregate keyed on ``(batch, nconst)``; the
    result is written partitioned by file, one folder per input file, and the
    union is written as one table from those folders.
    """
    run = _Run(spark, out_root, None)
    per_file = run.publish("per_file", batch_rollup(credits, batch), batch)
    union = run.publish("all_files", per_file)
    run.pub.finish()
    return union.select(batch, "nconst", "content", "contentQID", "minReleaseYear", "maxReleaseYear")


def input_validation_job(spark: SparkSession, inputs: Inputs, out_root: str) -> DataFrame:
    """Write the rows that break the id and year shapes to a quarantine; inputs stay as they are."""
    run = _Run(spark, out_root, None)
    bad = input_problems(inputs.name_basics, inputs.title_basics, inputs.wd_people, inputs.wd_films)
    quarantined = run.publish("quarantine", bad)
    run.pub.finish()
    return quarantined


def dump_refresh_job(
    spark: SparkSession, people_dump: str, title_dump: str, wd_people: DataFrame, wd_films: DataFrame, out_root: str
) -> DataFrame:
    """The full refresh from the two published text dumps; returns the decade report in order."""
    full_refresh_job(spark, Inputs.from_dumps(spark, people_dump, title_dump, wd_people, wd_films), out_root)
    return reports.order_report(spark.read.parquet(f"{out_root.rstrip('/')}/profession_decade_report"))


def link_repair_job(spark: SparkSession, inputs: Inputs, out_root: str) -> DataFrame:
    """Repair ids and merge repeats in both link tables; set links that name nobody aside.

    Writes ``wd_people`` and ``wd_films`` with the known links in the inputs' columns,
    ``quarantine`` with the others and ``links`` with all of them, which it returns.
    """
    run = _Run(spark, out_root, None)
    people = coverage.repaired_links(inputs.wd_people, inputs.name_basics.select("nconst"), "wd_people")
    titles = coverage.repaired_links(inputs.wd_films, inputs.title_basics.select("tconst"), "wd_films")
    links = run.publish("links", people.unionByName(titles))
    for source in ("wd_people", "wd_films"):
        known = links.where(F.col("known") & (F.col("source") == source))
        run.publish(source, known.select(F.col("id").alias("imdb"), "QID", "ord", "fetched_at"))
    run.publish("quarantine", links.where(~F.col("known")))
    run.pub.finish()
    return links


def profile_update_job(spark: SparkSession, inputs: Inputs, out_root: str) -> DataFrame:
    """Bring ``out_root/person_profile`` to the state of ``inputs``; return whose profile changed.

    The changes are stored before the profiles are replaced, so a job stopped in
    between finds the same changes again.
    """
    run = _Run(spark, out_root, None)
    cat = _catalog(run, inputs)
    today = run.stage("person_profile", profiles.person_profile(cat.credits, cat.people_xwalk))
    before = spark.read.parquet(run.pub.path("person_profile"))
    changes = run.publish("profile_changes", profiles.profile_changes(before, today))
    run.publish("person_profile", today)
    run.pub.finish()
    return changes


def credit_folder_profile_job(spark: SparkSession, credit_folder: str, out_root: str) -> DataFrame:
    """Roll up every credit file under a folder on its own, then store one profile per person over all."""
    credits = readers.scan_by_file(spark, credit_folder)
    batch_folder_rollup_job(spark, credits, out_root)
    run = _Run(spark, out_root, None)
    stored = run.publish("profiles", export_profiles(credits))
    run.pub.finish()
    return stored


def stored_profile_reports_job(
    spark: SparkSession,
    profile_folder: str,
    name_basics: DataFrame,
    wd_people: DataFrame,
    out_root: str,
    decades: Sequence[int] = schemas.DEFAULT_DECADES,
) -> DataFrame:
    """Both profession reports from a folder of stored profiles; returns the decade report in order."""
    run = _Run(spark, out_root, None)
    people_xwalk = run.stage("people_crosswalk", catalog.people_crosswalk(wd_people))
    stored = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").parquet(profile_folder)
    profile = profiles.from_stored(stored, people_xwalk, decades)
    professions = catalog.person_professions(catalog.people_enriched(name_basics, people_xwalk))
    members = run.stage("members", reports.profession_members(professions, profile, profiles.decade_columns(decades)))
    report = run.publish("profession_report", reports.profession_report(members))
    run.publish_csv("profession_report_csv", reports.order_report(report))
    decade_report = run.publish("profession_decade_report", reports.profession_decade_report(members, decades=decades))
    run.publish_csv("profession_decade_report_csv", reports.order_report(decade_report))
    run.pub.finish()
    return reports.order_report(decade_report)
