"""Plan checks: no Python UDFs, no Cartesian products, pushed filters and pruned reads."""

import pytest

from creditlens import runners
from creditlens.plans import batches, profiles, quality, reports
from creditlens.sources import readers
from tests.helpers import as_bag

NAMES = ["profession_report", "profession_decade_report", "person_profile", "segment_person_stats",
         "join_left", "agg_distinct", "unreferenced_titles", "people_crosswalk"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_python_or_cartesian(spark, sf001, name):
    plan = _plan(getattr(runners, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(runners.filter_equals(spark, sf001).select("tconst"))
    assert "PushedFilters: [IsNotNull(titleType), EqualTo(titleType,movie)]" in plan
    assert "ReadSchema: struct<tconst:string,titleType:string>" in plan


def test_credit_scan_is_pruned(spark, sf001):
    plan = _plan(runners.agg_count(spark, sf001))
    assert "ReadSchema: struct<tconst:string>" in plan


def test_hot_title_is_split_over_tasks(spark, sf001):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        credits = runners._batches(spark, sf001).repartition(8)  # a partition is split between the tasks that wrote it
        joined = batches.credits_with_title_qid(credits, runners._title_xwalk(spark, sf001))
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_rollup_decade_cells_equal_the_pivot(spark, sf001):
    credits = runners._credits(spark, sf001)
    rollup = profiles.person_rollup(credits, runners._people_xwalk(spark, sf001))
    assert as_bag(profiles.decades_of(rollup).collect()) == as_bag(profiles.person_decades(credits).collect())
    profile = profiles.person_profile(credits, runners._people_xwalk(spark, sf001))
    assert "decade_" not in profile._jdf.queryExecution().optimizedPlan().toString()


def test_approximate_report_is_exact_in_small_groups_and_close_in_large_ones(spark, sf001):
    members = runners._members(spark, sf001)
    exact = [tuple(r) for r in reports.profession_report(members).collect()]
    assert [tuple(r) for r in reports.profession_report_approx(members).collect()] == exact
    for got, want in zip(reports.profession_report_approx(members, log_size=8).collect(), exact, strict=True):
        assert abs(got.in_wikidata - want[4]) <= max(1, 0.3 * want[4])


def test_approximate_coverage_counts(spark):
    rows = spark.range(40_000).selectExpr("concat('nm', id) AS nconst", "'actor' AS knownForProfession", "IF(id % 2 = 0, 'Q1', NULL) AS QID")
    few = spark.createDataFrame([("nm1", "editor", None), ("nm2", None, "Q2")], "nconst string, knownForProfession string, QID string")
    got = {r.knownForProfession: (r.n, r.nQID) for r in quality.profession_coverage_approx(rows.unionByName(few)).collect()}
    assert got["editor"] == (1, 0) and got[None] == (1, 1)
    assert got["actor"][0] == 40_000 and abs(got["actor"][1] - 20_000) < 1000


@pytest.mark.parametrize("rolled_up", [batches.kind_subtotals, batches.batch_rollup])
def test_distinct_counts_start_from_credits_dealt_over_tasks(spark, sf001, rolled_up):
    plan = _plan(rolled_up(runners._batches(spark, sf001)))
    assert "hashpartitioning(nconst" in plan.split("Expand")[-1]


def test_batch_rollup_counts_titles_and_qids_without_copying_credits(spark):
    rows = [("a", "nm1", "tt1", "Q1", 1990.0), ("a", "nm1", "tt1", "Q2", 1980.0), ("a", "nm1", "tt1", "Q2", 1980.0),
            ("a", "nm1", "tt2", "Q2", None), ("a", "nm2", "tt1", None, None), ("b", "nm1", "tt1", "Q1", 2001.0)]
    rolled = batches.batch_rollup(spark.createDataFrame(rows, "batch string, nconst string, tconst string, QID string, iYear double"))
    assert sorted(map(tuple, rolled.collect())) == [
        ("a", "nm1", 2, 2, 1980, 1990), ("a", "nm2", 1, 0, None, None), ("b", "nm1", 1, 1, 2001, 2001)]
    assert "Expand" not in _plan(rolled)


def test_dump_rows_are_dealt_over_tasks_before_the_field_rules(spark, tmp_dir):
    spark.createDataFrame([("id\tname",), ("1\t a ",)], "value string").coalesce(1).write.text(f"{tmp_dir}/dump", compression="gzip")
    dump = readers.scan_tsv(spark, f"{tmp_dir}/dump")
    assert [tuple(r) for r in dump.collect()] == [("1", "a")]
    assert "btrim" not in _plan(dump).split("Exchange")[-1]
