"""Every query compared with its DuckDB reference statement over the sf0.01 tables."""

from collections import Counter

import duckdb
import pytest

from creditlens import runners
from creditlens.plans.batches import export_profiles
from creditlens.plans.reference_sql import EXPORT_PROFILES, reference_sql
from creditlens.sources.readers import read_input
from tests.helpers import norm, rows

QUERIES = {
    "people_crosswalk": runners.people_crosswalk,
    "title_crosswalk": runners.title_crosswalk,
    "agg_collapse_distinct": runners.agg_collapse_distinct,
    "people_enriched": runners.people_enriched,
    "titles_enriched": runners.titles_enriched,
    "unknown_profession": runners.unknown_profession,
    "person_professions": runners.person_professions,
    "profession_coverage": runners.profession_coverage,
    "person_credits": runners.person_credits,
    "unreferenced_titles": runners.unreferenced_titles,
    "credits_tv": runners.credits_tv,
    "credits_games": runners.credits_games,
    "credits_shorts": runners.credits_shorts,
    "credits_videos": runners.credits_videos,
    "credits_movies": runners.credits_movies,
    "credits_adult": runners.credits_adult,
    "segment_person_stats": runners.segment_person_stats,
    "sink_segments": runners.sink_segments,
    "person_stats": runners.person_stats,
    "person_profile": runners.person_profile,
    "person_decades": runners.person_decades,
    "profession_members": runners.profession_members,
    "profession_summary": runners.profession_summary,
    "profession_by_content": runners.profession_by_content,
    "profession_report": runners.profession_report,
    "profession_decades": runners.profession_decades,
    "profession_content_decades": runners.profession_content_decades,
    "profession_decade_report": runners.profession_decade_report,
    "summary_view": runners.summary_view,
    "format_thousands": runners.format_thousands,
    "derive_columns": runners.derive_columns,
    "label_as_text": runners.label_as_text,
    "join_null_safe": runners.join_null_safe,
    "sort_nulls_last": runners.sort_nulls_last,
    "distinct_rows": runners.distinct_rows,
    "drop_columns": runners.drop_columns,
    "join_matched": runners.join_matched,
    "union_by_name": runners.union_by_name,
    "residual_review": runners.residual_review,
    "join_anti": runners.join_anti,
    "explode_delimited": runners.explode_delimited,
    "filter_not_sentinel": runners.filter_not_sentinel,
    "project_rename": runners.project_rename,
    "filter_equals": runners.filter_equals,
    "filter_in_list": runners.filter_in_list,
    "scan_parquet": runners.scan_parquet,
    "scan_crosswalk": runners.scan_crosswalk,
    "parse_number": runners.parse_number_query,
    "bucket_floor": runners.bucket_floor_query,
    "percent_rounded": runners.percent_rounded_query,
    "qid_shared_by_people": runners.qid_shared_by_people,
    "qid_shared_by_titles": runners.qid_shared_by_titles,
    "agg_count": runners.agg_count,
    "agg_distinct": runners.agg_distinct,
    "agg_distinct_with_null": runners.agg_distinct_with_null,
    "agg_distinct_where": runners.agg_distinct_where,
    "agg_min_max": runners.agg_min_max,
    "agg_sum_or_zero": runners.agg_sum_or_zero,
    "agg_sum_across": runners.agg_sum_across,
    "agg_with_subtotals": runners.agg_with_subtotals,
    "filter_not_null": runners.filter_not_null,
    "pivot_prefixed": runners.pivot_prefixed,
    "join_left": runners.join_left,
    "batch_folder_rollup_job": runners.batch_folder_rollup_job,
    "input_validation": runners.input_validation,
    "edge_case_profile": runners.edge_case_profile,
    "sink_parquet": runners.sink_parquet,
    "summary_page_job": runners.summary_page_job,
    "full_refresh_job": runners.full_refresh_job,
    "link_repair_job": runners.link_repair_job,
    "coverage_history": runners.coverage_history,
    "title_coverage_report": runners.title_coverage_report,
    "profession_genre_report": runners.profession_genre_report,
    "missing_link_worklist_job": runners.missing_link_worklist_job,
}

ORDERED = {"profession_report", "profession_decade_report", "summary_view", "summary_page_job",
           "sort_nulls_last", "scan_crosswalk"}

TABLES = ("name_basics", "title_basics", "wd_people", "wd_films", "credit_batches")


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, sf001, duck, name):
    df = QUERIES[name](spark, sf001)
    got = rows(df)
    rel = duck.execute(reference_sql()[name])
    want = [tuple(norm(x) for x in r) for r in rel.fetchall()]
    assert list(df.columns) == [d[0] for d in rel.description]
    if name in ORDERED:
        assert got == want
    else:
        assert Counter(got) == Counter(want)


def test_export_profiles_match_reference_sql(spark, sf001, duck):
    got = export_profiles(read_input(spark, sf001, "credit_batches"))
    assert Counter(rows(got)) == Counter(tuple(norm(x) for x in r) for r in duck.execute(EXPORT_PROFILES).fetchall())
