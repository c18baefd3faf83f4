"""Edge cases of the readers, column functions, aggregates and table helpers."""

import gzip
import os
import shutil

from pyspark.sql import functions as F

from creditlens import schemas
from creditlens.functions import aggregates as A
from creditlens.functions import columns as C
from creditlens.operators import relational as ops
from creditlens.plans import catalog, profiles, reports
from creditlens.sources import readers, sinks, storage
from tests.helpers import as_bag, rows


def test_scan_tsv_keeps_columns_aligned_after_unclosed_quote(spark, tmp_dir):
    path = os.path.join(tmp_dir, "people.tsv.gz")
    lines = [
        "nconst\tprimaryName\tbirthYear\tdeathYear\tprimaryProfession\tknownForTitles",
        'nm0000001\t"Unclosed name\t1950\t\\N\tactor\ttt0000001',
        "nm0000002\t pad \t\tNA\t\\N\ttt0000002,tt0000003",
    ]
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    got = {r.nconst: r for r in readers.scan_tsv(spark, path).collect()}
    assert got["nm0000001"].primaryName == '"Unclosed name'
    assert got["nm0000001"].birthYear == "1950"
    assert got["nm0000001"].primaryProfession == "actor"
    assert got["nm0000002"].primaryName == "pad"
    assert got["nm0000002"].birthYear is None and got["nm0000002"].deathYear is None
    assert got["nm0000002"].primaryProfession == "\\N"


def test_scan_parquet_tree_unions_by_name_and_widens(spark, tmp_dir):
    spark.createDataFrame([("nm1", "tt1", 1999)], "nconst string, tconst string, iYear int").write.parquet(
        f"{tmp_dir}/a/games.parquet")
    spark.createDataFrame([("nm2", "tt2", 2001.0, "Q1")], "nconst string, tconst string, iYear double, QID string").write.parquet(
        f"{tmp_dir}/b/c/movies.parquet")
    tree = readers.scan_parquet_tree(spark, tmp_dir)
    got = sorted((r.nconst, r.iYear, r.QID) for r in tree.collect())
    assert got == [("nm1", 1999.0, None), ("nm2", 2001.0, "Q1")]
    assert dict(tree.dtypes)["iYear"] == "double"


def test_sink_segments_empty_input_reads_back_typed(spark, tmp_dir):
    empty = spark.createDataFrame([], schemas.PERSON_CREDITS)
    sinks.sink_segments(empty, f"{tmp_dir}/seg")
    back = spark.read.parquet(f"{tmp_dir}/seg")
    assert back.count() == 0
    assert set(back.columns) == {"segment", *schemas.PERSON_CREDITS.fieldNames()}
    assert spark.read.parquet(f"{tmp_dir}/seg/segment=games").columns == schemas.PERSON_CREDITS.fieldNames()


def test_sink_segments_partition_pruning(spark, tmp_dir):
    credits = spark.createDataFrame([("nm1", "tt1", "movie", 1999, 1, "Q1")], schemas.PERSON_CREDITS)
    sinks.sink_segments(credits, f"{tmp_dir}/seg")
    back = spark.read.parquet(f"{tmp_dir}/seg")
    assert sorted(r.segment for r in back.collect()) == ["adult", "movies"]
    plan = back.where("segment = 'movies'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(segment" in plan


def test_sink_segments_deals_a_large_partition_over_several_tasks(spark, tmp_dir):
    ids = F.sha1(F.col("id").cast("string"))
    credits = spark.range(100_000).coalesce(1).select(ids.alias("nconst"), F.lit("tt1").alias("tconst"), F.lit("movie").alias("iType"), F.lit(0).alias("isAdult"))
    sinks.sink_segments(credits, f"{tmp_dir}/seg")
    assert len(storage.list_files(spark, f"{tmp_dir}/seg/segment=movies", "*.parquet")) > 1
    assert spark.read.parquet(f"{tmp_dir}/seg").select("nconst").distinct().count() == 100_000


def test_join_anti_ignores_null_keys_on_right(spark):
    left = spark.createDataFrame([("a",), ("b",)], "k string")
    right = spark.createDataFrame([("a",), (None,)], "k string")
    assert [r.k for r in ops.join_anti(left, right, "k").collect()] == ["b"]


def _skewed_credits(spark):
    # one title holds most rows, with copies of one row; NULL and unmatched keys too
    data = [("b1", f"nm{i % 7}", "tt1") for i in range(40)] + [("b1", "nm0", "tt1")] * 5
    data += [("b2", "nm1", "tt2"), ("b2", "nm2", "tt2"), ("b2", "nm3", None), ("b3", "nm4", "tt9")]
    data += [("b3", "nm5", "tt3")] * 12
    return spark.createDataFrame(data, "batch string, nconst string, tconst string")


def test_join_lookup_equals_left_join(spark):
    credits = _skewed_credits(spark)
    lookup = spark.createDataFrame([("tt1", "Q1"), ("tt2", None), ("tt3", "Q3"), ("tt4", "Q4")], "tconst string, QID string")
    got = ops.join_lookup(credits, lookup, "tconst")
    assert got.columns == ["tconst", "batch", "nconst", "QID"]
    assert as_bag(got.collect()) == as_bag(ops.join_left(credits, lookup, "tconst").collect())


def test_scan_by_file_decodes_names(spark, tmp_dir):
    row = spark.createDataFrame([("nm1", "tt1")], "nconst string, tconst string")
    names = ["tv shows.parquet", "50%.parquet", "a+b.parquet", "a%2Bb.parquet"]
    for i, name in enumerate(names):
        row.coalesce(1).write.parquet(f"{tmp_dir}/made/{i}")
        part = next(f for f in os.listdir(f"{tmp_dir}/made/{i}") if f.endswith(".parquet"))
        os.makedirs(f"{tmp_dir}/credits", exist_ok=True)
        shutil.copy(f"{tmp_dir}/made/{i}/{part}", f"{tmp_dir}/credits/{name}")
    assert sorted(r.batch for r in readers.scan_by_file(spark, f"{tmp_dir}/credits").collect()) == sorted(names)


def test_sink_csv_leaves_number_sign_unquoted(spark, tmp_dir):
    path = sinks.sink_csv(spark.createDataFrame([("#1 fan", "a,b")], "x string, y string"), f"{tmp_dir}/csv")
    assert [r.value for r in spark.read.text(path).collect()] == ["x,y", '#1 fan,"a,b"']


def test_shared_qids_keeps_only_ambiguous_links(spark):
    links = spark.createDataFrame(
        [("nm2", "Q1", 5), ("nm1", "Q1", 3), ("nm2", "Q1", 1), ("nm2", "Q1", 1), ("nm3", "Q2", 2),
         ("nm3", "Q2", 2), (None, "Q3", 4), ("nm4", "Q3", 6)],
        "imdb string, QID string, ord long",
    )
    got = sorted(rows(catalog.shared_qids(links)))
    assert got == [("Q1", "nm2 || nm1", 2), ("Q3", "NA || nm4", 2)]


def test_collapse_distinct_first_seen_and_na(spark):
    links = spark.createDataFrame(
        [("x", "Q9", 1), ("x", "Q10", 2), ("x", "Q9", 3), ("x", None, 4), ("x", "Q10", 2)], "imdb string, QID string, ord long"
    )
    got = A.collapse_distinct(links, "imdb", "QID", "ord").first()
    assert got.QID == "Q9 || Q10 || NA"


def test_sum_rules_on_all_null_group(spark):
    df = spark.createDataFrame([("g", None), ("g", None)], "g string, x int")
    r = df.groupBy("g").agg(A.sum_or_zero("x").alias("z"), A.sum_or_null("x").alias("n")).first()
    assert (r.z, r.n) == (0, None)


def test_explode_delimited_keeps_empty_and_null_tokens(spark):
    df = spark.createDataFrame([(1, "a,"), (2, ""), (3, None)], "id int, v string")
    got = sorted(rows(ops.explode_delimited(df, "v")), key=lambda r: (r[0], r[1] or ""))
    assert got == [(1, ""), (1, "a"), (2, ""), (3, None)]


def test_sort_nulls_last_is_byte_order(spark):
    df = spark.createDataFrame([("2",), ("10",), ("Summary",), (None,), ("B",), ("",), ("\\N",)], "c string")
    assert [r.c for r in ops.sort_nulls_last(df, "c").collect()] == ["", "10", "2", "B", "Summary", "\\N", None]


def test_parse_number_and_bucket_floor(spark):
    df = spark.createDataFrame([("\\N",), ("abc",), ("1999.0",), ("199?",), (" 2026 ",), ("1999.5",), (None,)], "y string")
    got = [(r.y, r.i, r.d) for r in df.select("y", C.parse_number("y").alias("i"), C.bucket_floor(C.parse_number("y")).alias("d")).collect()]
    assert [g[1:] for g in got] == [(None, None), (None, None), (1999, 1990), (None, None), (2026, 2020), (None, None), (None, None)]


def test_percent_rounded_half_even(spark):
    df = spark.createDataFrame([(1, 32), (3, 32), (23, 160), (0, 0)], "a long, b long")
    assert [r.p for r in df.select(C.percent_rounded("a", "b").alias("p")).collect()] == [3.12, 9.38, 14.37, None]


def test_infinite_to_null(spark):
    df = spark.createDataFrame([(float("inf"),), (float("-inf"),), (1994.0,)], "x double")
    assert [r.y for r in df.select(C.infinite_to_null("x").alias("y")).collect()] == [None, None, 1994.0]


def test_dump_text_rules(spark):
    df = spark.createDataFrame([(" pad ",), ("",), ("NA",), ("\\N",), ("\tx\t",), (" a b ",)], "v string")
    assert [r.t for r in df.select(C.dump_text("v").alias("t")).collect()] == ["pad", None, None, "\\N", "x", "a b"]


def test_format_thousands(spark):
    df = spark.createDataFrame([(1234567,), (1000,), (999,), (0,)], "x long")
    assert [r.t for r in df.select(C.format_thousands("x").alias("t")).collect()] == ["1,234,567", "1,000", "999", "0"]


def test_repeated_profession_counts_twice_in_coverage_once_in_reports(spark):
    people = spark.createDataFrame([("nm1", "A", "actor,actor", "tt1", None)],
                                   "nconst string, primaryName string, primaryProfession string, knownForTitles string, QID string")
    titles = spark.createDataFrame([("tt1", "movie", 2000, 0, None)], "tconst string, iType string, iYear int, isAdult int, QID string")
    professions = catalog.person_professions(people)
    assert catalog.profession_coverage(professions).first().n == 2
    xwalk = spark.createDataFrame([], "nconst string, QID string")
    profile = profiles.person_profile(catalog.person_credits(people, titles), xwalk)
    report = reports.profession_report(reports.profession_members(professions, profile)).collect()
    assert [(r.content, r.people) for r in report] == [("1", 1), ("Summary", 1)]


def test_repeated_title_counts_once_in_content_twice_in_decades(spark):
    people = spark.createDataFrame([("nm1", "A", "actor", "tt1,tt1", None)],
                                   "nconst string, primaryName string, primaryProfession string, knownForTitles string, QID string")
    titles = spark.createDataFrame([("tt1", "movie", 2000, 0, None)], "tconst string, iType string, iYear int, isAdult int, QID string")
    credits = catalog.person_credits(people, titles)
    assert profiles.person_stats(credits).first().content == 1
    assert profiles.person_decades(credits).first().decade_2000 == 2


def test_pivot_prefixed_null_cells_and_unlisted(spark):
    df = spark.createDataFrame([("a", 1990), ("a", None), ("a", 1800)], "g string, d int")
    r = ops.pivot_prefixed(df, ["g"], F.col("d"), [1990, 2000], "decade_").first()
    assert (r.decade_1990, r.decade_2000, r.decade_NA) == (1, None, 1)


def test_agg_with_subtotals_has_no_grand_total(spark):
    df = spark.createDataFrame([("b1", "x"), ("b1", None), ("b2", "x")], "batch string, k string")
    out = ops.agg_with_subtotals(df, ["batch", "k"], ["batch"], [A.count_rows().alias("n")], flag="subtotal")
    got = sorted((r.batch, r.k or "", r.subtotal, r.n) for r in out.collect())
    assert got == [("b1", "", False, 1), ("b1", "", True, 2), ("b1", "x", False, 1), ("b2", "", True, 1), ("b2", "x", False, 1)]


def test_join_null_safe_matches_null(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2), ("b", 3)], "k string, x int")
    right = spark.createDataFrame([(None, 10), ("a", 20)], "k string, y int")
    got = sorted(rows(ops.join_null_safe(left, right, ["k"])), key=lambda r: r[1])
    assert got == [(None, 1, 10), ("a", 2, 20), ("b", 3, None)]


def test_scan_csv_round_trip(spark, tmp_dir):
    df = spark.createDataFrame([("a,b", 'x"y', None, ""), ("plain", "1", "2", "z")], "p string, q string, r string, s string")
    path = sinks.sink_csv(df.orderBy("p"), f"{tmp_dir}/csv")
    text = open(path.replace("file:", ""), encoding="utf-8").read().splitlines()
    assert text == ["p,q,r,s", '"a,b","x""y",NA,', "plain,1,2,z"]
    back = readers.scan_csv(spark, path).collect()
    assert [tuple(r) for r in back] == [("a,b", 'x"y', None, ""), ("plain", "1", "2", "z")]
