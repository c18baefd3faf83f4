"""Allow and block rules for URLs, applied by a sort-merge range join.

A rule names a host and the start of a path.  With the host's labels reversed, host and
path make a key under which everything that a rule covers lies in one interval, and two
intervals are nested or apart.  Rules and pages are sorted together by key, in ranges
of about equal size.  A sweep along each range carries the stack of rules opened last; the
innermost one whose interval still holds the page's key fits.  Each range starts with the
stack that the ranges before it left, so hot hosts are split as well.

A rule holds for subdomains too, so a page is looked up under its host and the parents of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from creditlens.llm.work import Work

#: Lookups that one range holds, about.
ROWS_IN_RANGE = 50_000
#: Host, start of the path and verdict of the rules that ``judged_pages`` applies.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The same judgement by comparing every page with every rule, in DuckDB.
PAGES_BY_RULE_SQL = r"""
WITH rules(host, path, verdict) AS (
  VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
         ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parts AS (
  SELECT page_id,
         translate(coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1), ''),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         coalesce(regexp_extract(url, '(?s)^.*?://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages
)
SELECT page_id, host, path,
       (SELECT r.host || r.path FROM rules r
        WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
        ORDER BY length(r.host) DESC, length(r.path) DESC LIMIT 1) AS rule,
       coalesce((SELECT r.verdict FROM rules r
        WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
        ORDER BY length(r.host) DESC, length(r.path) DESC LIMIT 1), 'allow') AS verdict
FROM parts p
"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A URL's host, with A-Z in lower case, and its path; both are empty for null and where ``://`` is absent."""
    host, path = (F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit("")) for part in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column, path: Column) -> Column:
    """Reversed host and path, parted by a mark that neither can hold."""
    return F.concat(F.array_join(labels, "."), F.lit("?"), path)


def _opened(rules: DataFrame) -> DataFrame:
    """For each rule, the stack of rules that are open where it begins: itself last, those around it before."""
    own = F.struct(F.length("key").alias("length"), "key", "rule", "verdict")
    starts = F.sequence(F.instr("key", "?"), F.length("key"))
    around = rules.select(F.col("key").alias("inner"), F.explode(F.transform(starts, lambda n: F.substring(F.col("key"), F.lit(1), n))).alias("key"))
    return around.join(rules, "key").groupBy("inner").agg(F.sort_array(F.collect_list(own)).alias("stack")).withColumnRenamed("inner", "key")


def judge_pages(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """The rule that fits each page and its verdict: ``page_id, host, path, rule, verdict``.

    ``rules`` has ``host``, ``path`` (the start of the paths it covers) and ``verdict``; it may be
    as large as ``pages``.  A rule fits its host and all subdomains.  Of several the one with the
    longest host wins, then the longest path.  Of contradicting rules for the same start the
    greater verdict counts, so ``block`` beats ``allow``.  Rules with nulls are left out.

    Every row of ``pages`` is judged, repeated ones too.  Pages without a rule, such as those
    with a null or malformed ``url``, get a null ``rule`` and the verdict ``otherwise``.
    """
    work = Work(pages.sparkSession, "url-rules")
    host = F.translate("host", UPPER, LOWER)
    rules = rules.select(_key(_labels(host), F.col("path")).alias("key"), F.concat(host, "path").alias("rule"), "verdict", F.size(_labels(host)).alias("labels"))
    rules = work.table(rules.where("key IS NOT NULL").groupBy("key", "rule", "labels").agg(F.max("verdict").alias("verdict")).where("verdict IS NOT NULL"))
    most = rules.agg(F.max("labels")).first()[0] or 1

    rows = pages.select("page_id", F.col("url").cast("string").alias("url"))
    host, path = host_and_path(F.col("url"))
    levels = F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(most)))
    keys = F.transform(levels, lambda n: F.struct(n.alias("level"), _key(F.slice("labels", F.lit(1), n), F.col("path")).alias("key")))
    lookups = rows.withColumns({"labels": _labels(host), "path": path}).select("page_id", "url", F.explode(keys).alias("at")).select("at.key", "at.level", "page_id", "url")
    opened = _opened(rules).select("key", F.lit(0).alias("level"), "stack")  # level 0 sorts a rule before the pages at its start

    ranges = 1 + (pages.count() * most + rules.count()) // ROWS_IN_RANGE
    points = lookups.unionByName(opened, allowMissingColumns=True).repartitionByRange(ranges, "key", "level", "page_id", "url")
    points = work.table(points.withColumn("range", F.spark_partition_id()))

    left_open = points.groupBy("range").agg(F.max(F.when(F.col("stack").isNotNull(), F.struct("key", "stack"))).alias("open"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = left_open.select("range", F.last("open.stack", ignorenulls=True).over(before).alias("carried"))
    so_far = Window.partitionBy("range").orderBy("key", "level").rowsBetween(Window.unboundedPreceding, 0)
    swept = points.withColumn("stack", F.last("stack", ignorenulls=True).over(so_far)).where("level > 0").join(carried, "range")
    fitting = F.filter(F.coalesce("stack", "carried"), lambda r: F.startswith(F.col("key"), r["key"]))
    found = swept.select("page_id", "url", "level", F.try_element_at(fitting, F.lit(-1)).alias("fit"))

    best = F.max(F.when(F.col("fit").isNotNull(), F.struct("level", "fit.rule", "fit.verdict"))).alias("best")
    judged = found.groupBy("page_id", "url").agg(best, F.count_if(F.col("level") == 1).alias("copies"))
    judged = judged.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    host, path = host_and_path(F.col("url"))
    return judged.select("page_id", host.alias("host"), path.alias("path"), F.col("best.rule").alias("rule"),
                         F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's rule and verdict under ``RULES``."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules)
