"""Aggregate helpers with the NULL rules the reports rely on.

All of them are built-in aggregate expressions, so Spark computes them with
partial (map-side) aggregation before any shuffle.  ``collapse_distinct`` is a
table function because it needs two grouping levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.schemas import SEP

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_rows() -> Column:
    """Rows in the group."""
    return F.count(F.lit(1))


def count_distinct(c: ColumnOrName) -> Column:
    """Distinct non-NULL values."""
    return F.count_distinct(_col(c))


def count_distinct_with_null(c: ColumnOrName) -> Column:
    """Distinct values, where NULL counts as one more value if any row has it."""
    x = _col(c)
    return F.count_distinct(x) + F.coalesce(F.max(x.isNull().cast("long")), F.lit(0).cast("long"))


def count_distinct_where(c: ColumnOrName, condition: Column) -> Column:
    """Distinct non-NULL values over the rows that meet ``condition``."""
    return F.count_distinct(F.when(condition, _col(c)))


def sum_or_zero(c: ColumnOrName) -> Column:
    """Sum skipping NULL; 0 when every value is NULL."""
    return F.coalesce(F.sum(_col(c)), F.lit(0).cast("long"))


def sum_or_null(c: ColumnOrName) -> Column:
    """Sum skipping NULL; NULL when every value is NULL."""
    return F.sum(_col(c))


def any_flag(condition: Column) -> Column:
    """1 if any row meets ``condition``, else 0 (NULL conditions count as not met)."""
    return F.max(F.when(condition, F.lit(1)).otherwise(F.lit(0)))


def collapse_distinct(
    df: DataFrame,
    key: str,
    value: str,
    order: str | None,
    out_key: str | None = None,
    out_value: str | None = None,
    sep: str = SEP,
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``key`` with its distinct ``value``s joined by ``sep``.

    Values appear in order of first appearance: the least ``order`` at which the
    value occurs for that key, ties broken by the value itself; without an order
    column, values are sorted.  A NULL value is written as the text ``NA``.

    The first aggregate runs on ``(key, value)``, so a key with many rows is
    split across tasks by value and rows delivered twice collapse map-side.
    Only the distinct values of one key are ever gathered together.  With
    ``count_as``, a column of that name holds the number of distinct values
    (NULL counting as one).
    """
    first_seen = F.min(order) if order else F.lit(0).cast("long")
    pairs = df.groupBy(key, value).agg(first_seen.alias("_first"))
    ordered = F.array_sort(F.collect_list(F.struct(F.col("_first"), F.col(value).alias("v"))))
    counted = [count_rows().alias(count_as)] if count_as else []
    return pairs.groupBy(key).agg(
        F.array_join(F.transform(ordered, lambda s: s["v"]), sep, "NA").alias(out_value or value), *counted
    ).withColumnRenamed(key, out_key or key)
