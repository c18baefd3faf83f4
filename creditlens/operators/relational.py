"""Table helpers: projections, filters, joins, reshaping, sorting and stacking.

Each helper takes DataFrames and column names and returns a lazy DataFrame.
Where Spark's own method already has the needed semantics the helper is a thin,
named wrapper so that jobs read as the steps they perform.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.sources import storage

# ---------------------------------------------------------------- projections

def project_rename(df: DataFrame, columns: Mapping[str, str | Column]) -> DataFrame:
    """Select columns under new names: ``{new_name: old_name_or_expression}``."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()])


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """All columns except ``names``; rows that become equal stay separate."""
    return df.drop(*names)


def derive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or overwrite columns."""
    return df.withColumns(dict(columns))


# -------------------------------------------------------------------- filters

def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; NULL never qualifies."""
    return df.where(F.col(column) == F.lit(value))


def filter_not_sentinel(df: DataFrame, column: str, sentinel: str) -> DataFrame:
    """Rows whose ``column`` is neither ``sentinel`` nor NULL."""
    return df.where(F.col(column) != F.lit(sentinel))


def filter_in_list(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose ``column`` is one of ``values`` (exact match)."""
    return df.where(F.col(column).isin(list(values)))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` has a value."""
    return df.where(F.col(column).isNotNull())


# ---------------------------------------------------------------------- joins
#
# No join has a broadcast hint, as every side grows with the data.  The planner
# broadcasts a side only when its measured size is under spark.sql.autoBroadcastJoinThreshold
# (re-checked at run time by adaptive execution) and otherwise uses a
# sort-merge join; adaptive skew handling splits oversized partitions of the
# preserved side when both sides are shuffled for the join.

def join_left(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Every left row, with right attributes where the key matches, else NULL."""
    return left.join(right, on=on, how="left")


def join_lookup(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``join_left`` to a computed lookup table, with hot keys spread over several tasks.

    Adaptive execution splits the rows of a hot key only when both sides are
    shuffled for the join itself.  A lookup that comes out of an aggregate is
    partitioned by the key already, so it is written to the work folder first
    and the join reads it back.
    """
    spark = right.sparkSession
    path = storage.new_work_dir(spark, "lookup")
    right.write.parquet(path)
    return join_left(left, spark.read.schema(right.schema).parquet(path), key)


def join_matched(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left rows whose key has a right row (a left join that drops the unmatched)."""
    return left.join(right, on=on, how="inner")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on nullable keys where NULL matches NULL; the keys appear once."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, on=cond, how=how).drop(*[f"_r_{k}" for k in keys])


def join_anti(left: DataFrame, right: DataFrame, left_key: str, right_key: str | None = None) -> DataFrame:
    """Left rows whose key equals no right key; NULL right keys hide nothing.

    The right keys are made distinct first.  Adaptive skew handling can split
    only the left side of an anti-join, so a hot key on the right (a title
    credited a million times) would otherwise land whole in one task; the
    distinct collapses it map-side, and its hash partitioning is reused by the
    join, so this costs no extra shuffle.
    """
    right_key = right_key or left_key
    keys = right.select(F.col(right_key).alias("_anti_key")).where(F.col("_anti_key").isNotNull()).distinct()
    return left.join(keys, on=left[left_key] == keys["_anti_key"], how="left_anti")


# ------------------------------------------------------------------ reshaping

def distinct_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Distinct combinations of ``columns``; NULL is a value."""
    return df.select(*columns).distinct()


def explode_delimited(df: DataFrame, column: str, delim: str = ",", out: str | None = None) -> DataFrame:
    """One row per ``delim``-separated token of ``column``.

    Tokens are not trimmed, repeats and empty tokens are kept, and a NULL field
    gives one row with a NULL token, so each row yields one more row than its
    field has delimiters.
    """
    tokens = F.split(F.col(column), re.escape(delim), -1)
    return df.withColumn(out or column, F.explode_outer(tokens))


def pivot_prefixed(
    df: DataFrame,
    group_cols: Sequence[str],
    label: str | Column,
    values: Sequence,
    prefix: str,
    measure: Column | None = None,
    null_name: str = "NA",
) -> DataFrame:
    """Long to wide: one column ``prefix + value`` per listed label value.

    A cell is the sum of ``measure`` (default: 1 per row) over the group's rows
    with that label, and NULL, not 0, when there are none.  The NULL label gets
    the column ``prefix + null_name``, last.  Rows with unlisted labels fall in
    no column.  This is the conditional aggregation that ``pivot`` with fixed
    values amounts to, done in a single aggregate (one shuffle, map-side
    partial sums) instead of two.
    """
    return df.groupBy(*group_cols).agg(*pivot_cells(label, values, prefix, measure, null_name))


def pivot_cells(
    label: str | Column,
    values: Sequence,
    prefix: str,
    measure: Column | None = None,
    null_name: str = "NA",
) -> list[Column]:
    """The aggregate expressions of ``pivot_prefixed``, to combine with other measures."""
    lab = F.col(label) if isinstance(label, str) else label
    m = measure if measure is not None else F.lit(1).cast("long")
    cells = [F.sum(F.when(lab == F.lit(v), m)).alias(f"{prefix}{v}") for v in values]
    cells.append(F.sum(F.when(lab.isNull(), m)).alias(f"{prefix}{null_name}"))
    return cells


# ---------------------------------------------------------------------- sorts

def sort_nulls_last(df: DataFrame, *columns: str) -> DataFrame:
    """Ascending sort on ``columns`` in byte order, NULL last."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in columns])


# ------------------------------------------------------------- set operations

def union_by_name(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping duplicates and filling absent columns with NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


# ---------------------------------------------------------- multi-level aggs

def agg_with_subtotals(
    df: DataFrame,
    keys: Sequence[str],
    subtotal_keys: Sequence[str],
    measures: Sequence[Column],
    flag: str = "subtotal",
) -> DataFrame:
    """Measures per ``keys`` and per ``subtotal_keys`` in one aggregate, no grand total.

    Uses grouping sets, so the input is read and shuffled once.  ``flag`` is
    true on subtotal rows, where the keys outside ``subtotal_keys`` are NULL;
    a detail group whose key is NULL keeps ``flag`` false.
    """
    rolled = [k for k in keys if k not in subtotal_keys]
    out = df.groupingSets([list(keys), list(subtotal_keys)], *keys).agg(
        *measures, F.grouping(rolled[0]).cast("boolean").alias(flag)
    )
    return out
