"""Running totals over groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that one task orders at most, about.
ROWS_IN_BLOCK = 25_000


def running_total(rows: DataFrame, group: str, order: list[str], value: Column, name: str, total: str | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come before this one.

    A group's rows are ordered by a hash block of ``order`` and, inside a block, by
    ``order`` itself, which must tell the rows of a group apart.  Each block starts
    from the sum of the blocks before it.  ``total`` names a column for the group's
    whole sum.  Null groups form one group; columns with the added names are replaced.
    """
    blocks = 1 + rows.count() // ROWS_IN_BLOCK
    key = F.coalesce(F.col(group).cast("string"), F.lit(""))
    placed = rows.withColumns({"__group": key, "__block": F.pmod(F.xxhash64(*order), F.lit(blocks)), "__value": value.cast("long")})
    sums = placed.groupBy("__group", "__block").agg(F.sum("__value").alias("__sum"))
    bases = sums.selectExpr(
        "__group", "__block",
        "sum(__sum) OVER (PARTITION BY __group ORDER BY __block) - __sum AS __base",
        "sum(__sum) OVER (PARTITION BY __group) AS __total",
    )
    running = F.expr(f"sum(__value) OVER (PARTITION BY __group, __block ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING)")
    joined = placed.withColumn("__here", running - F.col("__value")).join(bases, ["__group", "__block"])
    added = {name: F.col("__base") + F.col("__here")} | ({total: F.col("__total")} if total else {})
    return joined.select(*[F.col(c) for c in rows.columns if c not in added], *[c.alias(n) for n, c in added.items()])
