"""Running totals within groups of any size.

Rows are ordered by a hash, so equal ranges of hash values hold about equally
many rows of a group. Each range is summed up on its own and starts from the
total of the ranges before it; no task sees a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 12


def hash_key(*columns: Column) -> Column:
    """A hash of the columns from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def with_total_before(df: DataFrame, group: str, key: str, value: str, name: str, ties: list[Column]) -> DataFrame:
    """df with the sum of ``value`` over the rows of the same group that come earlier.

    Rows are ordered by ``key``, a ``hash_key``, and then by ``ties``; rows that
    agree in all of these follow each other in any order. A null group is a group.
    """
    part, before = f"_{name}_range", f"_{name}_before"
    df = df.withColumn(part, F.shiftright(F.col(key), 63 - RANGE_BITS))
    earlier = (Window.unboundedPreceding, -1)
    within = Window.partitionBy(group, part).orderBy(F.col(key), *ties).rowsBetween(*earlier)
    across = Window.partitionBy("_g").orderBy("_r").rowsBetween(*earlier)
    ranges = (
        df.groupBy(F.col(group).alias("_g"), F.col(part).alias("_r"))
        .agg(F.sum(value).alias("_v"))
        .withColumn(before, F.coalesce(F.sum("_v").over(across), F.lit(0)))
        .drop("_v")
    )
    total = F.coalesce(F.sum(value).over(within), F.lit(0))
    return (
        df.withColumn(name, total)
        .join(ranges, F.col(group).eqNullSafe(F.col("_g")) & (F.col(part) == F.col("_r")))
        .withColumn(name, F.col(name) + F.col(before))
        .drop("_g", "_r", part, before)
    )
