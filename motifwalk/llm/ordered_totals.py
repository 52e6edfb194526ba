"""Running totals in a given order, within groups of any size.

All rows are sorted over the whole cluster, so a large group spans many
partitions. Each partition sums up its part of a group, starting from the total
of the parts before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motifwalk.llm.shared_storage import stored


def with_totals(df: DataFrame, group: list[str], order: list[str], **values: Column) -> DataFrame:
    """df with a column for each of ``values``: its sum over the rows of the same group up to and with this one.

    Nulls come first and form a group of their own. Rows that agree in group and
    order follow each other in any order. Values must not be null.
    """
    rows = df.select("*", *[v.alias(name) for name, v in values.items()]).withColumn("_row", F.monotonically_increasing_id())
    # Where ranges end depends on a sample, so the parts are fixed by writing them.
    dealt = stored(rows.repartitionByRange(*group, *order, "_row").withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy(*[f"_of_{c}" for c in group]).orderBy("_of_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy(F.col("_part").alias("_of_part"), *[F.col(c).alias(f"_of_{c}") for c in group])
    parts = parts.agg(*[F.sum(name).alias(f"_sum_{name}") for name in values])
    before = parts.select("_of_part", *[f"_of_{c}" for c in group], *[F.sum(f"_sum_{name}").over(earlier).alias(f"_before_{name}") for name in values])
    within = Window.partitionBy("_part", *group).orderBy(*order, "_row").rowsBetween(Window.unboundedPreceding, 0)
    totals = dealt.select(*df.columns, "_part", *[F.sum(name).over(within).alias(name) for name in values])
    same = F.col("_part") == F.col("_of_part")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    sums = [(F.col(name) + F.coalesce(f"_before_{name}", F.lit(0))).cast(dealt.schema[name].dataType).alias(name) for name in values]
    return totals.join(before, same).select(*df.columns, *sums)
