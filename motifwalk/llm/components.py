"""Connected components of a graph whose edges fill any number of partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motifwalk.llm.shared_storage import written


def components(edges: DataFrame) -> DataFrame:
    """Columns node and component (its smallest node) for all nodes of the edges (a, b).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then itself and its smaller neighbours. The
    edges end as stars; their number never grows beyond twice that of before.
    """
    linked = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = linked.unionByName(linked.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("_low"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "_low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("_low"))
        smaller = larger.join(low, "a").where("b > _low").select(F.col("b").alias("a"), F.col("_low").alias("b"))
        linked = written(smaller.unionByName(low.withColumnRenamed("_low", "b")).distinct())
        now = linked.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = linked.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return linked.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
