"""Sums over a join, estimated from random paths through it.

A path starts at a random customer of a nation, goes on to a random one of their
orders and ends at a random line of that order. What it finds there counts with the
inverse of the path's probability, so the mean over all paths, times the number of
customers, estimates the nation's sum without bias. Each nation is a stratum of its
own and gets more paths until its interval is narrow enough.

A step joins only the rows that paths have reached, and each path keeps the row whose
hash with the path is smallest. So the large tables need no index and no numbering.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_WALKS = 2_000
#: With fewer paths that found something, a narrow interval may be luck.
LEAST_FOUND = 200
#: Nations where paths find hardly anything are given up after so many for each customer.
MOST_PER_START = 64
Z95 = 1.96


def _step(walks: DataFrame, table: DataFrame, key: str, seed: int) -> DataFrame:
    """Each walk goes on to one row of the table with its key; equal rows are taken together.

    ``table`` has the column of the walk's key; its other columns replace that key.
    ``weight`` becomes that of the row's choice; walks without a row end here.
    """
    values = [c for c in table.columns if c != key]
    rows = walks.join(table, key).groupBy("walk", "nation", "weight", *values).agg(F.count("*").alias("copies"))
    draw = F.struct(F.xxhash64("walk", *values, F.lit(seed)).alias("draw"), *values, "copies")
    chosen = rows.groupBy("walk", "nation", "weight").agg(F.min(draw).alias("row"), F.count("*").alias("n"))
    return chosen.select("walk", "nation", (F.col("weight") * F.col("n") * F.col("row.copies")).alias("weight"), *[F.col(f"row.{v}").alias(v) for v in values])


def revenue_by_nation(nation: DataFrame, customer: DataFrame, orders: DataFrame, lineitem: DataFrame,
                      precision: float = 0.05, seed: int = 42) -> DataFrame:
    """``nation, n_walks, estimate, half_width``: revenue of each customer nation, with a 95 % interval.

    A line's revenue is its price less its discount, 0 if either is null. The half
    width is at most ``precision`` times the sum of absolute revenues. The number of
    rounds is logarithmic in the paths needed; only sums by nation reach the driver.
    """
    spark = nation.sparkSession
    amount = F.coalesce(F.col("l_extendedprice").cast("double") * (1 - F.col("l_discount").cast("double")), F.lit(0.0))
    lines = lineitem.where("l_orderkey IS NOT NULL").select("l_orderkey", amount.alias("amount"))
    made = orders.select(F.col("o_custkey").alias("c_custkey"), F.col("o_orderkey").alias("l_orderkey"))
    names = nation.select(F.col("n_nationkey").alias("nation"), F.col("n_name").alias("name")).distinct()
    starts = customer.select(F.col("c_nationkey").alias("nation"), "c_custkey").where("nation IS NOT NULL")
    starts = starts.groupBy("nation", "c_custkey").agg(F.count("*").cast("double").alias("weight"))
    sizes = {r.nation: r["count"] for r in starts.groupBy("nation").count().collect()}
    sums = {key: [0, 0, 0.0, 0.0, 0.0] for key in sizes}  # walks, finds, their sum, sum of squares and of absolute values
    todo, target, turn = set(sizes), FIRST_WALKS, 0

    def spread(key, total: float, squares: float) -> float:
        n = sums[key][0]
        return Z95 * sizes[key] * sqrt(max(squares / n - (total / n) ** 2, 0) / n)

    def is_done(key) -> bool:
        n, found, total, squares, absolute = sums[key]
        if not n:
            return False
        sure = sizes[key] * absolute / n - spread(key, absolute, squares)
        return found >= LEAST_FOUND and spread(key, total, squares) <= precision * sure or n >= MOST_PER_START * sizes[key] and not found

    while todo:
        rates = spark.createDataFrame([(key, target / sizes[key]) for key in todo], customer.select(F.col("c_nationkey").alias("nation"), F.lit(0.0).alias("rate")).schema)
        chance = F.pmod(F.xxhash64("c_custkey", F.lit(seed), F.lit(turn)), F.lit(1 << 30)) / float(1 << 30)
        n_starts = F.floor(F.col("rate") + chance).cast("int")
        walks = starts.join(rates, "nation").where(n_starts > 0)
        walks = walks.select("nation", "c_custkey", "weight", F.explode(F.sequence(F.lit(1), n_starts)).alias("nth"))
        walks = walks.withColumn("walk", F.struct("c_custkey", "nth"))
        ends = _step(_step(walks, made, "c_custkey", seed + turn), lines, "l_orderkey", seed + turn)
        value = F.col("weight") * F.col("amount")
        found = ends.groupBy("nation").agg(F.count("*").alias("found"), F.sum(value).alias("total"), F.sum(value * value).alias("squares"), F.sum(F.abs(value)).alias("absolute"))
        for r in walks.groupBy("nation").count().join(found, "nation", "left").collect():
            sums[r.nation] = [a + (b or 0) for a, b in zip(sums[r.nation], r[1:])]
        todo, target, turn = {key for key in todo if not is_done(key)}, 2 * target, turn + 1
    rows = [(key, n, sizes[key] * total / n, spread(key, total, squares)) for key, (n, _, total, squares, _) in sums.items()]
    result = spark.createDataFrame(rows, names.select("nation", F.lit(0).cast("long").alias("n_walks"), F.lit(0.0).alias("estimate"), F.lit(0.0).alias("half_width")).schema)
    return names.join(result, "nation", "left").select(
        F.col("name").alias("nation"), F.coalesce("n_walks", F.lit(0)).cast("long").alias("n_walks"),
        F.coalesce("estimate", F.lit(0.0)).alias("estimate"), F.coalesce("half_width", F.lit(0.0)).alias("half_width"),
    )
