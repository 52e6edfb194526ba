"""Graphs derived from order lines.

``copurchase_edges`` links two parts bought in the same sampled order;
``next_line_edges`` links the part on each order line to the part on the next
line of the same order. The order sample is part of each graph's definition:
orders whose key is a multiple of ``order_step``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def copurchase_edges(lineitem: DataFrame, order_step: int = 10) -> DataFrame:
    """Undirected co-purchase graph, stored in both directions, no loops, attr 1.0.

    Parts are de-duplicated per order before the self-join, so repeated lines
    add nothing; the pair explosion is bounded by the square of one order's
    distinct parts.
    """
    parts = (
        lineitem.where(F.col("l_orderkey") % order_step == 0)
        .select(F.col("l_orderkey").alias("o"), F.col("l_partkey").alias("p"))
        .where(F.col("p").isNotNull())
        .distinct()
    )
    a, b = parts.alias("a"), parts.alias("b")
    return (
        a.join(b, F.col("a.o") == F.col("b.o"))
        .where(F.col("a.p") != F.col("b.p"))
        .select(F.col("a.p").alias("src"), F.col("b.p").alias("dst"))
        .distinct()
        .withColumn("attr", F.lit(1.0))
    )


def next_line_edges(lineitem: DataFrame, order_step: int = 4) -> DataFrame:
    """Directed edges from line ``n`` to line ``n + 1`` of the same order, uncleaned."""
    lines = lineitem.where(F.col("l_orderkey") % order_step == 0).select(
        F.col("l_orderkey").alias("o"), F.col("l_linenumber").alias("n"), F.col("l_partkey").alias("p")
    )
    a, b = lines.alias("a"), lines.alias("b")
    return a.join(
        b, (F.col("a.o") == F.col("b.o")) & (F.col("b.n") == F.col("a.n") + F.lit(1))
    ).select(F.col("a.p").alias("src"), F.col("b.p").alias("dst"))
