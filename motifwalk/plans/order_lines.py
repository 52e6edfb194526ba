"""Graphs built from order lines and the counts run on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motifwalk.functions.patterns import triangle
from motifwalk.operators import estimate as S
from motifwalk.operators import exact as X
from motifwalk.operators.graph import build_walk_graph
from motifwalk.operators.join_walks import revenue_by_nation
from motifwalk.sources.order_graphs import copurchase_edges, next_line_edges
from motifwalk.sources.tables import read_table


def copurchase_graph(spark: SparkSession, root: str) -> DataFrame:
    return copurchase_edges(read_table(spark, root, "lineitem"))


def copurchase_triangle_estimate(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """The seeded full-rate triangle estimate; reruns give identical numbers."""
    g = build_walk_graph(copurchase_graph(spark, root).select("src", "dst"))
    return S.estimate_pattern(g, triangle(), 1.0, 1, seed).select("n_walks", "n_successes", "estimate")


def next_line_graph(spark: SparkSession, root: str) -> DataFrame:
    return next_line_edges(read_table(spark, root, "lineitem"))


def next_line_directed_triangles(spark: SparkSession, root: str) -> DataFrame:
    edges = next_line_graph(spark, root)
    rows = [
        X.exact_pattern_count(edges, triangle(), True, mode).select(
            F.lit(mode).alias("distinct_mode"), F.col("matches").cast("bigint").alias("matches")
        )
        for mode in ("siblings", "all")
    ]
    return rows[0].unionByName(rows[1])


def join_revenue_estimate(spark: SparkSession, root: str, precision: float = 0.05, seed: int = 42) -> DataFrame:
    """Revenue of each customer nation, from random paths through customers, orders and lines."""
    tables = [read_table(spark, root, name) for name in ("nation", "customer", "orders", "lineitem")]
    return revenue_by_nation(*tables, precision, seed)


# Reference SQL (DuckDB dialect, tables registered as views under their names).

COPURCHASE_EDGES_SQL = """
with o as (select distinct l_orderkey as o, l_partkey as p from lineitem
           where l_orderkey % 10 = 0 and l_partkey is not null)
select distinct a.p as src, b.p as dst, 1.0::double as attr from o a join o b on a.o = b.o and a.p <> b.p
"""

NEXT_LINE_EDGES_SQL = """
with l as (select l_orderkey as o, l_linenumber as n, l_partkey as p from lineitem where l_orderkey % 4 = 0)
select a.p as src, b.p as dst from l a join l b on a.o = b.o and b.n = a.n + 1
"""

NEXT_LINE_DIRECTED_TRIANGLES_SQL = f"""
with e as ({NEXT_LINE_EDGES_SQL}),
p as (select distinct src, dst from e),
q as (select * from p where src <> dst)
select 'siblings' as distinct_mode, count(*)::bigint as matches
from p p1 join p p2 on p1.dst = p2.src join p p3 on p2.dst = p3.src and p3.dst = p1.src
union all
select 'all', count(*)::bigint
from q p1 join q p2 on p1.dst = p2.src join q p3 on p2.dst = p3.src and p3.dst = p1.src
"""
