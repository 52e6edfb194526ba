"""Vertex-side operators: vertex sets, degrees, neighbour lists and attribute joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motifwalk.operators.edges import distinct_pairs, endpoints, undirected_pairs


def graph_vertices(edges: DataFrame, attributes: DataFrame | None = None) -> DataFrame:
    """Every id that is an endpoint or has an attribute row, with two flags."""
    ends = endpoints(edges).withColumn("has_edges", F.lit(True))
    if attributes is None:
        return ends.withColumn("has_attributes", F.lit(False))
    attrs = attributes.select("id").distinct().withColumn("has_attributes", F.lit(True))
    return ends.join(attrs, "id", "full").select(
        "id",
        F.coalesce("has_edges", F.lit(False)).alias("has_edges"),
        F.coalesce("has_attributes", F.lit(False)).alias("has_attributes"),
    )


def vertex_count(edges: DataFrame) -> DataFrame:
    """One row: the number of distinct endpoints, the population size of estimates."""
    return endpoints(edges).agg(F.count("*").alias("n_vertices"))


def out_degree_table(pairs: DataFrame) -> DataFrame:
    """``(id, degree)`` for every source of a table of distinct pairs."""
    return pairs.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("degree"))


def vertex_degrees(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every endpoint of ``edges`` with its out-degree in ``pairs`` (0 for sinks)."""
    return (
        endpoints(edges)
        .join(out_degree_table(pairs), "id", "left")
        .select("id", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"))
    )


def out_in_degrees(edges: DataFrame) -> DataFrame:
    """Distinct out- and in-neighbour counts of every endpoint; zeros, not nulls."""
    pairs = distinct_pairs(edges)
    outs = pairs.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out_degree"))
    ins = pairs.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_degree"))
    return outs.join(ins, "id", "full").select(
        "id",
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
    )


def out_neighbors(edges: DataFrame, directed: bool = False) -> DataFrame:
    """Sorted distinct out-neighbours of every endpoint; sinks get an empty list.

    This is the user-facing adjacency list. A hub's list is one row by
    definition; the walk operators never build these lists and use the flat
    indexed adjacency in ``motifwalk.operators.graph`` instead.
    """
    pairs = distinct_pairs(edges) if directed else undirected_pairs(edges)
    lists = pairs.groupBy(F.col("src").alias("id")).agg(F.array_sort(F.collect_list("dst")).alias("neighbors"))
    return (
        endpoints(edges)
        .join(lists, "id", "left")
        .select("id", F.coalesce("neighbors", F.array().cast("array<bigint>")).alias("neighbors"))
        .withColumn("degree", F.size("neighbors").cast("bigint"))
    )


def undirected_degrees(edges: DataFrame) -> DataFrame:
    """Distinct-neighbour count of every endpoint in the undirected graph (a loop counts)."""
    return out_degree_table(undirected_pairs(edges))


def join_vertices(edges: DataFrame, attributes: DataFrame) -> DataFrame:
    """Every endpoint with its attributes (nulls when absent) and undirected degree."""
    return (
        undirected_degrees(edges)
        .join(attributes, "id", "left")
    )


def edge_source_degree(edges: DataFrame) -> DataFrame:
    """Each undirected edge with its source's degree and the step probability ``1/degree``."""
    pairs = undirected_pairs(edges)
    deg = out_degree_table(pairs).withColumnRenamed("id", "src").withColumnRenamed("degree", "src_degree")
    return pairs.join(deg, "src").select(
        "src", "dst", "src_degree", (F.lit(1.0) / F.col("src_degree")).alias("step_probability")
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """How many endpoints have each undirected degree."""
    return undirected_degrees(edges).groupBy("degree").agg(F.count("*").alias("vertices"))
