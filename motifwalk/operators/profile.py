"""Profiles of the raw edge table and its vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motifwalk.functions.columns import normalise_handle
from motifwalk.operators.edges import endpoints


def edge_stats(edges: DataFrame) -> DataFrame:
    """One row: rows, distinct edges, loops, reciprocal pairs, undirected edges,
    vertices, largest out-degree and rows with a null attr."""
    raw = edges.agg(
        F.count("*").alias("rows"),
        F.sum(F.col("attr").isNull().cast("int")).alias("null_attr"),
    )
    pairs = edges.select("src", "dst").distinct()
    by_pair = pairs.where(F.col("src") != F.col("dst")).groupBy(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).agg(F.count("*").alias("n"))
    und = by_pair.agg(
        F.count("*").alias("undirected_edges"),
        F.sum((F.col("n") == 2).cast("int")).alias("reciprocal_pairs"),
    )
    dist = pairs.agg(
        F.count("*").alias("distinct_edges"),
        F.sum((F.col("src") == F.col("dst")).cast("int")).alias("self_loops"),
    )
    maxdeg = pairs.groupBy("src").count().agg(F.max("count").alias("max_out_degree"))
    verts = endpoints(edges).agg(F.count("*").alias("vertices"))
    row = raw.crossJoin(dist).crossJoin(und).crossJoin(verts).crossJoin(maxdeg)
    cols = ["rows", "distinct_edges", "self_loops", "reciprocal_pairs", "undirected_edges", "vertices",
            "max_out_degree", "null_attr"]
    return row.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def top_hubs(edges: DataFrame, attributes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sources with the most distinct targets, ties to the smaller id.

    The top-k is a bounded sort (each partition keeps its best ``k``), and the
    rank is numbered over those ``k`` rows only.
    """
    deg = edges.select("src", "dst").distinct().groupBy(F.col("src").alias("id")).agg(
        F.count("*").alias("out_degree")
    )
    top = deg.orderBy(F.col("out_degree").desc(), F.col("id").asc()).limit(int(k))
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("out_degree").desc(), F.col("id").asc())).cast("int")
    )
    return ranked.join(attributes.select("id", "handle"), "id", "left").select("rank", "id", "out_degree", "handle")


def unknown_endpoints(edges: DataFrame, attributes: DataFrame) -> DataFrame:
    """Endpoints without an attribute row, with how many edge rows name them."""
    mentions = edges.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("id"))
    counts = mentions.groupBy("id").agg(F.count("*").alias("rows"))
    return counts.join(attributes.select("id"), "id", "left_anti")


def isolated_members(edges: DataFrame, attributes: DataFrame) -> DataFrame:
    """Attribute rows whose id is no endpoint of any edge."""
    return attributes.select("id", "handle").join(endpoints(edges), "id", "left_anti")


def handle_collisions(members: DataFrame) -> DataFrame:
    """Normalised handles held by two or more distinct ids, with those ids sorted."""
    pairs = members.select(normalise_handle(F.col("handle")).alias("handle"), "id").distinct()
    return (
        pairs.groupBy("handle")
        .agg(F.count("*").alias("n_ids"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("n_ids") >= 2)
    )


def edge_observation_rollup(edges: DataFrame) -> DataFrame:
    """One row per directed pair: observations, first and last sighting, smallest attr."""
    return edges.groupBy("src", "dst").agg(
        F.count("*").alias("observations"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
        F.min("attr").alias("attr"),
    )
