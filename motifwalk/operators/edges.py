"""Edge-table transforms: orientation, merging, reversal and symmetrisation.

Edge tables have at least ``src`` and ``dst`` (bigint); ``attr`` (double) and
other columns ride along where a transform keeps them. Merges keep the
smallest non-null ``attr``, which does not depend on row order or partitioning.
Every merge is one ``groupBy`` with map-side partial aggregation, so a pair
repeated millions of times is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orient_edges(edges: DataFrame) -> DataFrame:
    """Point each edge from the smaller id to the larger; duplicates and loops stay."""
    rest = [c for c in edges.columns if c not in ("src", "dst")]
    return edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"), *rest
    )


def canonical_edges(edges: DataFrame) -> DataFrame:
    """One row per unordered pair, ``src <= dst``, with the pair's smallest attr."""
    attr = F.min("attr") if "attr" in edges.columns else F.lit(None).cast("double")
    return (
        edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"),
                     *(["attr"] if "attr" in edges.columns else []))
        .groupBy("src", "dst")
        .agg(attr.alias("attr"))
    )


def map_edge_attr(edges: DataFrame, value: float = 1.0) -> DataFrame:
    """Replace every attribute by a constant weight."""
    return edges.withColumn("attr", F.lit(float(value)))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap endpoints; every other column is kept."""
    rest = [c for c in edges.columns if c not in ("src", "dst")]
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), *rest)


def union_edges(left: DataFrame, right: DataFrame, left_name: str = None, right_name: str = None) -> DataFrame:
    """Bag union of two edge tables on ``src, dst, attr``, optionally tagging the source."""
    def shape(df, name):
        out = df.select("src", "dst", F.col("attr").cast("double").alias("attr"))
        return out.withColumn("source", F.lit(name)) if name is not None else out

    return shape(left, left_name).unionByName(shape(right, right_name))


def merge_parallel_edges(edges: DataFrame) -> DataFrame:
    """One row per ordered ``(src, dst)``, keeping the smallest non-null attr."""
    attr = F.min("attr") if "attr" in edges.columns else F.lit(None).cast("double")
    return edges.groupBy("src", "dst").agg(attr.alias("attr"))


def symmetrize(edges: DataFrame) -> DataFrame:
    """Store every edge in both directions exactly once; a loop gives one row.

    Both directions of a pair get the pair's smallest attr. One shuffle: the
    merge on the unordered pair; the two directions are then generated locally.
    """
    canon = canonical_edges(edges)
    both = F.when(
        F.col("src") == F.col("dst"), F.array(F.struct(F.col("src").alias("s"), F.col("dst").alias("d")))
    ).otherwise(
        F.array(
            F.struct(F.col("src").alias("s"), F.col("dst").alias("d")),
            F.struct(F.col("dst").alias("s"), F.col("src").alias("d")),
        )
    )
    return canon.select(F.explode(both).alias("e"), "attr").select(
        F.col("e.s").alias("src"), F.col("e.d").alias("dst"), "attr"
    )


def partition_edges(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Hash-partition so that all rows of one ``(src, dst)`` share a partition."""
    return edges.repartition(int(num_partitions), "src", "dst")


def distinct_pairs(edges: DataFrame, loops: bool = True) -> DataFrame:
    """Distinct directed ``(src, dst)`` pairs; ``loops=False`` drops self-loops."""
    out = edges.select("src", "dst").distinct()
    return out if loops else out.where(F.col("src") != F.col("dst"))


def undirected_pairs(edges: DataFrame, loops: bool = True) -> DataFrame:
    """Distinct pairs of the undirected graph, both directions, loops once."""
    out = symmetrize(edges.select("src", "dst")).select("src", "dst")
    return out if loops else out.where(F.col("src") != F.col("dst"))


def simple_edges(edges: DataFrame, keys=()) -> DataFrame:
    """Distinct unordered non-loop pairs as ``(src < dst)`` rows, per key."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(*keys, F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
    )


def endpoints(edges: DataFrame) -> DataFrame:
    """Distinct vertex ids that appear as ``src`` or ``dst``."""
    return (
        edges.select(F.explode(F.array("src", "dst")).alias("id"))
        .distinct()
    )
