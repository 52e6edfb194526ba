"""The graph as walks see it: vertices with degrees and a flat, indexed adjacency.

A walk at vertex ``v`` with degree ``d`` moves to neighbour number ``r`` (from 0)
by an equi-join on ``(src, idx) = (v, r)``. That keeps every step a plain
hash or sort-merge join, touches one adjacency row per walk and never carries
a neighbour list on a walk row.

Neighbours are numbered in ascending order of their ids, for every vertex alike.
Most vertices take one sort for that. For hubs, ids are cut into ranges that hold
about equally many of their edges; the neighbours of a hub within one range are
numbered on their own and shifted by the sizes of the ranges before it. So the edges
of a hub are spread over as many tasks as there are ranges, and neither where the
ranges are cut nor which vertices are hubs shows in the result.

An optional list of ``keys`` columns (for example a snapshot month) holds
many graphs in one table; every join and grouping carries the keys.

The tables are written once when a graph is built. All steps of a walk read them,
and Spark knows their sizes: it neither numbers the neighbours again for a step
nor takes a large table for one that fits into a broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motifwalk.operators.edges import distinct_pairs, undirected_pairs
from motifwalk.sources.tables import stored

NEIGHBOR_RANGES = 64
#: Vertices with so many neighbours have them numbered in ranges.
HUB_DEGREE = 100_000
DISTINCT_MODES = ("siblings", "all")


def check_mode(distinct: str) -> str:
    mode = (distinct or "").strip().lower()
    if mode not in DISTINCT_MODES:
        raise ValueError(f"distinct must be 'siblings' or 'all', got {distinct!r}")
    return mode


def mode_pairs(edges: DataFrame, directed: bool, distinct: str, keys=()) -> DataFrame:
    """Distinct pairs the pattern's edges must map to.

    Undirected graphs store both directions; ``'all'`` mode drops self-loops.
    """
    keys = list(keys)
    if keys:
        base = edges.select(*keys, "src", "dst")
        if directed:
            pairs = base.distinct()
        else:
            pairs = (
                base.select(*keys, F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
                .distinct()
                .select(*keys, F.explode(F.array_distinct(F.array(
                    F.struct(F.col("a").alias("s"), F.col("b").alias("d")),
                    F.struct(F.col("b").alias("s"), F.col("a").alias("d")),
                ))).alias("e"))
                .select(*keys, F.col("e.s").alias("src"), F.col("e.d").alias("dst"))
            )
    else:
        pairs = distinct_pairs(edges) if directed else undirected_pairs(edges)
    if check_mode(distinct) == "all":
        pairs = pairs.where(F.col("src") != F.col("dst"))
    return pairs


def key_endpoints(edges: DataFrame, keys=()) -> DataFrame:
    keys = list(keys)
    return edges.select(*keys, F.explode(F.array("src", "dst")).alias("id")).distinct()


def _cuts_below(rows: DataFrame, cuts: str, value: str, most: int) -> DataFrame:
    """Adds ``_range``: how many of the ascending ``cuts`` lie below ``value``, found by halving; there are at most ``most``."""
    rows = rows.withColumn("_range", F.lit(0))
    for power in reversed(range(most.bit_length())):
        next_cut = F.get(cuts, F.col("_range") + F.lit((1 << power) - 1))
        rows = rows.withColumn("_range", F.col("_range") + F.when(next_cut < F.col(value), F.lit(1 << power)).otherwise(F.lit(0)))
    return rows


def index_neighbors(
    pairs: DataFrame, keys=(), ranges: int = NEIGHBOR_RANGES, degrees: DataFrame | None = None, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """``(keys, src, idx, dst)`` with ``idx`` the rank of ``dst``, from 0, among the neighbours of ``src``.

    ``degrees`` (``keys, id, degree``) saves counting the neighbours, where they are known.
    """
    of = [*keys, "src"]
    pairs = pairs.select(*of, "dst").dropna(subset=of)
    if degrees is None:
        degrees = pairs.groupBy(*keys, F.col("src").alias("id")).agg(F.count("*").alias("degree"))
    hubs = degrees.where(F.col("degree") >= hub_degree).select(*keys, F.col("id").alias("src"))
    rank = lambda *within: F.row_number().over(Window.partitionBy(*within).orderBy("dst")) - 1
    if hubs.isEmpty():
        return pairs.select(*of, rank(*of).cast("bigint").alias("idx"), "dst")
    of_hubs = pairs.join(F.broadcast(hubs), of, "left_semi")
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = of_hubs.agg(F.percentile_approx("dst", shares).alias("_cuts"))
    tagged = _cuts_below(of_hubs.crossJoin(F.broadcast(cuts)), "_cuts", "dst", ranges - 1).drop("_cuts")
    before = Window.partitionBy(*of).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = tagged.groupBy(*of, "_range").agg(F.count("*").alias("_n"))
    shifts = sizes.select(*of, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    others = pairs.join(F.broadcast(hubs), of, "left_anti").withColumn("_range", F.lit(0))
    ranked = others.unionByName(tagged).withColumn("_rank", rank(*of, "_range")).join(F.broadcast(shifts), [*of, "_range"], "left")
    return ranked.select(*of, (F.coalesce("_before", F.lit(0)) + F.col("_rank")).alias("idx"), "dst")


@dataclass
class WalkGraph:
    """Tables a walk needs, for one mode of one or many graphs.

    - ``vertices``: ``(keys, id, degree)``, every endpoint, degree 0 for sinks;
    - ``adjacency``: ``(keys, src, idx, dst, dst_degree)``;
    - ``pairs``: ``(keys, src, dst)`` for closing-edge checks;
    - ``sizes``: ``(keys, n_vertices)``, one row per graph.
    """

    vertices: DataFrame
    adjacency: DataFrame
    pairs: DataFrame
    sizes: DataFrame
    keys: tuple
    directed: bool
    distinct: str


def build_walk_graph(
    edges: DataFrame,
    directed: bool = False,
    distinct: str = "siblings",
    keys=(),
    vertices: DataFrame | None = None,
    ranges: int = NEIGHBOR_RANGES,
) -> WalkGraph:
    """Prepare ``edges`` (``keys, src, dst``, duplicates allowed) for walks.

    The vertex population is every endpoint of ``edges`` and every row of
    ``vertices`` (``keys, id``), if given. So sinks, isolated vertices and those
    seen only in self-loops count towards ``N`` and start walks that fail.
    """
    keys = tuple(keys)
    k = list(keys)
    mode = check_mode(distinct)
    pairs = stored(mode_pairs(edges, directed, mode, keys))
    out_deg = pairs.groupBy(*k, F.col("src").alias("id")).agg(F.count("*").alias("degree"))
    population = key_endpoints(edges, keys)
    if vertices is not None:
        population = population.unionByName(vertices.select(*k, F.col("id").cast("bigint"))).distinct()
    vertices = stored(
        population
        .join(out_deg, k + ["id"], "left")
        .select(*k, "id", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"))
    )
    indexed = index_neighbors(pairs, keys, ranges, vertices)
    dst_deg = vertices.select(*k, F.col("id").alias("dst"), F.col("degree").alias("dst_degree"))
    adjacency = stored(indexed.join(dst_deg, k + ["dst"]))
    sizes = vertices.groupBy(*k).agg(F.count("*").alias("n_vertices"))
    return WalkGraph(vertices, adjacency, pairs, sizes, keys, bool(directed), mode)
