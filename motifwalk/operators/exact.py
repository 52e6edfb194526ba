"""Exact pattern counts, the ground truth that estimates are judged against.

Counts are labelled matches (see :mod:`motifwalk.operators.estimate`) and are
exact ``decimal(38,0)`` values. Nothing here lists matches one by one:

- **Triangles** are enumerated once each by degree ordering: every edge
  points from the lower ``(degree, id)`` rank to the higher, so a vertex only
  pairs up its out-neighbours, of which it has at most ``sqrt(2m)``. A hub has
  the highest rank and almost no out-neighbours.
- **Four-cycles**: simple cycles come from ranked wedges ``v - u - w`` whose
  top vertex ``v`` outranks both others; grouped by ``(v, w)`` a count ``c``
  contributes ``c(c-1)/2``. Closed walks, self-loops included, follow from
  the trace identity for ``tr(A^4)``.
- **Stars and trees** reduce to degree sums.
- **Any other pattern** is counted as a sum of homomorphism counts, one per
  quotient of the pattern (Möbius inversion over the partitions that merge
  slots which must differ), see :mod:`motifwalk.operators.homomorphisms`.
  Tree-shaped parts cost one pass over the edges; cycles are walked from their
  highest-ranked vertex through lower ones.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motifwalk.functions.columns import falling_exact
from motifwalk.functions.patterns import compile_pattern
from motifwalk.functions.quotients import is_plain_cycle, quotient_terms
from motifwalk.operators.edges import endpoints, simple_edges, undirected_pairs
from motifwalk.operators.graph import check_mode, mode_pairs
from motifwalk.operators.homomorphisms import by_rank, homomorphism_count

DEC = "decimal(38,0)"


def _dec(c):
    return c.cast(DEC)


# ---------------------------------------------------------------------------
# Triangles


def ranked_simple_edges(edges: DataFrame, keys=()) -> DataFrame:
    """Simple undirected edges pointed from lower to higher ``(degree, id)`` rank.

    Columns: ``keys, x, y`` (x ranks below y).
    """
    k = list(keys)
    simple = simple_edges(edges, k)
    both = simple.select(*k, F.col("src").alias("v")).unionAll(simple.select(*k, F.col("dst").alias("v")))
    deg = both.groupBy(*k, "v").agg(F.count("*").alias("d"))
    a = deg.select(*k, F.col("v").alias("src"), F.col("d").alias("da"))
    b = deg.select(*k, F.col("v").alias("dst"), F.col("d").alias("db"))
    tagged = simple.join(a, k + ["src"]).join(b, k + ["dst"])
    low_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("src") < F.col("dst")))
    return tagged.select(
        *k,
        F.when(low_first, F.col("src")).otherwise(F.col("dst")).alias("x"),
        F.when(low_first, F.col("dst")).otherwise(F.col("src")).alias("y"),
    )


def triangle_list(edges: DataFrame, keys=()) -> DataFrame:
    """Every triangle of the simple undirected graph once, as ``(keys, a, b, c)``."""
    k = list(keys)
    out = ranked_simple_edges(edges, k)
    e1 = out.select(*k, F.col("x").alias("a"), F.col("y").alias("b"))
    e2 = out.select(*k, F.col("x").alias("a"), F.col("y").alias("c"))
    wedges = e1.join(e2, k + ["a"]).where(F.col("b") < F.col("c"))
    closing = simple_edges(edges, k).select(*k, F.col("src").alias("b"), F.col("dst").alias("c"))
    return wedges.join(closing, k + ["b", "c"], "left_semi").select(*k, "a", "b", "c")


def triangles_per_vertex(edges: DataFrame) -> DataFrame:
    """Triangles through every endpoint of ``edges`` (0 if none)."""
    corners = triangle_list(edges).select(F.explode(F.array("a", "b", "c")).alias("id"))
    counts = corners.groupBy("id").agg(F.count("*").alias("triangles"))
    return endpoints(edges).join(counts, "id", "left").select(
        "id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )


def triangle_total(edges: DataFrame) -> DataFrame:
    """One row: ``triangles`` T, ``corner_sum`` 3T and ``labelled`` 6T."""
    t = triangle_list(edges).agg(F.count("*").cast("bigint").alias("triangles"))
    return t.select(
        "triangles",
        (F.col("triangles") * 3).alias("corner_sum"),
        (F.col("triangles") * 6).alias("labelled"),
    )


def loop_terms(edges: DataFrame) -> DataFrame:
    """One row of the self-loop corrections used by the closed-walk identities.

    ``n_loops`` = looped vertices; ``loop_degree`` = sum of their non-loop
    degrees; ``loop_edges`` = simple edges with both ends looped;
    ``loop_triangles`` = sum of triangles through looped vertices.
    """
    loops = edges.where(F.col("src") == F.col("dst")).select(F.col("src").alias("v")).distinct()
    simple = simple_edges(edges)
    deg = simple.select(F.explode(F.array("src", "dst")).alias("v")).groupBy("v").agg(F.count("*").alias("d"))
    lv = loops.join(deg, "v", "left").agg(
        F.count("*").alias("n_loops"), F.coalesce(F.sum("d"), F.lit(0)).alias("loop_degree")
    )
    la = loops.select(F.col("v").alias("src"))
    lb = loops.select(F.col("v").alias("dst"))
    le = simple.join(la, "src", "left_semi").join(lb, "dst", "left_semi").agg(F.count("*").alias("loop_edges"))
    corners = triangle_list(edges).select(F.explode(F.array("a", "b", "c")).alias("v"))
    lt = corners.join(loops, "v", "left_semi").agg(F.count("*").alias("loop_triangles"))
    return lv.crossJoin(le).crossJoin(lt)


def triangle_matches(edges: DataFrame, distinct: str = "siblings") -> DataFrame:
    """Labelled undirected triangle matches: ``6T``, plus ``3 * loop_degree + n_loops``
    closed walks through self-loops in ``'siblings'`` mode."""
    t = triangle_total(edges).select(_dec(F.col("labelled")).alias("m"))
    if check_mode(distinct) == "all":
        return t.select(F.col("m").alias("matches"))
    lt = loop_terms(edges)
    return t.crossJoin(lt).select(
        _dec(F.col("m") + 3 * F.col("loop_degree") + F.col("n_loops")).alias("matches")
    )


# ---------------------------------------------------------------------------
# Four-cycles


def simple_cycle4_count(edges: DataFrame) -> DataFrame:
    """One row: ``cycles``, the number of simple undirected 4-cycles."""
    simple = simple_edges(edges)
    sym = simple.select("src", "dst").unionAll(simple.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    deg = sym.groupBy(F.col("src").alias("v")).agg(F.count("*").alias("d"))
    rank = F.struct("d", "v")
    ranked = deg.select("v", rank.alias("r"))
    tagged = (
        sym.join(ranked.select(F.col("v").alias("src"), F.col("r").alias("rs")), "src")
        .join(ranked.select(F.col("v").alias("dst"), F.col("r").alias("rd")), "dst")
    )
    down = tagged.where(F.col("rd") < F.col("rs")).select(
        F.col("src").alias("v"), F.col("rs").alias("rv"), F.col("dst").alias("u")
    )
    step = tagged.select(F.col("src").alias("u"), F.col("dst").alias("w"), F.col("rd").alias("rw"))
    wedges = down.join(step, "u").where((F.col("rw") < F.col("rv")) & (F.col("w") != F.col("v")))
    pairs = wedges.groupBy("v", "w").agg(F.count("*").alias("c"))
    return pairs.agg(
        F.coalesce(F.sum(_dec(F.col("c")) * _dec(F.col("c") - 1) / 2), F.lit(0)).cast(DEC).alias("cycles")
    )


def cycle4_matches(edges: DataFrame, distinct: str = "siblings") -> DataFrame:
    """Labelled undirected 4-cycle matches.

    ``'all'``: ``8 C4``. ``'siblings'`` counts closed walks of length four in
    the graph with its self-loops, ``tr(A^4)``, which expands to
    ``2 sum d^2 - 2m + 8 C4 + 8 loop_triangles + 4 loop_degree + 4 loop_edges + n_loops``
    with ``d`` and ``m`` taken without loops.
    """
    c4 = simple_cycle4_count(edges)
    if check_mode(distinct) == "all":
        return c4.select(_dec(F.col("cycles") * 8).alias("matches"))
    simple = simple_edges(edges)
    deg = simple.select(F.explode(F.array("src", "dst")).alias("v")).groupBy("v").agg(F.count("*").alias("d"))
    dsum = deg.agg(
        F.coalesce(F.sum(_dec(F.col("d")) * _dec(F.col("d"))), F.lit(0)).alias("sum_d2"),
        F.coalesce(F.sum("d"), F.lit(0)).alias("sum_d"),
    )
    terms = c4.crossJoin(dsum).crossJoin(loop_terms(edges))
    total = (
        2 * F.col("sum_d2") - F.col("sum_d") + 8 * F.col("cycles") + 8 * F.col("loop_triangles")
        + 4 * F.col("loop_degree") + 4 * F.col("loop_edges") + F.col("n_loops")
    )
    return terms.select(_dec(total).alias("matches"))


# ---------------------------------------------------------------------------
# Stars and trees from degrees


def star_counts(edges: DataFrame, ks=(1, 2, 3, 4)) -> DataFrame:
    """``k, matches``: ordered choices of ``k`` distinct neighbours, summed over vertices."""
    deg = undirected_pairs(edges).groupBy("src").agg(F.count("*").alias("d"))
    aggs = [F.coalesce(F.sum(falling_exact(F.col("d"), k)), F.lit(0)).cast(DEC).alias(f"m{k}") for k in ks]
    sums = deg.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"m{k}").alias("matches")) for k in ks]))
    return sums.select(rows.alias("r")).select(F.col("r.k").cast("int").alias("k"), F.col("r.matches").alias("matches"))


def tree6_matches(edges: DataFrame) -> DataFrame:
    """Labelled matches of ``[[1,2],[3,4],[5]]`` in ``'siblings'`` mode, undirected.

    Sum over roots ``r`` of ``sum(A) * sum(B) - sum(A * B)`` over the neighbours
    of ``r``, with ``A = d(d-1)`` and ``B = d``.
    """
    pairs = undirected_pairs(edges)
    deg = pairs.groupBy("src").agg(F.count("*").alias("d"))
    nb = pairs.join(deg.select(F.col("src").alias("dst"), F.col("d").alias("du")), "dst")
    a = falling_exact(F.col("du"), 2)
    b = _dec(F.col("du"))
    per_root = nb.groupBy("src").agg(F.sum(a).alias("sa"), F.sum(b).alias("sb"), F.sum(a * b).alias("sab"))
    return per_root.agg(
        F.coalesce(F.sum(_dec(F.col("sa") * F.col("sb") - F.col("sab"))), F.lit(0)).cast(DEC).alias("matches")
    )


# ---------------------------------------------------------------------------
# General patterns: homomorphism counts with inclusion-exclusion


def exact_pattern_count(edges: DataFrame, pattern, directed: bool = False, distinct: str = "siblings") -> DataFrame:
    """One row ``matches``: the exact labelled count of ``pattern`` in ``edges``.

    Triangles and four-cycles are counted when the result is read, other patterns at once.
    """
    mode = check_mode(distinct)
    if not directed and is_plain_cycle(pattern, 3):
        return triangle_matches(edges, mode)
    if not directed and is_plain_cycle(pattern, 4):
        return cycle4_matches(edges, mode)
    matches = PatternCounter(edges).count_all([(pattern, directed, mode)])
    return edges.sparkSession.createDataFrame([matches], f"matches {DEC}")


class PatternCounter:
    """Exact counts of many ``(pattern, directed, distinct)`` requests over one edge table.

    A catalogue of patterns shares most of its work: every request with the
    same direction and mode reads the same pairs, and different patterns reduce
    to many of the same quotients. The counter persists those pairs once per
    (direction, mode), counts each distinct quotient once, and submits these
    one-row aggregate jobs concurrently, so the small stages of different
    quotients share the cluster instead of queueing one after another. Only
    one-row aggregates reach the driver; the coefficients are combined there
    with exact integers.
    """

    def __init__(self, edges: DataFrame, parallel_jobs: int | None = None):
        self.edges = edges
        cores = edges.sparkSession.sparkContext.defaultParallelism
        self.parallel_jobs = parallel_jobs or max(2, min(8, cores))

    def count_all(self, requests) -> list[Decimal]:
        """Exact labelled counts, one per ``(pattern, directed, distinct)`` request."""
        pairs: dict = {}
        jobs: dict = {}
        sums = []
        try:
            for pattern, directed, distinct in requests:
                graph = directed, mode = bool(directed), check_mode(distinct)
                if not directed and (is_plain_cycle(pattern, 3) or is_plain_cycle(pattern, 4)):
                    job = (compile_pattern(pattern).n_slots, mode)
                    jobs.setdefault(job, partial(exact_pattern_count, self.edges, pattern, directed, mode))
                    sums.append({job: 1})
                    continue
                if graph not in pairs:
                    pairs[graph] = by_rank(mode_pairs(self.edges, directed, mode)).persist()
                terms = quotient_terms(pattern, directed, mode)
                jobs |= {(graph, shape): partial(homomorphism_count, shape, pairs[graph]) for shape in terms}
                sums.append({(graph, shape): times for shape, times in terms.items()})
            with ThreadPoolExecutor(self.parallel_jobs) as pool:
                values = dict(zip(jobs, pool.map(lambda count: int(count().collect()[0][0]), jobs.values())))
        finally:
            for table in pairs.values():
                table.unpersist()
        return [Decimal(sum(values[job] * times for job, times in terms.items())) for terms in sums]


def global_transitivity(edges: DataFrame) -> DataFrame:
    """``triangles``, ``wedges = sum d(d-1)/2`` and ``3T / wedges`` of the simple graph."""
    simple = simple_edges(edges)
    deg = simple.select(F.explode(F.array("src", "dst")).alias("v")).groupBy("v").agg(F.count("*").alias("d"))
    w = deg.agg(F.coalesce(F.sum(_dec(F.col("d")) * _dec(F.col("d") - 1) / 2), F.lit(0)).cast(DEC).alias("wedges"))
    t = triangle_total(edges).select("triangles")
    return t.crossJoin(w).select(
        "triangles", "wedges",
        F.when(F.col("wedges") > 0, (3 * F.col("triangles")).cast("double") / F.col("wedges").cast("double")).alias("transitivity"),
    )


def local_clustering(edges: DataFrame) -> DataFrame:
    """Per endpoint: simple degree, triangles and ``triangles / C(degree, 2)``."""
    simple = simple_edges(edges)
    deg = simple.select(F.explode(F.array("src", "dst")).alias("id")).groupBy("id").agg(F.count("*").alias("degree"))
    tri = triangles_per_vertex(edges)
    out = tri.join(deg, "id", "left").select(
        "id", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"), "triangles"
    )
    return out.select(
        "id", "degree", "triangles",
        F.when(F.col("degree") >= 2, F.col("triangles") / (F.col("degree") * (F.col("degree") - 1) / 2.0)).alias("clustering"),
    )
