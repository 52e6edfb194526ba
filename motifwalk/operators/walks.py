"""Random walks shaped like a pattern, one row per walk.

A walk row carries its trial, its start ``s0``, the vertex ``s{j}`` and degree
``d{j}`` bound to each slot so far, a running ``weight`` (the inverse of the
probability of the draws made) and an ``ok`` flag. Each draw is one left join
against the indexed adjacency, each closing edge one left join against the
distinct pairs; a failed walk keeps its row with ``ok = false`` so that failures
stay in the divisor of every estimate. The whole pattern is one lazy plan.

Draws use :func:`motifwalk.functions.hashing.walk_hash` of the walk's start,
so a walk's choices do not depend on which task runs it. Sibling ``m`` (from
0) takes ``r = h mod (d - m)``; then, for each earlier sibling's index ``p`` in
ascending order, ``r`` moves up by one when ``r >= p``. That picks an ordered
selection of distinct neighbours uniformly without ever listing them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motifwalk.functions.columns import falling
from motifwalk.functions.hashing import sample_threshold, start_kept, walk_hash
from motifwalk.functions.patterns import compile_pattern
from motifwalk.operators.graph import WalkGraph


def trial_numbers(trials: int) -> Column:
    if trials < 0:
        raise ValueError("trials must be non-negative")
    return F.sequence(F.lit(0), F.lit(int(trials) - 1)) if trials > 0 else F.array().cast("array<int>")


def sample_starts(graph: WalkGraph, fraction: float, trials: int = 1, seed: int = 42,
                  keep_hash: bool = False) -> DataFrame:
    """``(keys, trial, s0, d0)``: the vertices that start a walk in each trial.

    Each vertex is kept independently with probability ``fraction`` per trial,
    decided by its slot-0 hash, so the sample is the same on any partitioning.
    """
    sample_threshold(fraction)
    k = list(graph.keys)
    starts = graph.vertices.select(
        *k, F.explode(trial_numbers(trials)).alias("trial"), F.col("id").alias("s0"), F.col("degree").alias("d0")
    ).withColumn("trial", F.col("trial").cast("int"))
    if keep_hash:
        starts = starts.withColumn("h0", walk_hash(F.lit(seed), F.col("trial"), F.col("s0"), F.lit(0)))
    return starts.where(start_kept(F.lit(seed), F.col("trial"), F.col("s0"), fraction))


def sample_size(graph: WalkGraph, fraction: float, trials: int = 1, seed: int = 42) -> DataFrame:
    """Walks started per trial, with 0 for trials that chose nobody."""
    k = list(graph.keys)
    counts = sample_starts(graph, fraction, trials, seed).groupBy(*k, "trial").agg(F.count("*").alias("n_walks"))
    frame = trial_frame(graph, trials)
    return frame.join(counts, k + ["trial"], "left").select(
        *k, "trial", F.coalesce("n_walks", F.lit(0)).cast("bigint").alias("n_walks")
    )


def trial_frame(graph: WalkGraph, trials: int) -> DataFrame:
    """One row per graph and trial, with the graph's vertex count ``n_vertices``."""
    k = list(graph.keys)
    return graph.sizes.select(*k, "n_vertices", F.explode(trial_numbers(trials)).alias("trial")).withColumn(
        "trial", F.col("trial").cast("int")
    )


def shifted_rank(r: Column, earlier: list[Column]) -> Column:
    """Rank shifting: skip the indices earlier siblings already took."""
    if not earlier:
        return r
    taken = F.array_sort(F.array(*earlier))
    return F.aggregate(taken, r, lambda acc, p: acc + F.when(acc >= p, F.lit(1)).otherwise(F.lit(0)))


def draw(walks: DataFrame, graph: WalkGraph, parent: int, child: int, sibling: int,
         earlier: list[str], seed: int) -> DataFrame:
    """Bind slot ``child`` to a neighbour of slot ``parent``'s vertex (left join)."""
    k = list(graph.keys)
    d = F.col(f"d{parent}")
    h = walk_hash(F.lit(seed), F.col("trial"), F.col("s0"), F.lit(child))
    r = F.when(F.col("ok"), F.pmod(h, d - F.lit(sibling)))
    idx_col = f"_i{child}"
    walks = walks.withColumn(idx_col, shifted_rank(r, [F.col(c) for c in earlier]).cast("bigint"))
    keys = [f"_k{n}" for n in range(len(k))]
    adj = graph.adjacency.select(
        *[F.col(c).alias(n) for c, n in zip(k, keys)],
        F.col("src").alias("_at"),
        F.col("idx").alias("_nth"),
        F.col("dst").alias(f"s{child}"),
        F.col("dst_degree").alias(f"d{child}"),
    )
    # A failed walk looks for neighbour -1 of its start: it finds none, and failed walks stay spread.
    here = F.coalesce(F.col(f"s{parent}"), F.col("s0")) == F.col("_at")
    found = here & (F.coalesce(F.col(idx_col), F.lit(-1)) == F.col("_nth"))
    for c, n in zip(k, keys):
        found = found & (F.col(c) == F.col(n))
    return walks.join(adj, found, "left").drop("_at", "_nth", *keys)


def closing_check(walks: DataFrame, graph: WalkGraph, a: int, b: int) -> DataFrame:
    """Keep ``ok`` only where the edge ``s{a} -> s{b}`` exists; failed walks stay failed, and spread by their start."""
    k = list(graph.keys)
    keys = [f"_k{n}" for n in range(len(k))]
    edges = graph.pairs.select(*[F.col(c).alias(n) for c, n in zip(k, keys)], F.col("src").alias("_from"), F.col("dst").alias("_to"))
    found = F.lit(True)
    for slot, end in ((a, "_from"), (b, "_to")):
        found = found & (F.coalesce(F.col(f"s{slot}"), F.col("s0")) == F.col(end))
    for c, n in zip(k, keys):
        found = found & (F.col(c) == F.col(n))
    joined = walks.join(edges, found, "left")
    return joined.withColumn("ok", F.col("ok") & F.col("_from").isNotNull()).drop("_from", "_to", *keys)


def no_revisit(walks: DataFrame, slot: int, bound: list[int]) -> DataFrame:
    """Fail walks whose vertex at ``slot`` equals a vertex bound earlier."""
    cond = F.lit(True)
    for j in bound:
        cond = cond & (F.col(f"s{slot}") != F.col(f"s{j}"))
    return walks.withColumn("ok", F.col("ok") & F.coalesce(cond, F.lit(False)))


def run_walks(starts: DataFrame, graph: WalkGraph, pattern, seed: int = 42) -> DataFrame:
    """Extend start rows (``keys, trial, s0, d0``) through every slot of ``pattern``."""
    cp = compile_pattern(pattern)
    walks = starts.withColumn("weight", F.lit(1.0)).withColumn("ok", F.lit(True))
    bound = [0]
    for step in cp.steps:
        i = step.slot
        walks = walks.withColumn("ok", F.col("ok") & (F.col(f"d{i}") >= F.lit(step.n_targets)))
        earlier: list[str] = []
        for m, j in enumerate(step.draws):
            walks = draw(walks, graph, i, j, m, earlier, seed)
            earlier.append(f"_i{j}")
            if graph.distinct == "all":
                walks = no_revisit(walks, j, bound)
            walks = walks.withColumn("ok", F.col("ok") & F.col(f"s{j}").isNotNull())
            bound.append(j)
        walks = walks.drop(*earlier)
        if step.draws:
            walks = walks.withColumn("weight", F.col("weight") * falling(F.col(f"d{i}"), len(step.draws)))
        for j in step.closes:
            walks = closing_check(walks, graph, i, j)
    return walks.withColumn("weight", F.when(F.col("ok"), F.col("weight")).otherwise(F.lit(0.0)))


def pattern_walks(graph: WalkGraph, pattern, fraction: float = 1.0, trials: int = 1, seed: int = 42,
                  keep_hash: bool = False) -> DataFrame:
    """Every started walk with the vertex bound to each slot and its weight.

    Output columns: ``keys, trial, start, path, weight, ok`` and, for each
    slot ``j`` that the pattern binds, ``s{j}``; ``path`` has one entry per listed
    slot, null where the slot is unused or the walk failed before binding it.
    """
    cp = compile_pattern(pattern)
    starts = sample_starts(graph, fraction, trials, seed, keep_hash=keep_hash)
    walks = run_walks(starts, graph, pattern, seed)
    cols = set(walks.columns)
    path = F.array(*[
        F.col(f"s{j}") if f"s{j}" in cols else F.lit(None).cast("bigint") for j in range(cp.width)
    ])
    extra = ["h0"] if keep_hash else []
    return walks.select(
        *graph.keys, "trial", F.col("s0").alias("start"), path.alias("path"), "weight", "ok", *extra
    )


def walk_step(graph: WalkGraph, seed: int = 42, trial: int = 0) -> DataFrame:
    """Every vertex with a neighbour takes one uniform step: ``(v0, v1, weight = d(v0))``."""
    starts = graph.vertices.where(F.col("degree") >= 1).select(
        *graph.keys, F.lit(trial).cast("int").alias("trial"), F.col("id").alias("s0"), F.col("degree").alias("d0")
    ).withColumn("ok", F.lit(True))
    out = draw(starts, graph, 0, 1, 0, [], seed)
    return out.select(*graph.keys, F.col("s0").alias("v0"), F.col("s1").alias("v1"),
                      F.col("d0").cast("double").alias("weight"))


def walk_branch(graph: WalkGraph, seed: int = 42, trial: int = 0) -> DataFrame:
    """Every vertex with two or more neighbours draws an ordered pair of distinct ones."""
    starts = graph.vertices.where(F.col("degree") >= 2).select(
        *graph.keys, F.lit(trial).cast("int").alias("trial"), F.col("id").alias("s0"), F.col("degree").alias("d0")
    ).withColumn("ok", F.lit(True))
    out = draw(starts, graph, 0, 1, 0, [], seed)
    out = draw(out, graph, 0, 2, 1, ["_i1"], seed)
    return out.select(*graph.keys, F.col("s0").alias("v0"), F.col("s1").alias("v1"), F.col("s2").alias("v2"),
                      falling(F.col("d0"), 2).alias("weight"))


def degree_guard(graph: WalkGraph, min_targets: int = 2) -> DataFrame:
    """Vertices with at least ``min_targets`` out-neighbours, with their degree."""
    return graph.vertices.where(F.col("degree") >= F.lit(int(min_targets))).select(*graph.keys, "id", "degree")
