"""Pattern-count estimates from walks, and statistics over trials.

``estimate = N * sum(weight) / k`` per trial, where ``N`` is the vertex count
and ``k`` the number of walks started, failed ones included. Given ``k >= 1``
this is unbiased for the number of labelled matches: maps from slots to
vertices where every pattern edge is a graph edge, siblings differ and each
slot's vertex has at least as many out-neighbours as the slot has targets
(``distinct='all'`` also demands an injective map and drops self-loops).
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motifwalk.functions.hashing import HASH_RANGE, sample_threshold, walk_hash
from motifwalk.functions.patterns import automorphism_count, compile_pattern
from motifwalk.operators.graph import WalkGraph, check_mode
from motifwalk.operators.walks import closing_check, draw, no_revisit, pattern_walks, sample_starts, trial_frame

SWEEP_FRACTIONS = tuple(round(0.1 * i, 1) for i in range(1, 11))


def _per_trial(walks: DataFrame, graph: WalkGraph, trials: int) -> DataFrame:
    k = list(graph.keys)
    agg = walks.groupBy(*k, "trial").agg(
        F.count("*").alias("n_walks"),
        F.sum(F.col("ok").cast("int")).alias("n_successes"),
        F.sum("weight").alias("total"),
    )
    return trial_frame(graph, trials).join(agg, k + ["trial"], "left").select(
        *k,
        "trial",
        F.coalesce("n_walks", F.lit(0)).cast("bigint").alias("n_walks"),
        F.coalesce("n_successes", F.lit(0)).cast("bigint").alias("n_successes"),
        F.try_divide(F.col("n_vertices") * F.col("total"), F.col("n_walks")).alias("estimate"),
        "n_vertices",
    )


def estimate_pattern(graph: WalkGraph, pattern, fraction: float = 1.0, trials: int = 1, seed: int = 42) -> DataFrame:
    """One row per trial: ``n_walks, n_successes, estimate`` (null when no walk started)."""
    walks = pattern_walks(graph, pattern, fraction, trials, seed)
    return _per_trial(walks, graph, trials).drop("n_vertices")


def cycle_profile(graph: WalkGraph, lengths: range, fraction: float = 1.0, trials: int = 1, seed: int = 42) -> DataFrame:
    """Estimates of the labelled cycles of each length, all from the same walks.

    A walk goes on for the longest cycle; after ``n - 1`` steps it counts for
    length ``n`` if an edge leads back to its start. Returns ``length, trial,
    n_walks, n_successes, estimate``; the last is null when no walk started.
    """
    k = list(graph.keys)
    walks = sample_starts(graph, fraction, trials, seed).withColumn("ok", F.lit(True)).withColumn("_weight", F.lit(1.0))
    found = []
    for step in range(1, max(lengths)):
        walks = walks.withColumn("ok", F.col("ok") & (F.coalesce(f"d{step - 1}", F.lit(0)) > 0))
        walks = draw(walks, graph, step - 1, step, 0, [], seed).drop(f"_i{step}")
        if graph.distinct == "all":
            walks = no_revisit(walks, step, list(range(step)))
        walks = walks.withColumn("_weight", F.col("_weight") * F.col(f"d{step - 1}"))
        if step + 1 in lengths:
            walks = closing_check(walks.withColumn("_open", F.col("ok")), graph, step, 0)
            # One number or null is all that later steps carry along.
            walks = walks.withColumn(f"_c{step + 1}", F.when(F.col("ok"), F.col("_weight")))
            walks = walks.withColumn("ok", F.col("_open")).drop("_open")
            closed = F.col(f"_c{step + 1}")
            found.append(F.struct(F.lit(step + 1).alias("length"), closed.isNotNull().alias("ok"), F.coalesce(closed, F.lit(0.0)).alias("weight")))
    each = walks.select(*k, "trial", F.explode(F.array(*found)).alias("_c")).select(*k, "trial", "_c.*")
    sums = each.groupBy(*k, "length", "trial").agg(
        F.count("*").alias("n_walks"), F.sum(F.col("ok").cast("int")).alias("n_successes"), F.sum("weight").alias("total")
    )
    frame = trial_frame(graph, trials).withColumn("length", F.explode(F.array(*[F.lit(n) for n in lengths])))
    return frame.join(sums, [*k, "length", "trial"], "left").select(
        *k,
        "length",
        "trial",
        F.coalesce("n_walks", F.lit(0)).cast("bigint").alias("n_walks"),
        F.coalesce("n_successes", F.lit(0)).cast("bigint").alias("n_successes"),
        F.try_divide(F.col("n_vertices") * F.col("total"), F.col("n_walks")).alias("estimate"),
    )


def repeated_trials(graph: WalkGraph, pattern, fraction: float = 1.0, trials: int = 10, seed: int = 42) -> DataFrame:
    """Independent estimates; a trial that started no walk reports 0.0."""
    est = estimate_pattern(graph, pattern, fraction, trials, seed)
    return est.withColumn("estimate", F.coalesce("estimate", F.lit(0.0)))


def summarise_trials(estimates: DataFrame, keys=(), empty: str = "zero") -> DataFrame:
    """Mean and population standard deviation of per-trial estimates.

    ``empty='zero'`` counts trials without walks as 0.0; ``'skip'`` leaves them
    out. With no trials used the mean is null and the deviation 0.
    """
    if empty not in ("zero", "skip"):
        raise ValueError("empty must be 'zero' or 'skip'")
    k = list(keys)
    est = estimates
    if empty == "zero":
        est = est.withColumn("estimate", F.coalesce("estimate", F.lit(0.0)))
    else:
        est = est.where(F.col("n_walks") > 0)
    grouped = est.groupBy(*k) if k else est.groupBy()
    return grouped.agg(
        F.count("estimate").cast("int").alias("n_trials"),
        F.avg("estimate").alias("mean"),
        F.coalesce(F.stddev_pop("estimate"), F.lit(0.0)).alias("stddev"),
    )


def trial_summary(graph: WalkGraph, pattern, fraction: float = 1.0, trials: int = 10, seed: int = 42,
                  empty: str = "zero") -> DataFrame:
    est = estimate_pattern(graph, pattern, fraction, trials, seed)
    out = summarise_trials(est, graph.keys, empty)
    if not graph.keys:
        # An empty selection still yields its one summary row.
        out = out.withColumn("n_trials", F.coalesce("n_trials", F.lit(0)))
    return out


def fraction_sweep(graph: WalkGraph, pattern, fractions=SWEEP_FRACTIONS, trials: int = 1, seed: int = 42,
                   evenly: bool = False) -> DataFrame:
    """Estimates at several sample rates from one set of walks.

    Walks run once at the largest rate. A walk at rate ``f`` is one whose start
    hash lies below ``f``'s threshold, so samples are nested: each walk is
    tagged with the first rate that includes it, counts are aggregated per
    (trial, rate) and accumulated over rates with a window of at most
    ``len(fractions)`` rows per trial.

    With ``evenly``, trials share the starts out: each trial's sample is as random
    as before, but together they start equally many walks (within one) from every
    vertex. So their mean doesn't depend on whether some trial happened to pick a
    hub that holds much of the count.
    """
    k = list(graph.keys)
    fracs = sorted({float(f) for f in fractions})
    thresholds = [sample_threshold(f) for f in fracs]
    walks = pattern_walks(graph, pattern, 1.0 if evenly else max(fracs), trials, seed, keep_hash=True)
    if evenly:
        turned = walk_hash(seed, "start", F.col("start"), 0) + F.col("trial") * F.lit(HASH_RANGE // max(trials, 1))
        walks = walks.withColumn("h0", turned % F.lit(HASH_RANGE)).where(F.col("h0") < F.lit(thresholds[-1]))
    first = F.lit(len(fracs) - 1)
    for pos in range(len(fracs) - 2, -1, -1):
        first = F.when(F.col("h0") < F.lit(thresholds[pos]), F.lit(pos)).otherwise(first)
    tagged = walks.withColumn("_pos", first)
    agg = tagged.groupBy(*k, "trial", "_pos").agg(
        F.count("*").alias("_n"), F.sum(F.col("ok").cast("int")).alias("_s"), F.sum("weight").alias("_w")
    )
    grid = F.explode(F.array(*[F.struct(F.lit(p).alias("_pos"), F.lit(f).alias("fraction")) for p, f in enumerate(fracs)]))
    frame = trial_frame(graph, trials).select(*k, "trial", "n_vertices", grid.alias("g")).select(
        *k, "trial", "n_vertices", "g._pos", "g.fraction"
    )
    upto = Window.partitionBy(*k, "trial").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    cum = frame.join(agg, k + ["trial", "_pos"], "left").select(
        *k, "trial", "fraction", "n_vertices",
        F.sum(F.coalesce("_n", F.lit(0))).over(upto).alias("n_walks"),
        F.sum(F.coalesce("_s", F.lit(0))).over(upto).alias("n_successes"),
        F.sum(F.coalesce("_w", F.lit(0.0))).over(upto).alias("total"),
    )
    return cum.select(
        *k, "fraction", "trial",
        F.col("n_walks").cast("bigint").alias("n_walks"),
        F.col("n_successes").cast("bigint").alias("n_successes"),
        F.try_divide(F.col("n_vertices") * F.col("total"), F.col("n_walks")).alias("estimate"),
    )


def confidence_interval(graph: WalkGraph, pattern, fraction: float = 1.0, trials: int = 1, seed: int = 42,
                        level: float = 0.95) -> DataFrame:
    """Estimate with a normal interval from the spread of per-walk weights.

    ``half_width = z * N * s / sqrt(k)``, ``s`` the sample deviation of the ``k``
    weights (failures as 0); null when ``k < 2``.
    """
    if not 0.0 < level < 1.0:
        raise ValueError("level must lie in (0, 1)")
    z = NormalDist().inv_cdf(0.5 + level / 2.0)
    k = list(graph.keys)
    walks = pattern_walks(graph, pattern, fraction, trials, seed)
    agg = walks.groupBy(*k, "trial").agg(
        F.count("*").alias("n_walks"), F.sum("weight").alias("total"), F.stddev_samp("weight").alias("s")
    )
    out = trial_frame(graph, trials).join(agg, k + ["trial"], "left")
    est = F.try_divide(F.col("n_vertices") * F.col("total"), F.col("n_walks"))
    half = F.when(F.col("n_walks") >= 2, F.lit(z) * F.col("n_vertices") * F.col("s") / F.sqrt(F.col("n_walks")))
    return out.select(
        *k, "trial",
        F.coalesce("n_walks", F.lit(0)).cast("bigint").alias("n_walks"),
        est.alias("estimate"),
        (est - half).alias("low"),
        (est + half).alias("high"),
    )


def distinct_shape_estimate(graph: WalkGraph, pattern, fraction: float = 1.0, trials: int = 1,
                            seed: int = 42) -> DataFrame:
    """Distinct occurrences: labelled estimate divided by the pattern's symmetry count."""
    if check_mode(graph.distinct) != "all":
        raise ValueError("distinct shapes are only defined in 'all' mode")
    aut = automorphism_count(pattern, directed=graph.directed)
    est = estimate_pattern(graph, pattern, fraction, trials, seed)
    return est.select(
        *graph.keys, "trial", "n_walks", F.col("estimate").alias("labelled"),
        (F.col("estimate") / F.lit(float(aut))).alias("shapes"),
    )


def per_vertex_estimate(graph: WalkGraph, pattern, fraction: float = 1.0, trials: int = 10,
                        seed: int = 42) -> DataFrame:
    """Estimated labelled matches that start at each vertex (slot 0 bound to it).

    A walk's weight is an unbiased estimate of the matches rooted at its start,
    so the mean weight over the walks a vertex started estimates its own count;
    at fraction 1 with one trial the per-vertex values sum to the whole
    estimate. Vertices that started no walk get a null estimate. The walks are
    grouped by start vertex, which holds at most ``trials`` walks per key, so
    the group-by combines map-side and no hub makes a large group.

    Columns: ``keys, id, n_walks, n_successes, estimate``.
    """
    k = list(graph.keys)
    walks = pattern_walks(graph, pattern, fraction, trials, seed)
    per_start = walks.groupBy(*k, F.col("start").alias("id")).agg(
        F.count("*").alias("n_walks"),
        F.sum(F.col("ok").cast("int")).alias("n_successes"),
        F.avg("weight").alias("estimate"),
    )
    return graph.vertices.select(*k, "id").join(per_start, k + ["id"], "left").select(
        *k, "id",
        F.coalesce("n_walks", F.lit(0)).cast("bigint").alias("n_walks"),
        F.coalesce("n_successes", F.lit(0)).cast("bigint").alias("n_successes"),
        "estimate",
    )


def success_counts(graph: WalkGraph, pattern, fraction: float = 1.0, trials: int = 10, seed: int = 42) -> DataFrame:
    """Total walks and successes over all trials."""
    compile_pattern(pattern)
    walks = pattern_walks(graph, pattern, fraction, trials, seed)
    return walks.groupBy(*graph.keys).agg(
        F.count("*").cast("bigint").alias("n_walks"),
        F.coalesce(F.sum(F.col("ok").cast("int")), F.lit(0)).cast("bigint").alias("n_successes"),
    )
