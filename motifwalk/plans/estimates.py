"""Walk, estimate and experiment queries over the ``links`` table.

The graph is the distinct pairs of ``links`` (reverses added unless directed);
``N`` is the number of distinct endpoints. Randomness is the seeded row hash,
so every query here returns the same rows on every run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motifwalk.functions.patterns import cycle, tree6, triangle, wedge
from motifwalk.operators import estimate as S
from motifwalk.operators import exact as X
from motifwalk.operators import walks as W
from motifwalk.operators.colour_coding import estimate_trees
from motifwalk.operators.graph import build_walk_graph
from motifwalk.operators.shapes import valid_patterns, validate_shapes as check_shapes
from motifwalk.sources.change_feed import clean_change_feed
from motifwalk.sources.tables import output_path, read_table

EXPERIMENT_COLUMNS = "run_id int, status string, n_trials int, mean double, stddev double, exact decimal(38,0)"


def _links(spark, root):
    return read_table(spark, root, "links").select("src", "dst")


def _graph(spark, root, directed=False, distinct="siblings"):
    return build_walk_graph(_links(spark, root), directed, distinct)


def sample_starts(spark: SparkSession, root: str, fraction: float = 0.5, trials: int = 10, seed: int = 42) -> DataFrame:
    starts = W.sample_starts(_graph(spark, root), fraction, trials, seed)
    return starts.select("trial", F.col("s0").alias("id"))


def sample_size(spark: SparkSession, root: str, fraction: float = 0.5, trials: int = 10, seed: int = 42) -> DataFrame:
    return W.sample_size(_graph(spark, root), fraction, trials, seed)


def degree_guard(spark: SparkSession, root: str, min_targets: int = 2, directed: bool = False) -> DataFrame:
    return W.degree_guard(_graph(spark, root, directed), min_targets)


def walk_step(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return W.walk_step(_graph(spark, root), seed)


def walk_branch(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return W.walk_branch(_graph(spark, root), seed)


def closing_edge_check(spark: SparkSession, root: str) -> DataFrame:
    """Candidate pairs (the feed's add events) that are edges of ``links``."""
    cands = clean_change_feed(read_table(spark, root, "link_log")).where(F.col("op") == "add")
    pairs = _links(spark, root).distinct()
    return cands.select("event_id", "src", "dst").join(pairs, ["src", "dst"], "left_semi").select(
        "event_id", "src", "dst"
    )


def no_revisit_filter(spark: SparkSession, root: str, pattern=None, seed: int = 42) -> DataFrame:
    """Walks of ``pattern`` (default 4-cycle) with the no-revisit rule applied.

    ``revisited`` marks walks whose bound vertices repeat; they fail and get
    weight 0, which turns closed-walk counting into simple-cycle counting.
    """
    walks = W.pattern_walks(_graph(spark, root), pattern or cycle(4), 1.0, 1, seed)
    bound = F.filter("path", lambda v: v.isNotNull())
    revisited = F.size(F.array_distinct(bound)) < F.size(bound)
    return walks.select(
        "trial", "start", "path", revisited.alias("revisited"),
        F.when(revisited, F.lit(0.0)).otherwise(F.col("weight")).alias("weight"),
    )


def walk_weights(spark: SparkSession, root: str, pattern=None, seed: int = 42) -> DataFrame:
    """Each walk's inverse probability (0 when it failed) and whether it succeeded."""
    walks = W.pattern_walks(_graph(spark, root), pattern or triangle(), 1.0, 1, seed)
    return walks.select("trial", "start", F.col("ok").alias("success"), "weight")


def pattern_walks(spark: SparkSession, root: str, pattern=None, fraction: float = 1.0, trials: int = 1,
                  seed: int = 42, directed: bool = False, distinct: str = "siblings") -> DataFrame:
    g = _graph(spark, root, directed, distinct)
    return W.pattern_walks(g, pattern or triangle(), fraction, trials, seed).select("trial", "start", "path", "weight")


def estimate_pattern(spark: SparkSession, root: str, pattern=None, fraction: float = 1.0, directed: bool = False,
                     distinct: str = "siblings", trials: int = 1, seed: int = 42) -> DataFrame:
    g = _graph(spark, root, directed, distinct)
    return S.estimate_pattern(g, pattern or triangle(), fraction, trials, seed)


def per_vertex_pattern_estimate(spark: SparkSession, root: str, pattern=None, fraction: float = 1.0,
                                trials: int = 10, seed: int = 42, directed: bool = False,
                                distinct: str = "siblings") -> DataFrame:
    """Per vertex of ``links``: the estimated matches of a pattern (triangles by
    default) that start at it, averaged over the trials' seeded walks."""
    g = _graph(spark, root, directed, distinct)
    return S.per_vertex_estimate(g, pattern or triangle(), fraction, trials, seed)


def estimate_triangles(spark: SparkSession, root: str, fraction: float = 1.0, trials: int = 1, seed: int = 42) -> DataFrame:
    return estimate_pattern(spark, root, triangle(), fraction, False, "siblings", trials, seed)


def estimate_wedges(spark: SparkSession, root: str, fraction: float = 1.0, trials: int = 1, seed: int = 42) -> DataFrame:
    return estimate_pattern(spark, root, wedge(), fraction, False, "siblings", trials, seed)


def estimate_tree(spark: SparkSession, root: str, fraction: float = 1.0, trials: int = 10, seed: int = 42) -> DataFrame:
    return estimate_pattern(spark, root, tree6(), fraction, False, "siblings", trials, seed)


def estimate_cycles(spark: SparkSession, root: str, n: int = 4, distinct: str = "siblings", fraction: float = 1.0,
                    trials: int = 1, seed: int = 42) -> DataFrame:
    return estimate_pattern(spark, root, cycle(n), fraction, False, distinct, trials, seed)


def estimate_directed(spark: SparkSession, root: str, pattern=None, distinct: str = "siblings", fraction: float = 1.0,
                      trials: int = 1, seed: int = 42) -> DataFrame:
    return estimate_pattern(spark, root, pattern or triangle(), fraction, True, distinct, trials, seed)


def cycle_length_profile(spark: SparkSession, root: str, fraction: float = 1.0, trials: int = 10, seed: int = 42) -> DataFrame:
    """Estimated cycles of 3 to 6 edges, closed walks (``siblings``) and simple ones (``all``), from shared walks."""
    profiles = [
        S.cycle_profile(_graph(spark, root, False, mode), range(3, 7), fraction, trials, seed).select(F.lit(mode).alias("distinct_mode"), "*")
        for mode in ("siblings", "all")
    ]
    return profiles[0].unionByName(profiles[1])


def member_network_estimate(spark: SparkSession, root: str, pattern=None, fraction: float = 1.0, trials: int = 10,
                            seed: int = 42) -> DataFrame:
    """Estimated matches of a pattern (triangles by default) among all members, those without links included.

    Members without links start walks that fail, so they count in ``n_walks``;
    ``per_vertex`` is the estimate for each member.
    """
    links = _links(spark, root)
    members = read_table(spark, root, "members").select("id").where("id is not null").distinct()
    graph = build_walk_graph(links, vertices=members)
    linked = links.select(F.explode(F.array("src", "dst")).alias("s0")).distinct()
    alone = W.sample_starts(graph, fraction, trials, seed).join(linked, "s0", "left_anti").groupBy("trial")
    estimates = S.estimate_pattern(graph, pattern or triangle(), fraction, trials, seed)
    return estimates.join(alone.agg(F.count("*").alias("_alone")), "trial", "left").crossJoin(graph.sizes).select(
        "trial",
        "n_walks",
        F.coalesce("_alone", F.lit(0)).cast("bigint").alias("n_isolated"),
        "n_successes",
        "estimate",
        (F.col("estimate") / F.col("n_vertices")).alias("per_vertex"),
    )


def repeated_trials(spark: SparkSession, root: str, pattern=None, fraction: float = 1.0, directed: bool = False,
                    distinct: str = "siblings", trials: int = 10, seed: int = 42) -> DataFrame:
    g = _graph(spark, root, directed, distinct)
    return S.repeated_trials(g, pattern or triangle(), fraction, trials, seed)


def trial_summary(spark: SparkSession, root: str, pattern=None, fraction: float = 1.0, directed: bool = False,
                  distinct: str = "siblings", trials: int = 10, seed: int = 42, empty: str = "zero") -> DataFrame:
    g = _graph(spark, root, directed, distinct)
    return S.trial_summary(g, pattern or triangle(), fraction, trials, seed, empty)


def fraction_sweep(spark: SparkSession, root: str, pattern=None, trials: int = 1, seed: int = 42) -> DataFrame:
    return S.fraction_sweep(_graph(spark, root), pattern or triangle(), S.SWEEP_FRACTIONS, trials, seed)


def accuracy_report(spark: SparkSession, root: str, pattern=None, trials: int = 10, seed: int = 42) -> DataFrame:
    """Error of the estimates against the exact count at each sample rate; the trials share the starts out evenly."""
    pattern = pattern or triangle()
    edges = _links(spark, root)
    sweep = S.fraction_sweep(build_walk_graph(edges), pattern, S.SWEEP_FRACTIONS, trials, seed, evenly=True)
    exact = X.exact_pattern_count(edges, pattern, False, "siblings").select(F.col("matches").alias("exact"))
    est = sweep.withColumn("estimate", F.coalesce("estimate", F.lit(0.0))).crossJoin(exact)
    ex = F.col("exact").cast("double")
    out = est.groupBy("fraction", "exact").agg(
        F.avg("estimate").alias("mean"),
        F.stddev_pop("estimate").alias("stddev"),
        F.sqrt(F.avg(F.pow(F.col("estimate") - ex, 2))).alias("rmse"),
    )
    return out.select(
        "fraction", "exact", "mean", "stddev",
        F.when(F.col("exact") != 0, (F.col("mean") - F.col("exact").cast("double")) / F.col("exact").cast("double"))
        .alias("relative_error"),
        "rmse",
    )


def estimate_confidence_interval(spark: SparkSession, root: str, pattern=None, fraction: float = 1.0,
                                 directed: bool = False, distinct: str = "siblings", trials: int = 1,
                                 seed: int = 42, level: float = 0.95) -> DataFrame:
    g = _graph(spark, root, directed, distinct)
    return S.confidence_interval(g, pattern or triangle(), fraction, trials, seed, level)


def distinct_shape_estimate(spark: SparkSession, root: str, pattern=None, fraction: float = 1.0,
                            directed: bool = False, distinct: str = "all", trials: int = 1,
                            seed: int = 42) -> DataFrame:
    g = _graph(spark, root, directed, distinct)
    return S.distinct_shape_estimate(g, pattern or triangle(), fraction, trials, seed)


def validate_shapes(spark: SparkSession, root: str) -> DataFrame:
    return check_shapes(read_table(spark, root, "shapes"))


def walk_success_rate(spark: SparkSession, root: str, trials: int = 10, seed: int = 42) -> DataFrame:
    """Walks and successes per valid catalogued pattern, undirected, full rate."""
    g = _graph(spark, root)
    parts = [
        S.success_counts(g, pattern, 1.0, trials, seed).select(F.lit(shape_id).cast("int").alias("shape_id"), "*")
        for shape_id, pattern in valid_patterns(read_table(spark, root, "shapes"))
    ]
    if not parts:
        return spark.createDataFrame([], "shape_id int, n_walks bigint, n_successes bigint, success_rate double")
    return reduce(DataFrame.unionByName, parts).withColumn(
        "success_rate", F.try_divide(F.col("n_successes").cast("double"), F.col("n_walks").cast("double"))
    )


def _run_status(run, patterns, known) -> str:
    if run["shape_id"] not in known:
        return "unknown_shape"
    if run["shape_id"] not in patterns:
        return "invalid_shape"
    mode = (run["distinct_mode"] or "").strip().lower()
    if mode not in ("siblings", "all"):
        return "bad_mode"
    f = run["fraction"]
    if f is None or not (0.0 <= f <= 1.0):
        return "bad_fraction"
    if run["trials"] is None or run["trials"] < 1:
        return "bad_trials"
    return "ok"


def _exact_counts(counter, keys, patterns) -> dict:
    """Exact count per ``(shape_id, directed, mode)``; a key whose count fails maps
    to a ``failed`` status instead of failing the others."""
    try:
        return dict(zip(keys, counter.count_all([(patterns[s], d, m) for s, d, m in keys])))
    except Exception:  # retry one key at a time to isolate the failing ones
        out = {}
        for s, d, m in keys:
            try:
                out[(s, d, m)] = counter.count_all([(patterns[s], d, m)])[0]
            except Exception as exc:
                out[(s, d, m)] = f"failed: {type(exc).__name__}"
        return out


def long_path_estimate(spark: SparkSession, root: str, pattern=None, trials: int = 10, seed: int = 42) -> DataFrame:
    """Paths of seven vertices, or other large trees, by counting those with all colours."""
    return estimate_trees(read_table(spark, root, "links").select("src", "dst"), pattern, trials, seed)


def experiment_plan_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Execute every run of the experiment plan and write one result row per run.

    Runs are read to the driver as parameters (each picks a pattern, and so a
    plan shape). Invalid runs get the first failing reason and null values;
    a run that fails while executing is recorded as ``failed`` and the plan
    carries on. Walk graphs are built once per (direction, mode) and reused,
    the runs' trial summaries are submitted as concurrent jobs, and the exact
    counts of all runs go through one :class:`PatternCounter`.
    """
    links = _links(spark, root)
    shapes = read_table(spark, root, "shapes")
    known = {int(r["shape_id"]) for r in shapes.select("shape_id").collect()}
    patterns = dict(valid_patterns(shapes))
    runs = [r.asDict() for r in read_table(spark, root, "experiments").orderBy("run_id").collect()]
    statuses = {run["run_id"]: _run_status(run, patterns, known) for run in runs}
    ok_runs = [run for run in runs if statuses[run["run_id"]] == "ok"]
    exact_keys = sorted({(r["shape_id"], bool(r["directed"]), r["distinct_mode"].strip().lower()) for r in ok_runs})
    graphs: dict = {}

    def summarise(run):
        mode = run["distinct_mode"].strip().lower()
        g = graphs[(bool(run["directed"]), mode)]
        pattern = patterns[run["shape_id"]]
        try:
            s = S.trial_summary(g, pattern, float(run["fraction"]), int(run["trials"]), int(run["seed"])).collect()[0]
            return int(s["n_trials"]), s["mean"], s["stddev"]
        except Exception as exc:  # a broken run must not stop the plan
            return f"failed: {type(exc).__name__}"

    try:
        for directed, mode in sorted({(d, m) for _, d, m in exact_keys}):
            graphs[(directed, mode)] = build_walk_graph(links, directed, mode)
        counter = X.PatternCounter(links)
        with ThreadPoolExecutor(counter.parallel_jobs) as pool:
            summaries = dict(zip([r["run_id"] for r in ok_runs], pool.map(summarise, ok_runs)))
        exact = _exact_counts(counter, exact_keys, patterns)
    finally:
        for g in graphs.values():
            for df in (g.adjacency, g.vertices, g.pairs):
                df.unpersist()
    rows = []
    for run in runs:
        run_id, status = run["run_id"], statuses[run["run_id"]]
        if status != "ok":
            rows.append((run_id, status, None, None, None, None))
            continue
        summary = summaries[run_id]
        if isinstance(summary, str):
            rows.append((run_id, summary, None, None, None, None))
            continue
        key = (run["shape_id"], bool(run["directed"]), run["distinct_mode"].strip().lower())
        if isinstance(exact[key], str):
            rows.append((run_id, exact[key], None, None, None, None))
            continue
        rows.append((run_id, "ok", *summary, exact[key]))
    result = spark.createDataFrame(rows, EXPERIMENT_COLUMNS)
    target = out_dir or output_path(spark, "experiment_plan_run", root)
    result.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# Reference SQL (DuckDB dialect, tables registered as views under their names).
# The walk replays below redo the seeded draws with the same hash and the same
# neighbour numbering (ascending ids, valid while no vertex is hot), so they
# state the exact rows the walk queries must return.


def _hash_sql(trial: str, start: str, slot) -> str:
    return f"cast('0x' || substr(md5(concat_ws('|', 42, {trial}, {start}, {slot})), 1, 15) as bigint)"


_GRAPH = """
p as (select distinct src, dst from (select src, dst from links union all select dst, src from links)),
v as (select src as id from links union select dst from links),
deg as (select v.id, count(p.dst) as d from v left join p on p.src = v.id group by v.id),
adj as (select p.src, p.dst, row_number() over (partition by p.src order by p.dst) - 1 as idx, deg.d as dd
        from p join deg on deg.id = p.dst)
"""

_DIRECTED_GRAPH = _GRAPH.replace(
    "(select src, dst from links union all select dst, src from links)", "(select src, dst from links)"
)


def _cycle_walks_sql(length: int, graph: str, trials: int, threshold: int | None) -> str:
    keep = "" if threshold is None else f"where {_hash_sql('t.trial', 'deg.id', 0)} < {threshold}"
    steps = [f"s0 as (select t.trial, deg.id as v0, deg.d as d0 from deg cross join (select range::int as trial from range({trials})) t {keep})"]
    for j in range(1, length):
        prev = f"s{j - 1}"
        draw = f"case when d{j - 1} >= 1 then {_hash_sql('trial', 'v0', j)} % d{j - 1} end"
        steps.append(
            f"s{j} as (select {prev}.*, a.dst as v{j}, a.dd as d{j} from {prev} left join adj a "
            f"on a.src = {prev}.v{j - 1} and a.idx = {draw})"
        )
    weight = " * ".join(f"d{j}" for j in range(length - 1))
    last = f"s{length - 1}"
    return f"""
with {graph}, {', '.join(steps)},
w as (select {last}.*, (e.src is not null) as ok from {last}
      left join p e on e.src = {last}.v{length - 1} and e.dst = {last}.v0),
ww as (select *, case when ok then ({weight})::double else 0.0 end as weight from w)
"""


TRIANGLE_WALKS_SQL = _cycle_walks_sql(3, _GRAPH, 1, None) + """
select trial, v0 as start, case when ok then true else false end as success, weight from ww
"""

TRIANGLE_WALK_PATHS_SQL = _cycle_walks_sql(3, _GRAPH, 1, None) + """
select trial, v0 as start, [v0, v1, v2] as path, weight from ww
"""

_PER_TRIAL = """
select t.trial, count(ww.v0)::bigint as n_walks, count(*) filter (where ww.ok)::bigint as n_successes,
       (select count(*) from v) * sum(ww.weight) / count(ww.v0) as estimate
from (select range::int as trial from range({trials})) t left join ww on ww.trial = t.trial
group by t.trial
"""

TRIANGLE_ESTIMATE_SQL = _cycle_walks_sql(3, _GRAPH, 1, None) + _PER_TRIAL.format(trials=1)

DIRECTED_TRIANGLE_ESTIMATE_SQL = _cycle_walks_sql(3, _DIRECTED_GRAPH, 1, None) + _PER_TRIAL.format(trials=1)

CYCLE4_ESTIMATE_SQL = _cycle_walks_sql(4, _GRAPH, 1, None) + _PER_TRIAL.format(trials=1)

PER_VERTEX_TRIANGLE_ESTIMATE_SQL = _cycle_walks_sql(3, _GRAPH, 10, None) + """
select v.id, count(ww.v0)::bigint as n_walks, count(*) filter (where ww.ok)::bigint as n_successes,
       avg(ww.weight) as estimate
from v left join ww on ww.v0 = v.id
group by v.id
"""

TRIANGLE_TEN_TRIALS_SQL = f"""
with runs as ({(_cycle_walks_sql(3, _GRAPH, 10, None) + _PER_TRIAL.format(trials=10)).strip()})
select trial, n_walks, n_successes, coalesce(estimate, 0.0) as estimate from runs
"""

TRIANGLE_TRIAL_SUMMARY_SQL = f"""
with r as ({TRIANGLE_TEN_TRIALS_SQL.strip()})
select count(*)::int as n_trials, avg(estimate) as mean, stddev_pop(estimate) as stddev from r
"""

_SWEEP = ", ".join(f"({i}, {round(0.1 * i, 1)}::double, {int(round(0.1 * i, 1) * (1 << 60))})" for i in range(1, 11))

TRIANGLE_FRACTION_SWEEP_SQL = _cycle_walks_sql(3, _GRAPH, 1, None) + f"""
, f(pos, fraction, threshold) as (values {_SWEEP}),
h as (select ww.*, {_hash_sql('trial', 'v0', 0)} as h0 from ww)
select f.fraction, 0 as trial, count(h.v0)::bigint as n_walks, count(*) filter (where h.ok)::bigint as n_successes,
       (select count(*) from v) * sum(h.weight) / count(h.v0) as estimate
from f left join h on h.h0 < f.threshold group by f.fraction
"""

HALF_RATE_STARTS_SQL = f"""
with v as (select src as id from links union select dst from links)
select t.trial, v.id from v cross join (select range::int as trial from range(10)) t
where {_hash_sql('t.trial', 'v.id', 0)} < {1 << 59}
"""

HALF_RATE_SAMPLE_SIZE_SQL = f"""
with s as ({HALF_RATE_STARTS_SQL.strip()})
select t.trial, count(s.id)::bigint as n_walks
from (select range::int as trial from range(10)) t left join s on s.trial = t.trial group by t.trial
"""

DEGREE_GUARD_SQL = """
with p as (select src, dst from links union select dst, src from links)
select src as id, count(*)::bigint as degree from p group by 1 having count(*) >= 2
"""

WALK_STEP_SQL = f"""
with {_GRAPH}
select deg.id as v0, a.dst as v1, deg.d::double as weight
from deg join adj a on a.src = deg.id and a.idx = {_hash_sql(0, 'deg.id', 1)} % deg.d
where deg.d >= 1
"""

WALK_BRANCH_SQL = f"""
with {_GRAPH},
r as (select id, d, {_hash_sql(0, 'id', 1)} % d as r1, {_hash_sql(0, 'id', 2)} % (d - 1) as r2
      from deg where d >= 2)
select r.id as v0, a1.dst as v1, a2.dst as v2, (r.d * (r.d - 1))::double as weight
from r join adj a1 on a1.src = r.id and a1.idx = r.r1
join adj a2 on a2.src = r.id and a2.idx = r.r2 + case when r.r2 >= r.r1 then 1 else 0 end
"""

WEDGE_ESTIMATE_SQL = """
with p as (select src, dst from links union select dst, src from links),
     v as (select src as id from links union select dst from links),
     d as (select src as id, count(*)::hugeint as d from p group by 1)
select 0 as trial, (select count(*) from v)::bigint as n_walks,
       (select count(*) from d where d >= 2)::bigint as n_successes,
       (select sum(d * (d - 1)) from d)::double as estimate
"""

CLOSING_EDGE_SQL = """
with clean as (select event_id, any_value(src) as src, any_value(dst) as dst from link_log
               where lower(trim(op)) = 'add' group by event_id)
select event_id, src, dst from clean c
where exists (select 1 from links l where l.src = c.src and l.dst = c.dst)
"""
