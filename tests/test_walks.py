import math

import pytest
from conftest import edges_df
from graphs import DENSE10, brute_force
from pyspark.sql import functions as F

from motifwalk.functions.patterns import cycle, star, tree6, triangle
from motifwalk.operators import estimate as S
from motifwalk.operators import walks as W
from motifwalk.operators.graph import build_walk_graph, index_neighbors
from motifwalk.plans.estimates import member_network_estimate
from motifwalk.plans.order_lines import copurchase_triangle_estimate
from motifwalk.sources.order_graphs import copurchase_edges
from motifwalk.sources.tables import read_table


def test_copurchase_replay(spark, sf001):
    row = copurchase_triangle_estimate(spark, sf001).collect()[0]
    assert (row["n_walks"], row["estimate"]) == (193, 8147.0)
    g = build_walk_graph(copurchase_edges(read_table(spark, sf001, "lineitem")))
    fan = S.estimate_pattern(g, [[1, 2], [2], []]).collect()[0]
    assert fan["estimate"] == 11424.0


@pytest.mark.parametrize("seed", [1, 42, 7])
def test_stars_are_exact_at_full_rate(spark, seed):
    edges = edges_df(spark, DENSE10)
    g = build_walk_graph(edges)
    for k, exact in ((2, 430), (3, 2280)):
        est = S.estimate_pattern(g, star(k), 1.0, 3, seed).collect()
        assert all(abs(r["estimate"] - exact) < 1e-9 for r in est)


def test_hot_vertices_index_as_a_bijection(spark):
    pairs = [(0, i) for i in range(1, 40)] + [(i, i + 1) for i in range(1, 39)]
    edges = edges_df(spark, pairs)
    g = build_walk_graph(edges, ranges=5)
    adj = g.adjacency
    per_src = adj.groupBy("src").agg(F.count("*").alias("n"), F.min("idx").alias("lo"), F.max("idx").alias("hi"),
                                     F.countDistinct("idx").alias("k"))
    assert per_src.where("lo != 0 or hi != n - 1 or k != n").count() == 0
    exact = sum(d * (d - 1) for d in [39] + [3] * 37 + [2, 2])
    est = S.estimate_pattern(g, star(2), 1.0, 2, 5).collect()
    assert all(abs(r["estimate"] - exact) < 1e-9 for r in est)


@pytest.mark.parametrize("ranges", [1, 2, 7, 64])
def test_neighbours_are_numbered_in_ascending_order(spark, ranges):
    # A made-up hub with 200 neighbours, and vertices with few.
    pairs = [(1, 3 * i % 601) for i in range(200)] + [(2, 9), (2, 3), (5, 1)]
    rows = index_neighbors(spark.createDataFrame(pairs, "src long, dst long"), ranges=ranges).collect()
    for src in (1, 2, 5):
        ranked = sorted((r["idx"], r["dst"]) for r in rows if r["src"] == src)
        assert ranked == list(enumerate(sorted(d for s, d in pairs if s == src)))


@pytest.mark.parametrize("ranges", [1, 7, 64])
def test_hubs_and_other_vertices_are_numbered_alike(spark, ranges):
    # A made-up hub in each of two graphs, beside vertices with few neighbours.
    rows = [(g, 1, (3 + g) * i % 601) for g in (0, 1) for i in range(200)] + [(0, 2, 9), (0, 2, 3), (1, 2, 8), (1, 5, 1)]
    pairs = spark.createDataFrame(rows, "graph int, src long, dst long")
    found = {}
    for r in index_neighbors(pairs, ["graph"], ranges=ranges, hub_degree=100).collect():
        found.setdefault((r["graph"], r["src"]), []).append((r["idx"], r["dst"]))
    expected = {(g, src): list(enumerate(sorted(d for h, s, d in rows if (h, s) == (g, src)))) for g, src, _ in rows}
    assert {vertex: sorted(ranked) for vertex, ranked in found.items()} == expected


def test_numbering_neighbours_without_hubs_shuffles_once(spark):
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 1)], "src long, dst long")
    plan = index_neighbors(pairs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_isolated_vertices_start_walks_that_fail(spark):
    alone = spark.createDataFrame([(1,), (50,), (51,)], "id long")
    row = S.estimate_pattern(build_walk_graph(edges_df(spark, DENSE10), vertices=alone), star(2)).collect()[0]
    assert (row["n_walks"], row["estimate"]) == (12, 430.0)


def test_failed_walks_stay_spread(spark):
    # 2,000 made-up edges into sinks: every second start has no neighbour to go to.
    graph = build_walk_graph(edges_df(spark, [(i, 10_000 + i) for i in range(2000)]), directed=True)
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in plain}
    for k, v in plain.items():
        spark.conf.set(k, v)
    try:
        walks = W.run_walks(W.sample_starts(graph, 1.0), graph, [[1], [2], []])
        assert walks.where("ok").count() == 0
        sizes = [r["count"] for r in walks.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 4000 and max(sizes) < 2 * 4000 / 8


@pytest.mark.parametrize("pattern, mode", [(triangle(), "siblings"), (cycle(4), "all"), ([[1, 2], [3], [3], []], "siblings")])
def test_unbiased_over_trials(spark, pattern, mode):
    edges = edges_df(spark, DENSE10)
    g = build_walk_graph(edges, distinct=mode)
    trials = 60
    est = [r["estimate"] for r in S.estimate_pattern(g, pattern, 1.0, trials, 11).collect()]
    exact = brute_force(DENSE10, pattern, False, mode)
    mean = sum(est) / trials
    sd = math.sqrt(sum((x - mean) ** 2 for x in est) / (trials - 1))
    assert abs(mean - exact) <= 4 * sd / math.sqrt(trials) + 1e-9


def test_results_do_not_depend_on_layout(spark):
    edges = edges_df(spark, DENSE10 + DENSE10[:7])
    base = S.estimate_pattern(build_walk_graph(edges_df(spark, DENSE10)), tree6(), 1.0, 3, 42).collect()
    for n in (1, 5):
        again = S.estimate_pattern(build_walk_graph(edges.repartition(n)), tree6(), 1.0, 3, 42).collect()
        assert sorted(again) == sorted(base)


def test_sampling_edge_cases(spark):
    edges = edges_df(spark, DENSE10 + [(11, 11), (12, 13)])
    g = build_walk_graph(edges)
    zero = S.estimate_pattern(g, triangle(), 0.0, 2).collect()
    assert all(r["n_walks"] == 0 and r["estimate"] is None for r in zero)
    assert [r["estimate"] for r in S.repeated_trials(g, triangle(), 0.0, 2).collect()] == [0.0, 0.0]
    summary = S.trial_summary(g, triangle(), 0.0, 3, 42, "skip").collect()[0]
    assert summary["n_trials"] == 0 and summary["mean"] is None and summary["stddev"] == 0.0
    full = W.sample_size(g, 1.0, 2).collect()
    assert [r["n_walks"] for r in full] == [13, 13]
    with pytest.raises(ValueError):
        W.sample_starts(g, 1.5)


def test_failed_walks_stay_in_divisor(spark):
    edges = edges_df(spark, [(1, 2), (2, 3), (3, 1), (4, 5)])
    g = build_walk_graph(edges)
    walks = W.pattern_walks(g, triangle()).collect()
    assert len(walks) == 5
    failed = {r["start"] for r in walks if r["weight"] == 0.0}
    assert {4, 5} <= failed
    # a walk from the triangle succeeds with weight 2 * 2 = 4 or fails by stepping back to its start
    assert all(r["weight"] in (0.0, 4.0) for r in walks)
    est = S.estimate_pattern(g, triangle(), 1.0, 60, 7).collect()
    assert all(r["n_walks"] == 5 for r in est)
    assert abs(sum(r["estimate"] for r in est) / 60 - 6.0) < 1.5


def test_directed_sinks_fail(spark):
    edges = edges_df(spark, [(1, 2), (2, 3), (3, 1), (3, 4)])
    g = build_walk_graph(edges, directed=True)
    est = S.estimate_pattern(g, triangle(), 1.0, 40, 3).collect()
    assert all(r["n_walks"] == 4 for r in est)
    assert abs(sum(r["estimate"] for r in est) / 40 - 3.0) < 1.5


def test_fraction_sweep_is_nested_and_matches_single_rates(spark):
    edges = edges_df(spark, DENSE10)
    g = build_walk_graph(edges)
    sweep = {(r["fraction"], r["trial"]): r for r in S.fraction_sweep(g, triangle(), (0.3, 0.6, 1.0), 2, 9).collect()}
    for f in (0.3, 0.6, 1.0):
        single = {r["trial"]: r for r in S.estimate_pattern(g, triangle(), f, 2, 9).collect()}
        for t in (0, 1):
            assert sweep[(f, t)]["n_walks"] == single[t]["n_walks"]
            assert sweep[(f, t)]["estimate"] == pytest.approx(single[t]["estimate"]) if single[t]["estimate"] else True


def test_confidence_interval_contains_estimate(spark):
    edges = edges_df(spark, DENSE10)
    g = build_walk_graph(edges)
    rows = S.confidence_interval(g, triangle(), 1.0, 5, 42).collect()
    assert all(r["low"] <= r["estimate"] <= r["high"] for r in rows)


def test_distinct_shapes_divide_by_symmetry(spark):
    edges = edges_df(spark, DENSE10)
    g = build_walk_graph(edges, distinct="all")
    r = S.distinct_shape_estimate(g, triangle(), 1.0, 1, 42).collect()[0]
    assert r["shapes"] == pytest.approx(r["labelled"] / 6)
    with pytest.raises(ValueError):
        S.distinct_shape_estimate(build_walk_graph(edges), triangle())


def test_walk_plans_stay_in_the_jvm(spark):
    edges = edges_df(spark, DENSE10)
    plan = S.estimate_pattern(build_walk_graph(edges), tree6(), 0.5, 3)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "CartesianProduct" not in plan


def test_per_vertex_wedges_are_exact(spark):
    # A made-up graph with a hub, a self-loop, a repeated edge and a reciprocal pair;
    # two ranges split the hub's neighbours.
    pairs = [(1, 2), (1, 3), (1, 4), (1, 5), (1, 6), (2, 3), (3, 2), (2, 2), (1, 2), (6, 7)]
    g = build_walk_graph(edges_df(spark, pairs), ranges=2)
    rows = {r["id"]: r for r in S.per_vertex_estimate(g, [[1, 2], [], []], 1.0, 3, 7).collect()}
    neighbours = {}
    for a, b in pairs:
        neighbours.setdefault(a, set()).add(b)
        neighbours.setdefault(b, set()).add(a)
    assert set(rows) == set(neighbours)
    for v, ns in neighbours.items():
        d = len(ns)
        assert rows[v]["n_walks"] == 3
        assert rows[v]["estimate"] == float(d * (d - 1))


def test_per_vertex_triangles_sum_to_the_estimate(spark):
    g = build_walk_graph(edges_df(spark, DENSE10))
    per = S.per_vertex_estimate(g, triangle(), 1.0, 1, 42).agg(F.sum("estimate")).collect()[0][0]
    total = S.estimate_pattern(g, triangle(), 1.0, 1, 42).collect()[0]["estimate"]
    assert per == pytest.approx(total)


def test_per_vertex_unsampled_vertices_have_no_estimate(spark):
    g = build_walk_graph(edges_df(spark, DENSE10))
    rows = S.per_vertex_estimate(g, triangle(), 0.5, 1, 42).collect()
    started = S.estimate_pattern(g, triangle(), 0.5, 1, 42).collect()[0]["n_walks"]
    assert sum(r["n_walks"] for r in rows) == started
    assert all(r["estimate"] is None for r in rows if r["n_walks"] == 0)
    assert all(r["estimate"] is not None for r in rows if r["n_walks"] > 0)


@pytest.mark.parametrize("mode", ["siblings", "all"])
def test_cycle_profile_matches_exact_counts(spark, mode):
    graph, trials = build_walk_graph(edges_df(spark, DENSE10), distinct=mode), 150
    rows = S.cycle_profile(graph, range(3, 6), 1.0, trials, 3).collect()
    assert len(rows) == 3 * trials and all(r["n_walks"] == 10 for r in rows)
    links = {(a, b) for p in DENSE10 for a, b in (p, p[::-1])}
    for n in (3, 4, 5):
        paths = [(v,) for v in range(1, 11)]
        for _ in range(n - 1):
            paths = [(*p, b) for p in paths for a, b in links if a == p[-1] and (mode == "siblings" or b not in p)]
        exact = sum((p[-1], p[0]) in links for p in paths)
        own = [r["estimate"] for r in rows if r["length"] == n]
        mean = sum(own) / trials
        spread = math.sqrt(sum((x - mean) ** 2 for x in own) / trials)
        assert abs(mean - exact) <= 4 * spread / math.sqrt(trials)


def test_members_without_links_count(spark, tmp_path):
    # A made-up network: a triangle, and five members of whom two have no links.
    edges_df(spark, [(1, 2), (2, 3), (3, 1)]).write.parquet(str(tmp_path / "links.parquet"))
    spark.createDataFrame([(i,) for i in (1, 2, 3, 8, 9, 9)], "id long").write.parquet(str(tmp_path / "members.parquet"))
    rows = member_network_estimate(spark, str(tmp_path), trials=40).collect()
    assert all((r["n_walks"], r["n_isolated"]) == (5, 2) for r in rows)
    assert sum(r["estimate"] for r in rows) / 40 == pytest.approx(6, abs=3)
    assert all(r["per_vertex"] == pytest.approx(r["estimate"] / 5) for r in rows)


def test_walk_steps_do_not_number_the_neighbours_again(spark):
    graph = build_walk_graph(edges_df(spark, DENSE10))
    plan = S.estimate_pattern(graph, tree6(), 0.5, 3)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "percentile" not in plan


def test_steps_of_a_cycle_profile_carry_one_number_for_each_length(spark):
    profile = S.cycle_profile(build_walk_graph(edges_df(spark, DENSE10)), range(3, 7))
    plan = profile._jdf.queryExecution().optimizedPlan().toString()
    joined = plan[plan.index("Join", plan.index("Generate")):]
    assert "struct(" not in joined
