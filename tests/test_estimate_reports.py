"""Reports over walks on four vertices that are all linked, where the right values follow by hand."""

import math

import pytest
from conftest import edges_df
from graphs import K4
from pyspark.sql import functions as F

from motifwalk.operators.estimate import fraction_sweep
from motifwalk.operators.graph import build_walk_graph
from motifwalk.plans.estimates import accuracy_report, no_revisit_filter, walk_success_rate


@pytest.fixture(scope="module")
def clique(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("clique")
    edges_df(spark, K4).write.parquet(str(root / "links.parquet"))
    shapes = [(1, "edge", [[1], []]), (2, "triangle", [[1], [2], [0]]), (3, "star4", [[1, 2, 3, 4], [], [], [], []])]
    spark.createDataFrame(shapes, "shape_id int, name string, targets array<array<int>>").write.parquet(str(root / "shapes.parquet"))
    return str(root)


def test_success_rates(spark, clique):
    rates = {r["shape_id"]: r for r in walk_success_rate(spark, clique, trials=300).collect()}
    assert all(r["n_walks"] == 1200 for r in rates.values())
    # A triangle walk fails where its second step leads back to the start: one time in three. No vertex has four neighbours.
    assert rates[1]["success_rate"] == 1 and rates[3]["success_rate"] == 0
    assert abs(rates[2]["success_rate"] - 2 / 3) <= 4 * math.sqrt(2 / 9 / 1200) + 1 / 1200


def test_accuracy_follows_from_the_trials(spark, clique):
    rows = accuracy_report(spark, clique).collect()
    assert sorted(r["fraction"] for r in rows) == [round(i / 10, 1) for i in range(1, 11)]
    for r in rows:
        assert r["exact"] == 24
        assert r["relative_error"] == pytest.approx((r["mean"] - 24) / 24)
        assert r["rmse"] == pytest.approx(math.hypot(r["stddev"], r["mean"] - 24))


def test_walks_that_revisit_a_vertex_weigh_nothing(spark, clique):
    estimates = []
    for seed in range(25):
        walks = no_revisit_filter(spark, clique, seed=seed).collect()
        for r in walks:
            bound = [v for v in r["path"] if v is not None]
            assert r["revisited"] == (len(set(bound)) < len(bound)) and (r["weight"] == 0 or not r["revisited"])
        estimates.append(sum(r["weight"] for r in walks))
    # Each order of the four vertices is a simple cycle.
    mean = sum(estimates) / 25
    assert abs(mean - 24) <= 4 * math.sqrt(sum((x - mean) ** 2 for x in estimates)) / 25


@pytest.mark.parametrize("size", ["sf001", "sf01"])
def test_errors_stay_within_what_the_trials_spread_allows(spark, request, size):
    for r in accuracy_report(spark, request.getfixturevalue(size)).collect():
        assert abs(r["mean"] - float(r["exact"])) <= 4 * r["stddev"] / math.sqrt(10)


def test_trials_share_starts_out_evenly(spark):
    graph = build_walk_graph(edges_df(spark, [(i, i + 1) for i in range(500)]))
    rows = fraction_sweep(graph, [[1], []], (0.1, 0.25, 1.0), trials=20, evenly=True).groupBy("fraction").agg(F.sum("n_walks").alias("n"), F.max("n_walks").alias("most")).collect()
    assert {r["fraction"]: r["n"] for r in rows} == {0.1: 2 * 501, 0.25: 5 * 501, 1.0: 20 * 501}
    assert next(r["most"] for r in rows if r["fraction"] == 0.1) < 90
