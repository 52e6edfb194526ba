import time

import pytest
from conftest import edges_df
from graphs import BINTREE7, DENSE10, HUB4, K4, RING5, brute_force
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from motifwalk.functions.patterns import cycle, star, tree6, triangle
from motifwalk.operators import exact as X

PATTERNS = {
    "edge": [[1], []],
    "path3": [[1], [2], []],
    "wedge": [[1, 2], [], []],
    "star3": [[1, 2, 3], [], [], []],
    "triangle": [[1], [2], [0]],
    "triangle_fan": [[1, 2], [2], []],
    "cycle4": [[1], [2], [3], [0]],
    "square_fan": [[1, 2], [3], [3], []],
    "tailed_triangle": [[1, 2], [2], [3], []],
    "cycle5": cycle(5),
    "tree6": tree6(),
}

# Expected counts per pattern: undirected siblings/all, directed siblings/all.
DENSE10_COUNTS = {
    "edge": (70, 70, 35, 35),
    "path3": (500, 430, 73, 73),
    "wedge": (430, 430, 142, 142),
    "star3": (2280, 2280, 612, 612),
    "triangle": (330, 330, 0, 0),
    "triangle_fan": (330, 330, 55, 55),
    "cycle4": (2650, 1720, 0, 0),
    "square_fan": (2150, 1720, 148, 148),
    "tailed_triangle": (2400, 1740, 76, 76),
    "cycle5": (18180, 7830, 0, 0),
    "tree6": (135480, 39380, 2436, 1192),
}


def count(edges, pattern, directed, mode):
    return int(X.exact_pattern_count(edges, pattern, directed, mode).collect()[0][0])


@pytest.mark.parametrize("name", sorted(set(DENSE10_COUNTS) - {"cycle5", "tree6"}))
def test_dense10(spark, name):
    edges = edges_df(spark, DENSE10)
    got = tuple(count(edges, PATTERNS[name], d, m) for d in (False, True) for m in ("siblings", "all"))
    assert got == DENSE10_COUNTS[name]


def test_dense10_tree6_siblings(spark):
    edges = edges_df(spark, DENSE10)
    assert count(edges, tree6(), False, "siblings") == 135480
    assert int(X.tree6_matches(edges).collect()[0][0]) == 135480
    assert count(edges, tree6(), True, "siblings") == 2436


@pytest.mark.parametrize(
    "graph, expected",
    [
        (K4, {"wedge": (24, 24), "path3": (36, 24), "triangle": (24, 24), "cycle4": (84, 24)}),
        (RING5, {"wedge": (10, 10), "path3": (20, 10), "triangle": (0, 0), "cycle4": (30, 0)}),
        (HUB4, {"wedge": (12, 12), "path3": (20, 12), "triangle": (0, 0), "cycle4": (32, 0)}),
        (BINTREE7, {"wedge": (14, 14), "path3": (26, 14), "triangle": (0, 0), "cycle4": (40, 0)}),
    ],
)
def test_small_graphs(spark, graph, expected):
    edges = edges_df(spark, graph)
    for name, (sib, alls) in expected.items():
        assert count(edges, PATTERNS[name], False, "siblings") == sib
        assert count(edges, PATTERNS[name], False, "all") == alls


def test_triangles_per_vertex_dense10(spark):
    edges = edges_df(spark, DENSE10)
    rows = dict(X.triangles_per_vertex(edges).collect())
    assert sum(rows.values()) == 165
    assert {v for v, t in rows.items() if t == 21} == {1, 2, 5, 9, 10}
    assert X.triangle_total(edges).collect()[0].asDict() == {"triangles": 55, "corner_sum": 165, "labelled": 330}


def test_star_counts_match_degree_formula(spark):
    edges = edges_df(spark, DENSE10)
    got = {r["k"]: int(r["matches"]) for r in X.star_counts(edges).collect()}
    assert got[1] == 70 and got[2] == 430 and got[3] == 2280
    assert count(edges, star(4), False, "siblings") == got[4]


small_graphs = st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), min_size=1, max_size=12)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(pairs=small_graphs, directed=st.booleans(), mode=st.sampled_from(["siblings", "all"]),
       name=st.sampled_from(["triangle", "cycle4", "square_fan", "path3", "wedge"]))
def test_against_brute_force(spark, pairs, directed, mode, name):
    edges = edges_df(spark, pairs)
    assert count(edges, PATTERNS[name], directed, mode) == brute_force(pairs, PATTERNS[name], directed, mode)


def test_self_loops_in_closed_walks(spark):
    # A looped vertex 1 with a triangle 1-2-3 and a pendant 1-4.
    pairs = [(1, 1), (1, 2), (2, 3), (3, 1), (1, 4), (4, 4)]
    edges = edges_df(spark, pairs)
    for pattern in (triangle(), cycle(4)):
        for mode in ("siblings", "all"):
            assert count(edges, pattern, False, mode) == brute_force(pairs, pattern, False, mode)


def test_empty_graph(spark):
    edges = spark.createDataFrame([], "src long, dst long")
    assert count(edges, triangle(), False, "siblings") == 0
    assert count(edges, cycle(4), False, "all") == 0


def test_pattern_counter_matches_single_counts(spark):
    # One batch over every pattern, direction and mode shares quotients and the
    # triangle and four-cycle shortcuts; each answer must equal the lone count.
    edges = edges_df(spark, DENSE10)
    names = sorted(DENSE10_COUNTS)
    requests = [(PATTERNS[n], d, m) for n in names for d in (False, True) for m in ("siblings", "all")]
    got = X.PatternCounter(edges, parallel_jobs=4).count_all(requests)
    want = [v for n in names for v in DENSE10_COUNTS[n]]
    assert [int(v) for v in got] == want


def test_pattern_counter_brute_force_with_loops(spark):
    # A made-up graph with self-loops, a reciprocal pair and a repeated edge.
    pairs = [(1, 1), (1, 2), (2, 1), (2, 3), (3, 1), (3, 4), (4, 5), (5, 1), (1, 2), (5, 5)]
    edges = edges_df(spark, pairs)
    patterns = [PATTERNS["tailed_triangle"], cycle(5), PATTERNS["square_fan"], [[1, 2], [2, 3], [3], []], [[1, 2], [0, 2], [1]]]
    requests = [(p, d, m) for p in patterns for d in (False, True) for m in ("siblings", "all")]
    got = X.PatternCounter(edges).count_all(requests)
    assert [int(v) for v in got] == [brute_force(pairs, p, d, m) for p, d, m in requests]
