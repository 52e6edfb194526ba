import random
from itertools import permutations

import pytest
from conftest import edges_df
from graphs import DENSE10, HUB4, K4, RING5

from motifwalk.functions.patterns import PatternError, compile_pattern, cycle, path, star
from motifwalk.operators.listing import LISTED_PATTERNS, list_patterns


def brute_list(pairs, pattern, directed):
    """The smallest match on each set of graph edges, by trying every assignment."""
    cp = compile_pattern(pattern)
    side = lambda a, b: (a, b) if directed else (min(a, b), max(a, b))
    graph = {side(a, b) for a, b in pairs if a != b}
    best = {}
    for chosen in permutations(sorted({v for e in pairs for v in e}), len(cp.slots)):
        at = dict(zip(cp.slots, chosen))
        used = frozenset(side(at[a], at[b]) for a, b in cp.edges)
        if used <= graph:
            best.setdefault(used, tuple(at.get(s) for s in range(cp.width)))
    return sorted(best.values(), key=str)


def check(spark, pairs, patterns=None, directed=False):
    rows = list_patterns(edges_df(spark, pairs), patterns, directed).collect()
    for name, pattern in (patterns or LISTED_PATTERNS).items():
        assert sorted((tuple(r.path) for r in rows if r.name == name), key=str) == brute_list(pairs, pattern, directed), name


@pytest.mark.parametrize("pairs", [DENSE10 + [(3, 3), (5, 1), (11, 1)], K4 + [(a + 10, b + 10) for a, b in RING5 + HUB4] + [(4, 11)], [(1, 1)]])
def test_triangles_and_cliques(spark, pairs):
    check(spark, pairs)


@pytest.mark.parametrize("directed", [False, True])
def test_other_patterns(spark, directed):
    """Slots without edges, edges given twice, and a slot that points to itself."""
    rng = random.Random(5)
    pairs = [(rng.randrange(8), rng.randrange(8)) for _ in range(24)] + [(0, i) for i in range(1, 8)]
    check(spark, pairs, {
        "triangle": cycle(3), "cycle4": cycle(4), "path4": path(3), "star3": star(3), "claw with gaps": [[3], [], [], [1, 5], [], []],
        "both ways": [[1], [0, 2], []], "tailed": [[1, 2], [2, 3], [], []], "self": [[0, 1], []], "only self": [[0]],
    }, directed)


def test_invalid_pattern(spark):
    with pytest.raises(PatternError):
        list_patterns(edges_df(spark, K4), {"unbound": [[1], [], [1]]})
