"""Small graphs with known pattern counts, and a brute-force counter."""

from itertools import product

from motifwalk.functions.patterns import compile_pattern

DENSE10_MISSING = {(1, 8), (2, 7), (3, 7), (3, 8), (3, 10), (4, 6), (4, 8), (4, 9), (5, 6), (6, 7)}
DENSE10 = [(a, b) for a in range(1, 11) for b in range(a + 1, 11) if (a, b) not in DENSE10_MISSING]
K4 = [(a, b) for a in range(1, 5) for b in range(a + 1, 5)]
RING5 = [(i, i % 5 + 1) for i in range(1, 6)]
HUB4 = [(1, i) for i in range(2, 6)]
BINTREE7 = [(i // 2, i) for i in range(2, 8)]


def brute_force(pairs, pattern, directed=False, distinct="siblings"):
    """Labelled matches by enumerating every map from slots to vertices."""
    cp = compile_pattern(pattern)
    edges = {(a, b) for a, b in pairs}
    if not directed:
        edges |= {(b, a) for a, b in edges}
    if distinct == "all":
        edges = {(a, b) for a, b in edges if a != b}
    verts = sorted({v for e in pairs for v in e})
    out = {}
    for a, b in edges:
        out[a] = out.get(a, 0) + 1
    slots = list(cp.slots)
    count = 0
    for combo in product(verts, repeat=len(slots)):
        m = dict(zip(slots, combo))
        if not all((m[a], m[b]) in edges for a, b in cp.edges):
            continue
        if any(out.get(m[s], 0) < cp.min_degree(s) for s in slots):
            continue
        if distinct == "all" and len(set(combo)) < len(combo):
            continue
        if distinct == "siblings" and any(len({m[s] for s in g}) < len(g) for g in cp.sibling_groups):
            continue
        count += 1
    return count
