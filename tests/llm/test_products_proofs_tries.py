"""Searches, proofs and tries against brute force, on small tables made up here."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from motifwalk.llm import merkle_manifest as manifest
from motifwalk.llm.largest_products import largest_products
from motifwalk.llm.list_ranking import totals_before
from motifwalk.llm.ordered_totals import with_totals
from motifwalk.llm.prefix_trie import prefix_trie


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def best_products(rows, asking, k):
    found = []
    for at in asking:
        others = [(-float(np.dot(rows[at][1], v)), i) for n, (i, v) in enumerate(rows) if n != at]
        found += [(rows[at][0], rank, i, -s) for rank, (s, i) in enumerate(sorted(others)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [0, 2])
def test_largest_products(spark, spread):
    """Vectors of equal and of very different lengths, a third of them equal."""
    rng = np.random.default_rng(spread)
    vectors = np.floor(rng.normal(size=(3000, 12)) * 40 * np.exp(spread * rng.normal(size=(3000, 1))))
    vectors[::3] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = largest_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, k=7)
    assert sorted(map(tuple, got.collect())) == best_products(rows, range(0, 3000, 50), 7)


def test_largest_products_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    good = [(5, [0.0, 0.0]), (10, [1.0, 2.0]), (10, [1.0, 2.0]), (11, [-3.0, 1.0]), (12, [-0.0, 0.0]), (10, [4.0, 0.0])]
    bad = [(1, None), (2, [nan, 1.0]), (3, [1.0, -inf]), (4, [None, 1.0]), (6, [1.0]), (None, [9.0, 9.0])]
    table = spark.createDataFrame([(*r, "x") for r in good + bad], "vec_id long, embedding array<double>, vector string")
    got = largest_products(table, F.col("vec_id").isin(1, 2, 3, 5, 10), k=3)
    assert sorted(map(tuple, got.collect())) == best_products(good, [0, 1, 2, 5], 3)
    assert largest_products(table.limit(0), F.lit(True)).count() == 0


def tree(digests):
    """The root over digests and each one's proof, as pairs of what is left and right at each level."""
    runs, proofs = [(d, [i]) for i, d in enumerate(digests)], [[] for _ in digests]
    while len(runs) > 1:
        above = []
        for at in range(0, len(runs), 3):
            run = runs[at : at + 3]
            for place, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    proofs[leaf].append(tuple("".join(d for d, _ in side) for side in (run[:place], run[place + 1 :])))
            above.append((sha(*[d for d, _ in run]), [leaf for _, leaves in run for leaf in leaves]))
        runs = above
    return runs[0][0], proofs


@pytest.mark.parametrize("sizes", [[1], [3], [1, 1], [100, 1, 4, 28, 9, 2, 0, 10]])
def test_proofs(spark, sizes):
    groups = [None, "", "a", "é", "z", "\U0001f600", "b", "c"][: len(sizes)]
    rows = [(group, i, sha(str(group), str(i)), "x") for group, size in zip(groups, sizes) for i in range(size)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "name string, id long, digest string, tree string")
    got = {(r.name, r.id): r for r in manifest.prove(table, "name", "id", "digest").withColumn("again", manifest.fold(F.col("digest"), F.col("proof"))).collect()}
    assert len(got) == len(rows)
    order = sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([d for _, _, d, _ in sorted(r for r in rows if r[0] == g)] if g else [d for _, d in sorted((r[1], r[2]) for r in rows if r[0] == g)]) for g in order}
    root, above = tree([trees[g][0] for g in order])
    for (group, i), row in got.items():
        assert (row.subroot, row.root, row.again, row.tree) == (trees[group][0], root, root, "x")
        assert [(s.left.hex(), s.right.hex()) for s in row.proof] == trees[group][1][i] + above[order.index(group)]


def test_proofs_of_repeated_and_missing_keys(spark):
    rows = [("a", None, sha("1")), ("a", None, sha("1")), ("a", 1, sha("2")), (None, None, sha("3"))]
    table = spark.createDataFrame(rows, "name string, id long, digest string")
    got = manifest.prove(table, "name", "id", "digest").withColumn("again", manifest.fold(F.col("digest"), F.col("proof"))).collect()
    assert len(got) == 4 and {r.again for r in got} == {sha(sha("3"), sha(sha("1"), sha("1"), sha("2")))} == {r.root for r in got}
    assert manifest.prove(table.limit(0), "name", "id", "digest").count() == 0
    table = spark.createDataFrame([(None, "é\n")], "a long, b string")
    assert table.select(manifest.row_digest(F.col("a"), F.col("b"))).first()[0] == sha("-3:é\n")


def test_totals_along_lists(spark):
    """Two lists whose items lie in random order, over many rounds."""
    items = random.Random(3).sample(range(10**9), 3000)
    lists = [items[:2999], items[2999:]]
    rows = [(a, b, i % 7, 1) for part in lists for i, (a, b) in enumerate(zip(part, [*part[1:], None]))]
    want = {a: (sum(i % 7 for i in range(n)), n) for part in lists for n, a in enumerate(part)}
    links = spark.createDataFrame(random.Random(4).sample(rows, 3000), "item long, next long, x long, y long")
    assert {r[0]: (r[1], r[2]) for r in totals_before(links, ["x", "y"], last_rows=1000).collect()} == want


def test_totals_in_order(spark):
    rows = [(g, i, i * i) for g, n in ((None, 500), ("a", 3000), ("b", 1)) for i in range(n)]
    table = spark.createDataFrame(random.Random(5).sample(rows, len(rows)), "g string, i long, v long")
    for g, i, _, n, total in with_totals(table, ["g"], ["i"], n=F.lit(1), total=F.col("v")).collect():
        assert (n, total) == (i + 1, sum(x * x for x in range(i + 1)))


def brute_trie(conversations):
    """Node by conv_id and depth: parent, conversations, children, leaves, saved words, hash of ends."""
    nodes = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(c)
    result = {}
    for start, members in nodes.items():
        below = [p for p in nodes if p[: len(start)] == start]
        has_child = {p[:-1] for p in below if p}
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(start))
        children = sum(len(p) == len(start) + 1 for p in below)
        parent = min(nodes[start[:-1]]) if start else None
        result[min(members), len(start)] = (parent, len(members), children, sum(p not in has_child for p in below), saved, sha(ends))
    return result


def test_trie(spark):
    """Made-up conversations: deep, empty, repeated a thousand times, and with turns in odd order."""
    rng = random.Random(6)
    said = [("user", "a b"), ("user", ""), ("bot", "a b"), ("", "user a b"), ("bot", "c")]
    conversations = {c: [rng.choice(said) for _ in range(rng.randrange(5))] for c in range(-20, 150)}
    conversations |= {1000 + c: [said[0], said[4]] for c in range(1000)} | {500: [said[0]] * 90, 501: [said[0]] * 88 + [said[2]]}
    rows = [(c, n or None, role or None, text or None, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rng.sample(rows, len(rows)), "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = {(r[0], r[1]): tuple(r[2:]) for r in prefix_trie(table, ids).collect()}
    assert got == brute_trie(conversations)


def test_trie_of_little(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0
    assert prefix_trie(spark.createDataFrame([(None, 1, "user", "a")], schema)).count() == 0
    assert {tuple(r[:6]) for r in prefix_trie(spark.createDataFrame([(7, 1, "user", "a")], schema)).collect()} == {(7, 0, None, 1, 1, 1), (7, 1, 7, 1, 0, 1)}
