"""Lists the matches of small patterns themselves, each occurrence once.

Slots are bound one after the other. A new slot's vertex is looked for among the
neighbours of that bound vertex, next to it in the pattern, which has the fewest of
them; the pattern's other edges are then checked as joins. So a hub is only searched
where all ends are hubs, and triangles cost at most the edges times ``sqrt(2m)``.

Matches on the same graph edges differ by an automorphism of the pattern. The
smallest of them is known by a few comparisons between its vertices, which apply as
soon as both are bound. So an occurrence is never found twice and nothing is sorted out later.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motifwalk.functions.patterns import Pattern, automorphisms, compile_pattern
from motifwalk.operators.edges import distinct_pairs
from motifwalk.sources.tables import stored

LISTED_PATTERNS: dict[str, Pattern] = {"triangle": [[1], [2], [0]], "clique4": [[1, 2, 3], [2, 3], [3], []]}

#: How two vertices are linked, seen from the first.
TO, FROM = 1, 2


def _neighbours(edges: DataFrame, directed: bool) -> DataFrame:
    """``v, w, ways, of_v, of_w``: linked vertices in both orders, how they are linked, and their numbers of neighbours."""
    way = lambda value: F.lit(value if directed else TO | FROM)
    turns = [F.struct(F.col(a).alias("v"), F.col(b).alias("w"), way(value).alias("way")) for a, b, value in (("src", "dst", TO), ("dst", "src", FROM))]
    both = distinct_pairs(edges, loops=False).select(F.explode(F.array(*turns)).alias("e")).select("e.*")
    linked = both.groupBy("v", "w").agg(F.bit_or("way").alias("ways"))
    sizes = linked.groupBy("v").agg(F.count("*").alias("of_v"))
    return linked.join(sizes, "v").join(sizes.toDF("w", "of_w"), "w")


def _ascending_slots(pattern: Pattern, directed: bool) -> set[tuple[int, int]]:
    """Pairs of slots whose vertices ascend in the smallest match of an occurrence, and in no other."""
    group, pairs = automorphisms(pattern, directed), set()
    for slot in compile_pattern(pattern).slots:
        pairs |= {(slot, turn[slot]) for turn in group if turn[slot] != slot}
        group = [turn for turn in group if turn[slot] == slot]
    return pairs


def _slot_order(slots, sides) -> list[int]:
    """Slots in the order they are bound: always the one with the most bound neighbours, the first if several have."""
    order = [slots[0]]
    while len(order) < len(slots):
        order.append(max((s for s in slots if s not in order), key=lambda s: (sum((b, s) in sides for b in order), -s)))
    return order


def _matches(near: DataFrame, pattern: Pattern, directed: bool) -> DataFrame:
    cp = compile_pattern(pattern)
    if any(i == j for i, j in cp.edges):  # no vertex is its own neighbour
        return near.limit(0).select(F.array("v").alias("path"))
    sides: dict[tuple[int, int], int] = {}
    for i, j in cp.edges:
        sides[i, j] = sides.get((i, j), 0) | TO
        sides[j, i] = sides.get((j, i), 0) | FROM
    ascending = _ascending_slots(pattern, directed)
    vertex, degree = (lambda s: F.col(f"v{s}")), (lambda s: F.col(f"d{s}"))

    def allowed(slot: int, bound: list[int]):
        """The slot's vertex is a new one and keeps the order of the smallest match."""
        tests = [vertex(b) < vertex(slot) if (b, slot) in ascending else vertex(slot) < vertex(b) if (slot, b) in ascending
                 else vertex(b) != vertex(slot) for b in bound]
        return reduce(lambda one, other: one & other, tests)

    linked = lambda need: F.lit(True) if not directed else F.col("ways").bitwiseAND(need) == need
    first, second, *others = _slot_order(cp.slots, sides)
    rows = near.where(linked(F.lit(sides[first, second]))).select(
        F.col("v").alias(f"v{first}"), F.col("w").alias(f"v{second}"), F.col("of_v").alias(f"d{first}"), F.col("of_w").alias(f"d{second}"),
    ).where(allowed(second, [first]))
    bound = [first, second]
    for slot in others:
        ends = [F.struct(degree(b).alias("of"), vertex(b).alias("v"), F.lit(sides[b, slot]).alias("need")) for b in bound if (b, slot) in sides]
        kept = rows.columns
        searched = rows.withColumn("ends", F.array_sort(F.array(*ends))).withColumn("v", F.col("ends")[0]["v"])
        steps = near.select("v", F.col("w").alias(f"v{slot}"), F.col("of_w").alias(f"d{slot}"), "ways")
        rows = searched.join(steps, "v").where(linked(F.col("ends")[0]["need"]) & allowed(slot, bound)).drop("v", "ways")
        for i in range(1, len(ends)):
            end = F.col("ends")[i]
            rows = rows.join(near.select("v", "w", "ways"), (end["v"] == F.col("v")) & (vertex(slot) == F.col("w")) & linked(end["need"]), "left_semi")
        rows = rows.select(*kept, f"v{slot}", f"d{slot}")
        bound.append(slot)
    return rows.select(F.array(*[vertex(s) if s in bound else F.lit(None).cast("bigint") for s in range(cp.width)]).alias("path"))


def list_patterns(edges: DataFrame, patterns: dict[str, Pattern] | None = None, directed: bool = False) -> DataFrame:
    """``name, path`` for each occurrence of each pattern: the vertices in its slots, null for slots without edges.

    All vertices of a match differ; further edges among them don't matter. Matches on
    the same graph edges are one occurrence, shown by the smallest, compared slot by
    slot. Repeated edges and self-loops don't matter, nor does direction unless ``directed``.
    """
    near = stored(_neighbours(edges, directed))
    found = [_matches(near, pattern, directed).select(F.lit(name).alias("name"), "path") for name, pattern in (patterns or LISTED_PATTERNS).items()]
    return reduce(DataFrame.unionByName, found)
