"""A Merkle tree over all rows of a dataset, with a proof for every row.

Each group of rows (a source, a shard) has a tree of its own; the roots of all
groups are the leaves of one more tree. A proof holds what stands beside the way
from a leaf to the root, so a row can be verified without any other row.

Proofs are found by pointer jumping. At first every node points to its parent
and holds its siblings. Joining the pointers with themselves doubles how far they
reach and appends what the upper one holds, so a tree of a billion rows needs
five joins. Pointers that start d levels up are joined when leaves have come that
far; there are fewer of them by a factor of 3^d.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motifwalk.llm.ordered_totals import with_totals
from motifwalk.llm.shared_storage import stored

WIDTH = 3
#: The tree over the roots of all groups; those of groups count from 0.
TOP = -1
STEP = "array<struct<left: binary, right: binary>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 (hex) of a row's values, each written as its length in UTF-8 bytes, a colon and the value; null is a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest (hex) and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(_hex(step["left"]), digest, _hex(step["right"])), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 (hex) of all siblings in a proof, from the leaf's to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(_hex(step["left"]), _hex(step["right"]))), ""), 256)


def _node(tree: Column, level: int, at: Column, n: Column) -> Column:
    """A node's name. The only node of a level is the group's root and so a leaf of the top tree."""
    own = F.struct(tree.alias("tree"), F.lit(level).alias("level"), at.alias("at"))
    top = F.struct(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), tree.alias("at"))
    return F.when((n == 1) & (tree != TOP), top).otherwise(own)


def _families(nodes: DataFrame, level: int) -> DataFrame:
    """The nodes of a level, each with its parent's name and the digests beside it; their other columns stay."""
    row = F.struct("at", *[c for c in nodes.columns if c not in ("tree", "n", "at")])
    above, by_place = F.floor(F.col("at") / WIDTH), lambda a, b: (a["at"] - b["at"]).cast("int")
    runs = nodes.groupBy("tree", "n", above.alias("above")).agg(F.array_sort(F.collect_list(row), by_place).alias("run"))
    digests = F.transform("run", lambda r: _hex(r["digest"]))
    cut = lambda first, length: F.unhex(F.array_join(F.slice(digests, first, length), ""))
    beside = F.struct(cut(F.lit(1), F.col("i")).alias("left"), cut(F.col("i") + 2, F.lit(WIDTH)).alias("right"))
    n_above = F.ceil(F.col("n") / WIDTH)
    rows = runs.select("*", F.posexplode("run").alias("i", "child"))
    return rows.select(
        "tree", "n", "above", "i", "child.*", beside.alias("beside"), _node(F.col("tree"), level + 1, F.col("above"), n_above).alias("up")
    )


def _parents(families: DataFrame) -> DataFrame:
    whole = F.unhex(F.sha2(F.concat(_hex(F.col("beside.left")), _hex(F.col("digest")), _hex(F.col("beside.right"))), 256))
    first = families.where("i = 0")
    return first.select("tree", F.ceil(F.col("n") / WIDTH).alias("n"), F.col("above").alias("at"), whole.alias("digest"))


def _climb(nodes: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """The families of all levels, and the roots: one row for each tree."""
    levels, roots = [], [nodes.where("n = 1").select("tree", "digest")]
    for level in range(height):
        levels.append(stored(_families(nodes.where("n > 1"), level)))
        nodes = _parents(levels[-1])
        roots.append(nodes.where("n = 1").select("tree", "digest"))
    return levels, stored(reduce(DataFrame.unionByName, roots))


def _height(n: int) -> int:
    height = 0
    while n > 1:
        n, height = -(-n // WIDTH), height + 1
    return height


def _pointers(levels: list[DataFrame], first: int) -> list[DataFrame]:
    """How to get from each node at or above a level to its parent."""
    name = lambda level: _node(F.col("tree"), level, F.col("at"), F.col("n"))
    return [df.select(name(level).alias("node"), "up", F.array("beside").alias("steps")) for level, df in enumerate(levels) if level >= first]


def prove(leaves: DataFrame, group_column: str, order_column: str, digest_column: str) -> DataFrame:
    """The rows of leaves with the root of their group (``subroot``), that of all groups (``root``) and their ``proof``.

    ``digest_column`` holds SHA-256 digests in hex. Within a group, leaves are in
    the order of ``order_column`` (null first, then by digest), groups in that of
    their names (null first, by UTF-8 bytes). Every three neighbours become one
    node, the last ones of a level even if fewer, until one is left. Other columns
    stay, whatever their names, but for the three that this adds. An empty table
    has no root and returns no row.

    A proof is an array of steps with the digests (binary, one after the other)
    to the ``left`` and ``right`` at each level; see ``fold``.
    """
    spark, row = leaves.sparkSession, F.struct(*[F.col(f"`{c}`") for c in leaves.columns])
    rows = leaves.select(
        F.col(f"`{group_column}`").cast("string").alias("group"), F.col(f"`{order_column}`").alias("key"),
        F.unhex(f"`{digest_column}`").alias("digest"), row.alias("row"),
    )
    rows = with_totals(rows, ["group"], ["key", "digest"], at=F.lit(1).cast("long"))
    groups = leaves.groupBy(F.col(f"`{group_column}`").cast("string").alias("group")).agg(F.count("*").alias("n"))
    groups = stored(with_totals(groups, [], ["group"], tree=F.lit(1).cast("long")).withColumnRenamed("group", "name"))
    n_groups, most = groups.agg(F.count("*"), F.max("n")).first()
    columns = [F.col(f"row.`{c}`").alias(c) for c in leaves.columns]
    if not n_groups:
        return leaves.select("*", F.lit("").alias("subroot"), F.lit("").alias("root"), F.array().cast(STEP).alias("proof"))
    nodes = stored(rows.join(groups, F.col("group").eqNullSafe(F.col("name"))).select(
        (F.col("tree") - 1).alias("tree"), "n", (F.col("at") - 1).alias("at"), "digest", "row"
    ))
    levels, subroots = _climb(nodes, _height(most))
    tops = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(n_groups).cast("long").alias("n"), F.col("tree").alias("at"), "digest")
    top_levels, roots = _climb(tops, _height(n_groups))
    root = roots.select(_hex(F.col("digest"))).first()[0]

    # Leaves start at their parents; the only leaf of a group is its root and starts where it is.
    ways = nodes.where("n = 1").select("tree", "row", _node(F.col("tree"), 0, F.col("at"), F.col("n")).alias("up"), F.array().cast(STEP).alias("steps"))
    if levels:
        ways = ways.unionByName(levels[0].select("tree", "row", "up", F.array("beside").alias("steps")))
    pointers, reach = [*_pointers(levels, 1), *_pointers(top_levels, 0)], 1
    while pointers:
        jumps = stored(reduce(DataFrame.unionByName, pointers))
        ways, reach = _jump(ways, jumps), 2 * reach
        if reach > len(levels) + len(top_levels):
            break
        pointers = [_jump(jumps.where((F.col("node.tree") == TOP) | (F.col("node.level") >= reach)), jumps)]
    roots_of = subroots.select(F.col("tree").alias("_tree"), _hex(F.col("digest")).alias("subroot"))
    return ways.join(roots_of, F.col("tree") == F.col("_tree")).select(*columns, "subroot", F.lit(root).alias("root"), F.col("steps").alias("proof"))


def _jump(rows: DataFrame, jumps: DataFrame) -> DataFrame:
    """rows moved on from where they point to; what has reached the root stays there."""
    onward = jumps.select(F.col("node").alias("_node"), F.col("up").alias("_up"), F.col("steps").alias("_steps"))
    others = [c for c in rows.columns if c not in ("up", "steps")]
    return rows.join(onward, F.col("up") == F.col("_node"), "left").select(
        *others, F.coalesce("_up", "up").alias("up"), F.concat("steps", F.coalesce("_steps", F.array().cast(STEP))).alias("steps")
    )
