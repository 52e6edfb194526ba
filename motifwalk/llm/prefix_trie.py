"""A trie of conversations: what they share from the start, and what caching it would save.

A node stands for a sequence of turns with which some conversation begins. The
nodes come from one aggregation over all turns, keyed by depth and a running hash
of the turns so far. What lies below a node comes from an Euler tour: the trie is
walked around once, entering and leaving each node, as a linked list of arcs. The
totals along that list differ, between leaving and entering a node, by exactly
what its subtree holds. So neither deep nor wide tries need a step for each level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motifwalk.llm.list_ranking import totals_before
from motifwalk.llm.ordered_totals import with_totals
from motifwalk.llm.shared_storage import stored

WORD = r"[^\x20\x09-\x0D]+"
KEY = "decimal(38,0)"
#: So many ids are joined to one text before a single task hashes the texts of a node.
IDS_TOGETHER = 4096


def _number(digest, first: int):
    """44 bits of a hex digest in 14 decimal digits."""
    return F.lpad(F.conv(F.substring(digest, first, 11), 16, 10), 14, "0")


def _nodes(turns: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes with their parents, and the last node of each conversation."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.select("conv_id", "turn", content.alias("content"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    rows = with_totals(rows, ["conv_id"], ["turn", "content"], depth=F.lit(1).cast("long")).drop("turn")
    placed = F.sha2(F.concat(F.col("depth").cast("string"), F.lit(":"), F.col("content")), 256)
    own = F.concat(_number(placed, 1), _number(placed, 12)).cast(KEY)
    rows = stored(with_totals(rows.withColumn("own", own), ["conv_id"], ["depth"], key=own))
    last = rows.groupBy("conv_id").agg(F.max(F.struct("depth", "key")).alias("end"))
    last = ids.join(last, "conv_id", "left").select(
        "conv_id", F.coalesce("end.depth", F.lit(0)).alias("depth"), F.coalesce("end.key", F.lit(0).cast(KEY)).alias("key")
    )
    # All that share a key must agree on their last turn. By induction over depth they then agree on every turn.
    single = F.when(F.min("content") == F.max("content"), F.max("words")).otherwise(F.raise_error(F.lit("two conversations share a hash")).cast("long"))
    shared = rows.groupBy("depth", "key").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), single.alias("words"), F.max(F.col("key") - F.col("own")).cast(KEY).alias("above")
    )
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(F.lit(0).cast("long").alias("depth"), F.lit(0).cast(KEY).alias("key"), "conv_id", "n_convs", F.lit(0).cast("long").alias("words"), F.lit(None).cast(KEY).alias("above"))
    nodes = stored(shared.unionByName(root).withColumn("node", F.monotonically_increasing_id()))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("above"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return stored(nodes.join(parents, ["depth", "above"], "left").drop("above")), last


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs of the Euler tour: entering node v is item 2v, leaving it 2v + 1. Children come by conv_id."""
    enter, leave = (lambda c: F.col(c) * 2), (lambda c: F.col(c) * 2 + 1)
    family = with_totals(nodes.where("parent IS NOT NULL").select("parent", "conv_id", "node"), ["parent"], ["conv_id"], nth=F.lit(1).cast("long"))
    family = stored(family.drop("conv_id"))
    following = family.select("parent", (F.col("nth") - 1).alias("nth"), F.col("node").alias("sibling"))
    siblings = family.join(following, ["parent", "nth"]).select("node", "sibling")
    first = family.where("nth = 1").select(F.col("node").alias("child"), F.col("parent").alias("node"))
    rows = nodes.join(siblings, "node", "left").join(first, "node", "left")
    zero, leaf = F.lit(0).cast("long"), F.col("child").isNull().cast("long")
    arcs = F.array(
        F.struct(enter("node").alias("item"), F.coalesce(enter("child"), leave("node")).alias("next"), leaf.alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")),
        F.struct(leave("node").alias("item"), F.coalesce(enter("sibling"), leave("parent")).alias("next"), zero.alias("n_leaves"), zero.alias("saved_tokens")),
    )
    return rows.select(F.explode(arcs).alias("arc")).select("arc.*")


def _hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each node over its texts, which follow each other."""
    current, state = None, None
    for batch in batches:
        done = []
        for node, text in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if node == current:
                state.update(b"," + text.encode())
                continue
            if state is not None:
                done.append((current, state.hexdigest()))
            current, state = node, hashlib.sha256(text.encode())
        yield _hashes(done)
    if state is not None:
        yield _hashes([(current, state.hexdigest())])


def _hashes(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["node", "ends_sha256"])


def _ends(nodes: DataFrame, last: DataFrame) -> DataFrame:
    """For each node at which conversations end, the hash of their ids in ascending order."""
    at = last.join(nodes.select("depth", "key", "node"), ["depth", "key"]).select("node", "conv_id")
    at = with_totals(at, ["node"], ["conv_id"], nth=F.lit(1).cast("long"))
    block = F.floor((F.col("nth") - 1) / IDS_TOGETHER)
    texts = at.groupBy("node", block.alias("block")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return texts.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(_hash_texts, "node long, ends_sha256 string")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """A row for each distinct sequence of turns with which a conversation begins, the empty one included.

    ``turns`` has the columns conv_id (long), turn, role and text; others don't
    matter. Turns are ordered by turn, null first, and by content where that
    repeats; null roles and texts count as empty; rows without a conv_id are left
    out. ``ids`` may name all conversations in its column conv_id, to include
    those without turns.

    Columns: conv_id (the smallest of the conversations that begin so, which with
    depth identifies the node), depth, parent_conv_id, n_convs, n_children,
    n_leaves (childless nodes in the subtree, itself included), saved_tokens
    (words that need no second reading if each node of the subtree is read once)
    and ends_sha256 (of the ids, joined by commas, of conversations that end here).
    No conversations, no rows.
    """
    turns = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text")
    ids = turns.select("conv_id") if ids is None else ids.select("conv_id").where("conv_id IS NOT NULL")
    nodes, last = _nodes(turns, ids.distinct())
    sums = ["n_leaves", "saved_tokens"]
    tour = totals_before(_tour(nodes), sums)
    sign = F.when(F.col("item") % 2 == 1, 1).otherwise(-1)
    below = tour.groupBy(F.shiftright("item", 1).alias("node")).agg(*[F.sum(F.col(c) * sign).alias(c) for c in sums])
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    rows = nodes.join(below, "node").join(children, "node", "left").join(_ends(nodes, last), "node", "left")
    return rows.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), *sums,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
