"""Linking documents whose sets of word shingles are similar, for any skew.

The join follows the size-aware scheme: small sets meet on subsets of theirs
that are large enough for a link, large sets by scanning inverted lists, and the
size that divides them is the one up to which enumerating subsets costs less.
Three exact filters come first. A document most of whose shingles occur nowhere
else can't be linked. Documents with equal sets are one class. And a list only
holds the classes for which its shingle is one of their rarest, as any two
similar sets share one of those.

Classes that meet form candidate groups. Within a group, each class looks for
links only among those that no link has reached yet; a large group is compared
with one central class first, and then in blocks, without listing its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motifwalk.llm import fingerprints as fp
from motifwalk.llm import textbytes as tb
from motifwalk.llm.components import components
from motifwalk.llm.shared_storage import written

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
BLOCK_SHINGLES = 2_000_000
LARGEST_SMALL_SET = 20
SKETCH_BITS = 1024


def shingles(data: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of all texts, sorted within each, and the bounds of each text's."""
    sets, sizes = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, _, own, cut in tb.slices(data, bounds):
        own = tb.LOWER[own]
        starts, ends, of = tb.word_spans(own, cut)
        total = tb.prefix_hashes(tb.word_hashes(own, starts, ends))
        n = np.diff(of)
        after = of[:-1] + np.where(n >= words, n - words + 1, np.minimum(n, 1))
        first = tb.positions(of[:-1], after)
        hashes = tb.range_hashes(total, first, np.minimum(first + words, np.repeat(of[1:], after - of[:-1])))
        at = np.concatenate([[0], np.cumsum(after - of[:-1])])
        distinct = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]
        sets += distinct
        sizes.append(np.array([len(s) for s in distinct]))
    return np.concatenate(sets), np.cumsum(np.concatenate(sizes))


def needed(n, percent: int):
    """The fewest shingles that a set of n shares with a similar one."""
    return -(-n * percent // 100)


def _document_sets(docs: DataFrame, id_column: str, text_column: str, words: int, percent: int) -> DataFrame:
    """_id, n, _set (two fingerprints of the set and its size), near (may have copies or links), and _others.

    The last are the shingles that occur in other documents too, eight bytes each,
    where a near document is the first of its block with its set, else null.
    """

    def all_shingles(data, bounds, heard):
        return np.unique(shingles(data, bounds, words)[0])

    def rows_of(ids, data, bounds, heard):
        values, cut = shingles(data, bounds, words)
        n, shared = np.diff(cut), fp.repeated(values, heard.get(0))
        counts = np.diff(np.concatenate([[0], np.cumsum(shared)])[cut])
        near = (n > 0) & (counts >= needed(n, percent))
        totals = tb.prefix_hashes(values), tb.prefix_hashes(tb.mix(values ^ np.uint64(tb.BASE)))
        names = np.column_stack([*(tb.range_hashes(t, cut[:-1], cut[1:]) for t in totals), n.astype(np.uint64)])
        at, sent = np.flatnonzero(near), np.zeros(len(n), bool)
        sent[at[np.unique(names[at, 0], return_index=True)[1]]] = True
        others = values[shared & np.repeat(sent, n)].view(np.uint8)
        others = tb.strings(others, np.concatenate([[0], np.cumsum(np.where(sent, counts, 0))]) * 8, pa.binary())
        names = tb.strings(np.ascontiguousarray(names).view(np.uint8).ravel(), np.arange(len(n) + 1) * 24, pa.binary())
        columns = [ids, pa.array(n), names, pa.array(near), pc.if_else(pa.array(sent), others, pa.scalar(None, pa.binary()))]
        return pa.table(columns, names=["_id", "n", "_set", "near", "_others"])

    blocks = fp.in_blocks(docs, id_column, text_column)
    answers = fp.exchange(blocks, all_shingles, narrow=True)
    kind = docs.schema[id_column].dataType.simpleString()
    return fp.finish(blocks, answers, rows_of, f"_id {kind}, n long, _set binary, near boolean, _others binary")


def _shared_shingles(near: DataFrame, percent: int) -> DataFrame:
    """Each distinct set once: _set, n and _shingles, those that occur in other sets too, if enough for a link."""
    single = near.where("_others is not null").groupBy("_set").agg(F.first("_others").alias("_text"))
    blocks = fp.dealt(single.select(F.col("_set").alias("_id"), "_text"), "_id")

    def distinct_shingles(data, bounds, heard):
        return np.unique(data.view(np.uint64))

    def rows_of(ids, data, bounds, heard):
        values, n = data.view(np.uint64), tb.text_bytes(ids)[0].view(np.int64)[2::3]
        shared = fp.repeated(values, heard.get(0))
        counts = np.diff(np.concatenate([[0], np.cumsum(shared)])[bounds // 8])
        sent = counts >= needed(n, percent)
        own = values[shared & np.repeat(sent, np.diff(bounds) // 8)].view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts[sent])]).astype(np.int32)), pa.array(own))
        return pa.table([ids.filter(pa.array(sent)), pa.array(n[sent]), lists], names=["_set", "n", "_shingles"])

    answers = fp.exchange(blocks, distinct_shingles, narrow=True)
    return fp.finish(blocks, answers, rows_of, "_set binary, n long, _shingles array<long>")


def _classes(near: DataFrame, percent: int) -> DataFrame:
    """Distinct sets that may have links: _set, n and rare, the shingles that occur in other sets too, rarest first."""
    single = written(_shared_shingles(near, percent)).select("_set", "n", F.explode("_shingles").alias("_shingle"))
    counts = single.groupBy("_shingle").agg(F.count("*").alias("_count")).where("_count > 1")
    shared = single.join(counts, "_shingle").groupBy("_set", "n")
    ordered = shared.agg(F.sort_array(F.collect_list(F.struct("_count", "_shingle"))).alias("_rare"))
    return ordered.where(F.size("_rare") * 100 >= F.col("n") * percent).select(
        "_set", "n", F.col("_rare._shingle").alias("rare"), F.element_at("_rare", 1)["_count"].alias("_list")
    )


def largest_small_set(list_length: float, percent: int) -> int:
    """The largest size at which enumerating subsets costs no more than scanning the lists of that length."""
    best = 0
    for n in range(1, LARGEST_SMALL_SET + 1):
        spare = n - needed(n, percent)
        if sum(comb(n, k) for k in range(spare + 1)) > (spare + 1) * max(list_length, 1):
            break
        best = n
    return best


def _keys(classes: DataFrame, small: int, percent: int) -> DataFrame:
    """The keys on which similar classes meet: subsets for small sets, list shingles for large ones.

    Small sets that can be similar to a large one stand in the lists as well.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, of = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for i, (n, rare) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2))):
                own = rare.values.to_numpy().view(np.uint64)
                spare = len(own) - int(needed(n, percent))
                if n <= small:
                    parts = tb.mix(own)
                    less = [sum(map(int, c)) for k in range(spare + 1) for c in combinations(parts, k)]
                    whole = np.uint64(sum(map(int, parts)) % (1 << 64))
                    found.append(tb.mix(whole - np.array([x % (1 << 64) for x in less], np.uint64)))
                    of.append(np.full(len(less), i))
                if n > small or n >= needed(small + 1, percent):
                    found.append(own[: spare + 1])
                    of.append(np.full(min(spare + 1, len(own)), i))
            keys = pa.array(np.concatenate(found).view(np.int64))
            yield pa.RecordBatch.from_arrays([keys, batch.column(0).take(pa.array(np.concatenate(of)))], ["_key", "_set"])

    return classes.select("_set", "n", "rare").mapInArrow(keys, "_key long, _set binary")


def _sketches(values: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """SKETCH_BITS bits for each set, each the parity of a share of its shingles; two sets differ in at least as many shingles as bits."""
    found = np.zeros((len(cut) - 1, SKETCH_BITS // 64), np.uint64)
    bit = values & np.uint64(SKETCH_BITS - 1)
    word = np.repeat(np.arange(len(found)) * found.shape[1], np.diff(cut)) + (bit >> np.uint64(6)).astype(np.int64)
    np.bitwise_xor.at(found.reshape(-1), word, np.uint64(1) << (bit & np.uint64(63)))
    return found


def links_within(table: pa.Table, percent: int) -> pa.Table:
    """Columns a and b: each set of the group and the first set that links lead to.

    Whole sets are only compared where their sizes and sketches allow a link.
    """
    table = table.combine_chunks().sort_by("_set")
    sizes = table["n"].to_numpy()
    rare = table["rare"].combine_chunks()
    cut = rare.offsets.to_numpy().astype(np.int64)
    values = rare.values.to_numpy()[cut[0] : cut[-1]]
    cut = cut - cut[0]
    vocabulary, ids = np.unique(values, return_inverse=True)
    sketches, lengths = _sketches(values.view(np.uint64), cut), np.diff(cut)
    root = np.full(len(sizes), -1)
    has = np.zeros(len(vocabulary), np.int32)
    left = np.arange(len(sizes))
    for seed in range(len(sizes)):
        if root[seed] >= 0:
            continue
        root[seed] = seed
        queue = [seed]
        while queue:
            now = queue.pop()
            left = left[root[left] < 0]
            if not len(left):
                break
            least = -(-percent * (sizes[left] + sizes[now]) // (100 + percent))
            fits = least <= np.minimum(lengths[left], lengths[now])
            likely, least = left[fits], least[fits]
            apart = np.bitwise_count(sketches[likely] ^ sketches[now]).sum(axis=1, dtype=np.int64)
            fits = apart <= lengths[likely] + lengths[now] - 2 * least
            likely, least = likely[fits], least[fits]
            if not len(likely):
                continue
            own = ids[cut[now] : cut[now + 1]]
            has[own] = 1
            starts = np.cumsum(lengths[likely]) - lengths[likely]
            shared = np.add.reduceat(has[ids[tb.positions(cut[likely], cut[likely + 1])]], starts)
            has[own] = 0
            linked = likely[shared >= least]
            root[linked] = seed
            queue += linked.tolist()
    return pa.table({"a": table["_set"], "b": table["_set"].take(pa.array(root))})


PAIRS = "a binary, b binary"


def _large_group_links(members: DataFrame, percent: int, block: int) -> DataFrame:
    """Links of groups too large for one task: to the group's most common class, then of the rest to all, in blocks."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = []
            for n, rare, m, centre in zip(batch["n"].to_pylist(), batch["rare"], batch["_m"].to_pylist(), batch["_centre"]):
                shared = len(np.intersect1d(rare.values.to_numpy(), centre.values.to_numpy(), assume_unique=True))
                hits.append(100 * shared >= percent * (n + m - shared))
            yield pa.RecordBatch.from_arrays([batch["_set"], batch["_to"], pa.array(hits, pa.bool_())], ["_set", "_to", "_hit"])

    least_odd = F.struct(F.col("n") - F.size("rare"), "_set")
    centre = members.groupBy("component").agg(F.min_by(F.struct("_set", "n", "rare"), least_odd).alias("_c"))
    centre = centre.select("component", F.col("_c._set").alias("_to"), F.col("_c.n").alias("_m"), F.col("_c.rare").alias("_centre"))
    compared = members.join(centre, "component").select("_set", "n", "rare", "_to", "_m", "_centre")
    hits = written(compared.mapInArrow(linked, "_set binary, _to binary, _hit boolean"))
    far = members.join(hits.where("not _hit").select("_set"), "_set", "left_semi")
    counted = far.groupBy("component").agg(F.ceil(F.sum(F.size("rare")) / block).cast("int").alias("_far_blocks"))
    blocks = F.ceil(F.col("_weight") / block).cast("int")

    def part(n):
        return F.pmod(F.xxhash64("_set"), n).cast("int")

    columns = ["component", "_i", "_j", "_set", "n", "rare"]
    rows = members.join(counted, "component").withColumn("_j", part(blocks))
    everyone = rows.withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_far_blocks") - 1))).select(*columns)
    rest = far.join(counted, "component").withColumn("_i", part(F.col("_far_blocks")))
    rest = rest.withColumn("_j", F.explode(F.sequence(F.lit(0), blocks - 1))).select(*columns)
    tasks = everyone.unionByName(rest).dropDuplicates(["component", "_i", "_j", "_set"]).groupBy("component", "_i", "_j")
    across = tasks.applyInArrow(lambda table: links_within(table.select(["_set", "n", "rare"]), percent), PAIRS)
    return hits.where("_hit").select(F.col("_set").alias("a"), F.col("_to").alias("b")).unionByName(across)


def link_similar(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = SHINGLE_WORDS,
    percent: int = SIMILAR_PERCENT,
    block: int = BLOCK_SHINGLES,
) -> DataFrame:
    """The group of similar documents that each document belongs to.

    A document's set holds its distinct shingles of ``words`` words, letters A to
    Z in lower case; a shorter text is one shingle. Two documents link when the
    intersection of their sets has at least ``percent`` % of the size of the union.

    Returns a row for each row of docs: the id, n_shingles and component_id, the
    smallest id that links lead to, its own included. Null, empty and blank texts
    have no shingles and no links. Null ids are never the smallest one unless all
    are null. Other columns of docs don't matter.
    """
    sets = written(_document_sets(docs, id_column, text_column, words, percent))
    near = sets.where("near")
    classes = written(_classes(near, percent))
    typical = classes.agg(F.avg("_list")).first()[0] or 1.0
    keys = _keys(classes, largest_small_set(typical, percent), percent)
    first = keys.groupBy("_key").agg(F.min("_set").alias("b"), F.count("*").alias("_count")).where("_count > 1")
    groups = components(keys.join(first, "_key").select(F.col("_set").alias("a"), "b"))
    members = classes.join(groups, F.col("_set") == F.col("node")).select("component", "_set", "n", "rare")
    weights = members.groupBy("component").agg(F.sum(F.size("rare")).alias("_weight"))
    members = written(members.join(weights, "component"))
    within = members.where(F.col("_weight") <= block).select("component", "_set", "n", "rare").groupBy("component")
    linked = within.applyInArrow(lambda table: links_within(table, percent), PAIRS)
    large = members.where(F.col("_weight") > block)
    if not large.isEmpty():
        large = components(_large_group_links(large, percent, block))
        linked = linked.unionByName(large.select(F.col("node").alias("a"), F.col("component").alias("b")))
    named = near.select("_id", "n", "_set").join(linked, F.col("_set") == F.col("a"), "left")
    named = named.select("_id", "n", F.coalesce("b", "_set").alias("_group"))
    lowest = named.groupBy("_group").agg(F.min("_id").alias("component_id"))
    found = named.join(lowest, "_group").select("_id", "n", "component_id")
    alone = sets.where("not near").select("_id", "n", F.col("_id").alias("component_id"))
    return found.unionByName(alone).select(F.col("_id").alias(id_column), F.col("n").alias("n_shingles"), "component_id")


def drop_similar(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **how) -> DataFrame:
    """docs without those that have a similar document with a smaller id in their group; rows that share an id stay or go together."""
    groups = link_similar(docs, id_column, text_column, **how)
    gone = groups.where(F.col(f"`{id_column}`") != F.col("component_id")).select(F.col(f"`{id_column}`").alias("gone")).distinct()
    # As one column, the documents can't have names in common with what they are joined to.
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.join(gone, F.col("id") == F.col("gone"), "left_anti").select("row.*")
