"""Exact search for the vectors with the largest inner products.

Vectors are processed from the longest to the shortest. No product exceeds the
product of two lengths, so a query is done once the vectors to come are too short
for its best products so far. For the others, the coordinates are rotated so that
the first ones hold most of all vectors (the right singular vectors of the whole
table), and a product is summed up over these first. The lengths of the two rests
bound what the other coordinates can add (Cauchy-Schwarz); only pairs that may
still get among the best are summed up to the end.

The vectors are cut by length into tiers of bounded size. A query's products with
the longest vectors of all give it a first bound, which tells the tiers it needs;
each pair of a tier and a block of queries is one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motifwalk.llm.shared_storage import stored

#: A table has at least so many tiers, and tiers hold about so many rows at most.
TIERS, TIER_ROWS = 16, 65_536
QUERY_ROWS = 8_192
#: So many of the longest vectors give queries their first bounds.
LONGEST_ROWS = 1_000
SLAB = 1_024
#: The share of a vector's coordinates that is summed up first.
FIRST = 0.25
HITS = "ask long, vec_id long, score double, same boolean"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors**2).sum(1))


def _squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of V'V over all vectors V of a partition."""
    total = 0
    for batch in batches:
        if batch.num_rows:
            vectors = _matrix(batch.column(0))
            total = total + vectors.T @ vectors
    if np.ndim(total):
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], ["row", "sums"])


def _added(table: pa.Table) -> pa.Table:
    return pa.table({"row": table["row"][:1], "sums": pa.array([_matrix(table["sums"]).sum(0)])})


def _rotation(vectors: DataFrame, size: int) -> np.ndarray:
    """An orthogonal matrix whose first columns are the directions that hold most of the vectors."""
    parts = vectors.select("vector").mapInArrow(_squares, "row long, sums array<double>")
    rows = parts.groupBy("row").applyInArrow(_added, "row long, sums array<double>").toArrow().sort_by("row")
    squares = _matrix(rows["sums"])
    scale = np.abs(squares).max(initial=0)
    return np.linalg.eigh(squares / scale)[1][:, ::-1] if 0 < scale < np.inf else np.eye(size)


def _best(hits: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The k best of each query's hits (query, score, id, row); ties go to the smaller id."""
    order = np.lexsort((hits[2], -hits[1], hits[0]))
    hits = [column[order] for column in hits]
    first = np.searchsorted(hits[0], hits[0], "left")
    return [column[np.arange(len(order)) - first < k] for column in hits]


def _search(k: int, rotation: np.ndarray):
    def search(rows: pa.Table, asks: pa.Table) -> pa.Table:
        vectors, queries = _matrix(rows["vector"]), _matrix(asks["vector"])
        if not len(vectors) or not len(queries):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.bool_())], ["ask", "vec_id", "score", "same"])
        by_length = np.argsort(-_lengths(vectors), kind="stable")
        vectors, ids = vectors[by_length], rows["vec_id"].to_numpy()[by_length]
        lengths, wanted = _lengths(vectors), _lengths(queries)
        least, slack = asks["least"].to_numpy().copy(), 1e-9 * wanted * lengths[0]
        first = max(1, int(FIRST * vectors.shape[1]))
        turned, asked = vectors @ rotation, queries @ rotation
        rest, asked_rest = _lengths(turned[:, first:]), _lengths(asked[:, first:])
        hits = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        for at in range(0, len(vectors), SLAB):
            slab = slice(at, at + SLAB)
            open_queries = np.flatnonzero(wanted * lengths[at] >= least - slack)
            if not len(open_queries):
                break
            new = [hits]
            for some in np.array_split(open_queries, -(-len(open_queries) // SLAB)):
                bound = (least[some] - slack[some])[:, None]
                near = asked[some, :first] @ turned[slab, :first].T
                i, j = np.nonzero(near + asked_rest[some][:, None] * rest[slab] >= bound)
                if len(i) > near.size // 16:
                    near += asked[some, first:] @ turned[slab, first:].T
                    i, j = np.nonzero(near >= bound)
                i, j = some[i], j + at
                new.append([i, np.einsum("ij,ij->i", queries[i], vectors[j]), ids[j], j])
            hits = _best([np.concatenate(columns) for columns in zip(*new)], k)
            ends = np.flatnonzero(np.diff(hits[0], append=-1))
            full = ends[ends - np.searchsorted(hits[0], hits[0][ends], "left") == k - 1]
            least[hits[0][full]] = np.maximum(least[hits[0][full]], hits[1][full])
        query, score, vec_id, row = hits
        same = (queries[query] == vectors[row]).all(1)
        return pa.table([asks["ask"].to_numpy()[query], vec_id, score, same], ["ask", "vec_id", "score", "same"])

    return search


def largest_products(vectors: DataFrame, queries: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k rows of vectors with the largest inner products with each row for which ``queries`` holds.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller id.
    A row never finds itself, but finds its copies. Queries find fewer than k rows
    only where there are fewer. Scores are in double precision, so those of whole
    numbers are exact up to 2^53. Vectors that are null, of another length than most,
    or hold null or non-finite components take no part, nor do null ids. Of equal
    vectors only the k + 1 with the smallest ids can be among the best, so only
    these are looked at, and equal queries are searched once.
    """
    spark, finite = vectors.sparkSession, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(
        F.col(f"`{id_column}`").cast("long").alias("vec_id"), F.col(f"`{vector_column}`").cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")
    )
    rows = rows.where(F.col("vec_id").isNotNull() & F.forall("vector", finite))
    size = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    if not size:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # Without negative zeros, equal vectors are equal as keys, too.
    rows = rows.where(F.size("vector") == size).withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    copies = Window.partitionBy("vector").orderBy("vec_id")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    # Lengths that many rows share get spread a little, so that they can be cut.
    spread = 1 + F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) * 2.0**-40
    kept = rows.select("vec_id", "vector", F.row_number().over(copies).alias("nth")).where(F.col("nth") <= k + 1)
    kept = stored(kept.select("vec_id", "vector", (square * spread).alias("square")))
    asked = stored(rows.where("asks").select("vector").distinct().withColumn("ask", F.monotonically_increasing_id()))
    n_rows, n_asked = kept.count(), asked.count()

    tiers, blocks = max(TIERS, n_rows // TIER_ROWS), 1 + n_asked // QUERY_ROWS
    cuts = np.array(kept.approxQuantile("square", [i / tiers for i in range(1, tiers)], 0.1 / tiers))
    longest = _matrix(kept.orderBy(F.desc("square"), "vec_id").limit(LONGEST_ROWS).select("vector").toArrow()["vector"])

    def deal_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tier = np.searchsorted(cuts, batch.column("square").to_numpy(), "right")
            for block in range(blocks):
                yield pa.RecordBatch.from_arrays([pa.array(tier * blocks + block), batch.column("vec_id"), batch.column("vector")], ["cell", "vec_id", "vector"])

    def deal_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            own, ask = _matrix(batch.column("vector")), batch.column("ask").to_numpy()
            least, lengths = np.full(len(own), -np.inf), _lengths(own)
            if len(longest) > k:
                least = np.partition(own @ longest.T, -(k + 1), axis=1)[:, -(k + 1)]
                least -= 1e-9 * lengths * _lengths(longest).max()
            shortest = np.divide(least, lengths, out=np.zeros(len(own)), where=(lengths > 0) & (least > 0))
            lowest = np.searchsorted(cuts, shortest**2 * (1 - 1e-9), "right")
            for tier in range(tiers):
                some = np.flatnonzero(lowest <= tier)
                rows = batch.take(pa.array(some))
                cell = pa.array(tier * blocks + ask[some] % blocks)
                yield pa.RecordBatch.from_arrays([cell, rows.column("ask"), rows.column("vector"), pa.array(least[some])], ["cell", "ask", "vector", "least"])

    dealt = kept.mapInArrow(deal_rows, "cell long, vec_id long, vector array<double>").groupBy("cell")
    asking = asked.mapInArrow(deal_queries, "cell long, ask long, vector array<double>, least double").groupBy("cell")
    found = dealt.cogroup(asking).applyInArrow(_search(k + 1, _rotation(kept, size)), HITS)
    order = Window.partitionBy("ask").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)
    best = best.groupBy("ask").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score", "same"))).alias("best"))
    hits = rows.where("asks").select(F.col("vec_id").alias("query_id"), "vector").join(asked, "vector").join(best, "ask")
    itself = F.array_position(F.transform("best", lambda hit: hit["same"] & (hit["vec_id"] == F.col("query_id"))), True)
    others = F.slice(F.filter("best", lambda hit: hit["rank"] != itself), 1, k)
    hits = hits.select("query_id", F.posexplode(others).alias("at", "hit"))
    return hits.select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")
