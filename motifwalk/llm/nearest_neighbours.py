"""Approximate nearest neighbours by largest inner product, with shifted space-filling curves.

Vectors are projected to a few dimensions, shifted at random and put in order
along a Hilbert curve, several times over with other projections and shifts.
Each order is cut into ranges of equally many vectors; a query is compared with
the range it falls into and those beside it, and the nearest of all orders win.

Inner products become distances by one more coordinate, which gives all vectors
the length of the longest; queries have 0 there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motifwalk.llm.shared_storage import written

CURVES, PLANE_DIMS, BITS = 16, 8, 7
#: A range never holds fewer rows than ten for each neighbour wanted, so small tables have fewer ranges.
RANGES, BESIDE, ROWS_PER_NEIGHBOUR = 24, 1, 10
FIT_ROWS = 20_000
CELL_ROWS = 20_000


def hilbert_keys(places: np.ndarray, bits: int) -> np.ndarray:
    """Where points with integer coordinates below 2^bits lie along the Hilbert curve."""
    x = places.astype(np.int64)
    dims = x.shape[1]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for d in range(dims):
            high = (x[:, d] >> bit & 1).astype(bool)
            swapped = np.where(high, 0, (x[:, 0] ^ x[:, d]) & low)
            x[:, 0] ^= np.where(high, low, swapped)
            x[:, d] ^= swapped
    x[:, 1:] = np.bitwise_xor.accumulate(x, axis=1)[:, 1:]
    turn = np.zeros(len(x), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[:, -1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn[:, None]
    key = np.zeros(len(x), np.int64)
    for bit in range(bits - 1, -1, -1):
        for d in range(dims):
            key = key << 1 | x[:, d] >> bit & 1
    return key


def _ties(ids: np.ndarray, curve: int) -> np.ndarray:
    """Six bits for each id, unrelated from curve to curve: rows far apart on one curve may be close on the next."""
    mixed = (ids.astype(np.uint64) + np.uint64((curve + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return (mixed >> np.uint64(58)).astype(np.int64)


class Curves:
    """Curves whose ranges hold equally many of the vectors in a sample."""

    def __init__(self, sample: np.ndarray, longest: float, ranges: int, seed: int):
        rng = np.random.default_rng(seed)
        self.longest, dims = longest, sample.shape[1] + 1
        self.planes = [np.linalg.qr(rng.normal(size=(dims, min(PLANE_DIMS, dims))))[0] for _ in range(CURVES)]
        self.shifts = rng.random((CURVES, min(PLANE_DIMS, dims)))
        points = self._level(sample)
        spread = [points @ plane for plane in self.planes]
        self.low = [p.min(0) for p in spread]
        self.width = [np.maximum(p.max(0) - p.min(0), 1e-9) for p in spread]
        cuts = np.arange(1, ranges) / ranges
        self.cuts = [np.quantile(keys, cuts, method="lower") for keys in self._keys(points, np.arange(len(points)))]

    def _level(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([vectors, np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(1), 0))])

    def _keys(self, points: np.ndarray, ids: np.ndarray) -> Iterator[np.ndarray]:
        """Keys along each curve; low bits from ids spread vectors in the same place over ranges."""
        for curve, (plane, shift, low, width) in enumerate(zip(self.planes, self.shifts, self.low, self.width)):
            places = np.clip(((points @ plane - low) / width + shift) / 2, 0, 1 - 2.0**-BITS)
            yield hilbert_keys((places * (1 << BITS)).astype(np.int64), BITS) << 6 | _ties(ids, curve)

    def ranges(self, vectors: np.ndarray, ids: np.ndarray, query: bool) -> list[np.ndarray]:
        if query:
            norms = np.sqrt((vectors**2).sum(1, keepdims=True))
            points = np.column_stack([vectors / norms * self.longest, np.zeros(len(vectors))])
        else:
            points = self._level(vectors)
        return [np.searchsorted(cut, keys, "right") for cut, keys in zip(self.cuts, self._keys(points, ids))]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _nearest(table: pa.Table, k: int) -> pa.Table:
    """The k best rows of a cell for each of its queries; equal vectors get equal products, so ties go by id."""
    table = table.combine_chunks().sort_by("_id")
    asks = table["_query"].to_numpy().astype(bool)
    vectors, ids = _matrix(table["_vector"].combine_chunks()), table["_id"].to_numpy()
    queries, rows, query_ids, row_ids = vectors[asks], vectors[~asks], ids[asks], ids[~asks]
    of, best, products = [], [], []
    for i in range(0, len(queries) if len(rows) else 0, 256):
        near = queries[i : i + 256] @ rows.T
        least = np.partition(near, max(0, len(rows) - k), axis=1)[:, max(0, len(rows) - k)]
        for j, row in enumerate(near):
            some = np.flatnonzero(row >= least[j] - 1e-9 * (1 + abs(least[j])))
            exact = (rows[some] * queries[i + j]).sum(1)
            top = np.lexsort((row_ids[some], -exact))[:k]
            of.append(np.full(len(top), query_ids[i + j]))
            best.append(row_ids[some[top]])
            products.append(exact[top])
    columns = [np.concatenate([np.empty(0, kind), *parts]) for kind, parts in ((np.int64, of), (np.int64, best), (np.float64, products))]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding", seed: int = 3) -> DataFrame:
    """The k rows of vectors with the largest inner products with each row for which ``queries`` holds.

    Returns query_id, rank (from 1), vec_id and score, the product in double
    precision; ties go to the smaller id. A query doesn't find rows with its own
    id. Vectors that are null, zero or of another length than most, or hold null
    or non-finite components take no part, nor do null ids. Queries find fewer
    than k rows only where there are fewer. Of equal vectors only the k + 1 with
    the smallest ids can be among the nearest, so only these are looked at, and
    equal queries are searched once.

    The curves are fitted to at most FIT_ROWS of these vectors; all are indexed.
    """
    spark = vectors.sparkSession
    vector, finite = F.col("_vector"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(
        F.col(f"`{id_column}`").cast("long").alias("_id"), F.col(f"`{vector_column}`").alias("_vector"), F.coalesce(queries, F.lit(False)).alias("_query")
    )
    rows = rows.where(F.col("_id").isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0))
    size = rows.agg(F.mode(F.size(vector), True)).first()[0]
    empty = "query_id long, rank int, vec_id long, score double"
    if size is None:
        return spark.createDataFrame([], empty)
    rows = rows.where(F.size(vector) == size)
    copies = Window.partitionBy("_vector").orderBy("_id")
    kept = rows.select("_id", "_vector").withColumn("_nth", F.row_number().over(copies)).where(F.col("_nth") <= k + 1)
    kept = written(kept.select("_id", "_vector"))
    asking = rows.where("_query").select("_id", "_vector", F.xxhash64("_vector").alias("_same"))
    asked = written(asking.select(F.col("_same").alias("_id"), "_vector").dropDuplicates(["_id"]))
    squares = F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    n_rows, longest = kept.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    sample = kept.orderBy(F.xxhash64("_id"), "_id").select("_vector").limit(FIT_ROWS).toArrow()
    ranges = min(RANGES, max(1, n_rows // (ROWS_PER_NEIGHBOUR * k)))
    curves = Curves(_matrix(sample["_vector"].combine_chunks()), longest, ranges, seed)
    parts, query_parts = (1 + n * share // (ranges * CELL_ROWS) for n, share in ((n_rows, 1), (asked.count(), 1 + 2 * BESIDE)))

    def cells(asks: bool):
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0).to_numpy()
                for curve, own in enumerate(curves.ranges(_matrix(batch.column(1)), ids, asks)):
                    for beside in range(-BESIDE, BESIDE + 1) if asks else [0]:
                        at = np.flatnonzero((own + beside >= 0) & (own + beside < ranges))
                        for copy in range(parts if asks else query_parts):
                            part, query_part = (copy, ids[at] % query_parts) if asks else (ids[at] % parts, copy)
                            cell = ((curve * ranges + own[at] + beside) * parts + part) * query_parts + query_part
                            some = batch.take(pa.array(at))
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(cell), some.column(0), some.column(1), pa.array(np.full(len(at), asks))], ["_cell", "_id", "_vector", "_query"]
                            )

        return deal

    schema = f"_cell long, _id long, _vector {rows.schema['_vector'].dataType.simpleString()}, _query boolean"
    pairs = kept.mapInArrow(cells(False), schema).unionByName(asked.mapInArrow(cells(True), schema)).groupBy("_cell")
    found = pairs.applyInArrow(lambda table: _nearest(table, k + 1), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
    best = merged.where(F.col("rank") <= k + 1).groupBy(F.col("query_id").alias("_same"))
    best = best.agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("_best"))
    others = F.slice(F.filter("_best", lambda hit: hit["vec_id"] != F.col("_id")), 1, k)
    hits = asking.select("_id", "_same").join(best, "_same").select(F.col("_id").alias("query_id"), F.posexplode(others).alias("_at", "_hit"))
    return hits.select("query_id", (F.col("_at") + 1).alias("rank"), "_hit.vec_id", "_hit.score")
