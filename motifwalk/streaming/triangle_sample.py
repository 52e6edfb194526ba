"""Estimates the triangles of an endless stream of links from a sample of fixed size.

Every edge draws a number by a hash of the edge, and each trial keeps the edges with
the smallest numbers. A repeated edge draws the same number again: it is either still
there or was turned away for good. So repeats don't count, however far apart, and the
sample doesn't depend on batches or the order of rows.

Besides its edges a trial keeps the smallest number it ever turned away. Given the
others' numbers, three edges are all in the sample with the chance of three draws below
that limit, so each triangle of the sample stands for one over this chance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motifwalk.operators.edges import simple_edges
from motifwalk.operators.exact import triangle_list
from motifwalk.sources.tables import stream_table
from motifwalk.streaming.change_feed import run_to_end
from motifwalk.streaming.edge_dedupe import OBSERVATION_SCHEMA

DRAW_BITS = 63
#: Steps for each doubling of a draw, in which rows are counted before they are ranked.
STEPS = 16
SAMPLE_COLUMNS = "trial int, draw bigint, src bigint, dst bigint"


def _smallest(rows: DataFrame, capacity: int) -> DataFrame:
    """Per trial the edges with the smallest draws, and the next draw without its edge.

    Rows are first counted by the size of their draws; so hardly more than are kept reach the one task that ranks a trial.
    """
    step = F.floor(F.log2(F.col("draw") + 1.0) * STEPS)
    stepped = rows.withColumn("step", step)
    before = Window.partitionBy("trial").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    counts = stepped.groupBy("trial", "step").count().withColumn("below", F.coalesce(F.sum("count").over(before), F.lit(0)))
    last = counts.where(F.col("below") <= capacity).groupBy("trial").agg(F.max("step").alias("last"))
    near = stepped.join(F.broadcast(last), "trial").where("step <= last")
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("trial").orderBy("draw", "src", "dst")))
    edge = [F.when(F.col("rank") <= capacity, F.col(end)).alias(end) for end in ("src", "dst")]
    return ranked.where(F.col("rank") <= capacity + 1).select("trial", "draw", *edge)


def _admitted(batch: DataFrame, limits: dict[int, int], trials: int, seed: int) -> DataFrame:
    """The distinct edges of a batch with their draws, for each trial whose limit they stay below."""
    known = F.lit([limits.get(t, -1) for t in range(trials)]).cast("array<bigint>")

    def draw(t):
        return F.struct(t.alias("trial"), F.shiftrightunsigned(F.xxhash64(F.lit(seed), t, "src", "dst"), 64 - DRAW_BITS).alias("draw"), known[t].alias("limit"))

    edges = batch.where("src <> dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    below = F.filter(F.transform(F.sequence(F.lit(0), F.lit(trials - 1)), draw), lambda d: (d["limit"] < 0) | (d["draw"] < d["limit"]))
    # Most edges of a long stream go here, before anything is shuffled.
    some = edges.where(F.size(below) > 0)
    return simple_edges(some).select(F.explode(below).alias("d"), "src", "dst").select("d.trial", "d.draw", "src", "dst")


class _Samples:
    """The samples after each batch, in a folder for each; only the last two are kept of those written in this run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.written = spark, path, []

    def _place(self, number: int):
        place = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/b{number:010d}")
        return place, place.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def after(self, number: int) -> DataFrame:
        if not number:
            return self.spark.createDataFrame([], SAMPLE_COLUMNS)
        return self.spark.read.schema(SAMPLE_COLUMNS).parquet(self._place(number)[0].toString())

    def last(self) -> int:
        """The number of the last complete batch, 0 before the first."""
        marks = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/b*/_SUCCESS")
        found = self._place(0)[1].globStatus(marks)
        return max((int(mark.getPath().getParent().getName()[1:]) for mark in found or ()), default=0)

    def write(self, rows: DataFrame, number: int) -> None:
        rows.write.mode("overwrite").parquet(self._place(number)[0].toString())
        self.written.append(number)
        while len(self.written) > 2:
            place, files = self._place(self.written.pop(0))
            files.delete(place, True)


def stream_triangle_estimate(spark: SparkSession, source: str, out_dir: str, capacity: int = 50_000, trials: int = 10, seed: int = 42,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """``trial, kept, estimate``: edges in each trial's final sample and the triangles they tell of.

    ``source`` is a parquet file or a folder of them, read as a stream of links; an edge is
    an unordered pair of different vertices. With at most ``capacity`` edges in all, the estimate
    is exact, else it has no bias. A stopped job goes on where it was, with the same results;
    ``out_dir`` belongs to one choice of ``capacity``, ``trials`` and ``seed``.
    """
    if capacity < 3:
        raise ValueError(f"capacity must be at least 3, got {capacity}")
    samples = _Samples(spark, f"{out_dir}/samples")

    def handle(batch: DataFrame, number: int) -> None:
        if samples.last() >= number:  # written before a restart
            return
        sample = samples.after(number - 1)
        limits = {r.trial: r.draw for r in sample.where("src IS NULL").collect()}
        rows = sample.unionByName(_admitted(batch, limits, trials, seed)).distinct()
        samples.write(_smallest(rows, capacity), number)

    run_to_end(stream_table(spark, source, OBSERVATION_SCHEMA, max_files_per_trigger), handle, f"{out_dir}/_progress")
    sample = samples.after(samples.last())
    edges = sample.where("src IS NOT NULL")
    sizes = edges.groupBy("trial").agg(F.count("*").alias("kept"))
    limits = sample.where("src IS NULL").select("trial", (F.col("draw") / float(1 << DRAW_BITS)).alias("chance"))
    found = triangle_list(edges, ["trial"]).groupBy("trial").agg(F.count("*").alias("triangles"))
    numbers = spark.range(trials).select(F.col("id").cast("int").alias("trial"))
    return numbers.join(sizes, "trial", "left").join(limits, "trial", "left").join(found, "trial", "left").select(
        "trial", F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"),
        (F.coalesce("triangles", F.lit(0)) / F.pow(F.coalesce("chance", F.lit(1.0)), F.lit(3.0))).alias("estimate"),
    )
