"""Triangle counts at every vertex, kept current while edges come and go.

A batch changes only triangles with a pair of vertices that it joined or parted.
Triangles with a new pair are looked up in the graph after the batch, those with a
lost pair in the graph before it, each from the end of the pair with fewer
neighbours. What they add to or take from their corners goes to a table of changes,
so a batch costs what its pairs' neighbours cost, not a count of the whole graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motifwalk.operators.changes import last_events
from motifwalk.operators.tables import ChangeTable, summed
from motifwalk.sources.change_feed import clean_change_feed
from motifwalk.sources.tables import stored
from motifwalk.streaming.change_feed import edge_table, presence_changes, present_among, read_feed_stream, run_to_end


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _neighbours(edges: ChangeTable, before: int, ids: DataFrame) -> DataFrame:
    """``v, w`` for each vertex v in ids and each w joined to it before a batch."""
    ends = [ids.select(F.col("v").alias(end)) for end in ("src", "dst")]
    at_ends = lambda rows: rows.join(ends[0], "src", "left_semi").unionByName(rows.join(ends[1], "dst", "left_semi"))
    near = edges.read(before, at_ends)
    if near is None:
        return ids.select("v", F.col("v").alias("w")).limit(0)
    joined = _both_ways(near.where("op = 'add' AND src <> dst")).select(F.col("src").alias("v"), F.col("dst").alias("w"))
    return joined.join(ids, "v", "left_semi").distinct()


def _triangles_with(edges: ChangeTable, before: int, pairs: DataFrame) -> DataFrame:
    """The corners of all triangles, each once, that held one of the joined pairs ``a, b`` before a batch."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("v")).distinct()
    near = stored(_neighbours(edges, before, ids))
    degrees = near.groupBy("v").count()
    sized = pairs.join(degrees.toDF("a", "of_a"), "a").join(degrees.toDF("b", "of_b"), "b")
    fewer = F.col("of_a") < F.col("of_b")
    sized = sized.select(F.when(fewer, F.col("a")).otherwise(F.col("b")).alias("v"), F.when(fewer, F.col("b")).otherwise(F.col("a")).alias("far"))
    wedges = sized.join(near, "v").where("w <> far")
    closed = wedges.join(near.toDF("far", "w"), ["far", "w"])
    return closed.select(F.array_sort(F.array("v", "w", "far")).alias("corners")).distinct()


def stream_triangle_counts(spark: SparkSession, source: str, out_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """``id, triangles`` for each vertex with a present link, self-loops included, after all events.

    Two different vertices are joined while a link in either direction is present.
    """
    edges = edge_table(spark, f"{out_dir}/edge_state")
    counts = ChangeTable(spark, f"{out_dir}/triangles", summed(["id"]))

    def handle(batch: DataFrame, number: int) -> None:
        last = last_events(clean_change_feed(batch))
        edges.add(last, number)
        touched = stored(last.select("src", "dst"))
        links = presence_changes(edges, number, touched).select(F.explode(F.array("src", "dst")).alias("id"), F.col("change").alias("links"))
        # A pair is joined by a link in either direction, so both are looked up.
        either = _both_ways(touched.where("src <> dst")).distinct()
        was, now = (
            present_among(edges, number + after, either).select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
            for after in (0, 1)
        )
        joined, parted = stored(now.exceptAll(was)), stored(was.exceptAll(now))
        changes = [links.withColumn("triangles", F.lit(0))]
        for pairs, after, sign in ((joined, 1, 1), (parted, 0, -1)):
            corners = _triangles_with(edges, number + after, pairs).select(F.explode("corners").alias("id"))
            changes.append(corners.select("id", F.lit(0).alias("links"), F.lit(sign).alias("triangles")))
        counts.add(changes[0].unionByName(changes[1]).unionByName(changes[2]), number)

    run_to_end(read_feed_stream(spark, source, max_files_per_trigger), handle, f"{out_dir}/_progress")
    df = counts.read()
    if df is None:
        return spark.createDataFrame([], "id bigint, triangles bigint")
    return df.where("links > 0").select("id", F.col("triangles").cast("bigint"))
