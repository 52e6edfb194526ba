"""Streaming jobs over the edge change feed.

Each job reads the feed with Structured Streaming, cleans every micro-batch
the same way the batch jobs do, and adds it to tables that merge by key (see
:mod:`motifwalk.operators.tables`). Counts are kept by what a batch changes: the
edges it touches are compared as they were before and after it. Progress lives in
the query's checkpoint folder, so a stopped job resumes where it left off, and
a batch replayed after a failure changes nothing twice. Results depend on
event time only, never on arrival order or batch boundaries, which is what
lets late and redelivered events count correctly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motifwalk.functions.columns import utc_day
from motifwalk.operators.changes import STATE_COLUMNS, last_events, present_edges
from motifwalk.operators.tables import ChangeTable, best_row, summed
from motifwalk.sources.change_feed import clean_change_feed, quarantined_events
from motifwalk.sources.tables import stream_table

FEED_SCHEMA = (
    "event_id bigint, src bigint, dst bigint, op string, attr double, "
    "event_time timestamp, ingest_time timestamp"
)


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the change feed at ``source``, a parquet file or a folder of them."""
    return stream_table(spark, source, FEED_SCHEMA, max_files_per_trigger)


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, in as many batches as the source gives; they are numbered from 1.

    A batch is read from its source once, however many tables it feeds.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            handler(batch, batch_id + 1)
        finally:
            batch.unpersist()

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def edge_table(spark: SparkSession, path: str) -> ChangeTable:
    """The last event of every directed edge, removed ones included."""
    return ChangeTable(spark, path, best_row(["src", "dst"], ["event_time", "event_id"]))


def edge_state(table: ChangeTable) -> DataFrame:
    df = table.read()
    if df is None:
        return table.spark.createDataFrame([], "src bigint, dst bigint, attr double, added_at timestamp")
    return present_edges(df.select(*STATE_COLUMNS))


def present_among(table: ChangeTable, before: int, edges: DataFrame) -> DataFrame:
    """Which of the given directed edges were there before a batch."""
    some = table.read(before, lambda rows: rows.join(edges, ["src", "dst"], "left_semi"))
    return edges.limit(0) if some is None else some.where("op = 'add'").select("src", "dst")


def presence_changes(table: ChangeTable, number: int, edges: DataFrame) -> DataFrame:
    """The given directed edges that a batch added (``change`` 1) or removed (-1)."""
    sides = [present_among(table, number + after, edges).withColumn("change", F.lit(2 * after - 1)) for after in (0, 1)]
    return sides[0].unionByName(sides[1]).groupBy("src", "dst").agg(F.sum("change").alias("change")).where("change <> 0")


def stream_merge_change_feed(spark: SparkSession, source: str, out_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the current edge table from the feed; returns the present edges."""
    edges = edge_table(spark, f"{out_dir}/edge_state")
    quarantine = ChangeTable(spark, f"{out_dir}/quarantine", best_row(["event_id"], ["ingest_time"]))

    def handle(batch: DataFrame, number: int) -> None:
        quarantine.add(quarantined_events(batch), number)
        edges.add(last_events(clean_change_feed(batch)), number)

    run_to_end(read_feed_stream(spark, source, max_files_per_trigger), handle, f"{out_dir}/_progress")
    return edge_state(edges)


def stream_out_degrees(spark: SparkSession, source: str, out_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep every vertex's current out-degree up to date from the feed, by the edges that each batch adds or removes."""
    edges, degrees = edge_table(spark, f"{out_dir}/edge_state"), ChangeTable(spark, f"{out_dir}/out_degrees", summed(["id"]))

    def handle(batch: DataFrame, number: int) -> None:
        last = last_events(clean_change_feed(batch))
        edges.add(last, number)
        changes = presence_changes(edges, number, last.select("src", "dst"))
        degrees.add(changes.select(F.col("src").alias("id"), F.col("change").alias("out_degree")), number)

    run_to_end(read_feed_stream(spark, source, max_files_per_trigger), handle, f"{out_dir}/_progress")
    df = degrees.read()
    if df is None:
        return spark.createDataFrame([], "id bigint, out_degree bigint")
    return df.where("out_degree > 0").select("id", F.col("out_degree").cast("bigint"))


def stream_daily_activity(spark: SparkSession, source: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Adds, removes and distinct edges touched per UTC day of event time.

    Clean events are kept by ``event_id``, so redeliveries collapse however far
    apart they arrive. Each batch then recounts only the days it touched (late
    events touch old days); the latest count of a day holds.
    """
    events = ChangeTable(spark, f"{out_dir}/events", best_row(["event_id"], ["ingest_time"]))
    daily = ChangeTable(spark, f"{out_dir}/daily", best_row(["day"], ["batch"]))

    def handle(batch: DataFrame, number: int) -> None:
        clean = clean_change_feed(batch).withColumn("day", utc_day(F.col("event_time")))
        events.add(clean.select("event_id", "day", "src", "dst", "op", "ingest_time"), number)
        # An event's day is the same in all its deliveries, so days can be picked before they are merged.
        days = clean.select("day").distinct()
        counts = events.read(number + 1, lambda rows: rows.join(days, "day", "left_semi")).groupBy("day").agg(
            F.sum((F.col("op") == "add").cast("int")).cast("bigint").alias("adds"),
            F.sum((F.col("op") == "remove").cast("int")).cast("bigint").alias("removes"),
            F.count_distinct("src", "dst").cast("bigint").alias("edges"),
        )
        daily.add(counts.withColumn("batch", F.lit(number)), number)

    run_to_end(read_feed_stream(spark, source, max_files_per_trigger), handle, f"{out_dir}/_progress")
    df = daily.read()
    if df is None:
        return spark.createDataFrame([], "day date, adds bigint, removes bigint, edges bigint")
    return df.select(F.col("day").cast("date"), "adds", "removes", "edges")
