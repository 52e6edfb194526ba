"""Streaming de-duplication of edge observations.

Each distinct directed edge is emitted once, at its first sighting: a batch
appends the edges the table has never held to an emission log (one folder
per batch, kept on replay), then merges every edge keeping the earliest
``seen_at`` and, among rows with that time, the smallest non-null ``attr``. A
later batch with an earlier sighting corrects ``first_seen`` in the table
without emitting the edge again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motifwalk.operators.tables import ChangeTable, best_row, read_or_none, write_version
from motifwalk.sources.tables import stream_table
from motifwalk.streaming.change_feed import run_to_end

OBSERVATION_SCHEMA = "src bigint, dst bigint, attr double, seen_at timestamp"


def first_sightings(batch: DataFrame) -> DataFrame:
    """Per edge: earliest sighting and the smallest non-null attr at that time."""
    best = F.min(F.struct("seen_at", F.col("attr").isNull().alias("_null"), "attr"))
    return batch.groupBy("src", "dst").agg(best.alias("_b")).select(
        "src", "dst", F.col("_b.seen_at").alias("first_seen"), F.col("_b._null").alias("attr_missing"),
        F.col("_b.attr").alias("attr"),
    )


def stream_dedupe_edges(spark: SparkSession, source: str, out_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream observations from ``source``, a parquet file or a folder of them, into a de-duplicated edge table."""
    emitted = f"{out_dir}/emitted"
    table = ChangeTable(spark, f"{out_dir}/edges", best_row(["src", "dst"], ["first_seen", "attr_missing", "attr"], pick="min"))
    stream = stream_table(spark, source, OBSERVATION_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, number: int) -> None:
        firsts = first_sightings(batch)
        log = f"{emitted}/batch={number}"
        if read_or_none(spark, log) is None:
            # A replayed batch keeps the emissions it made the first time.
            existing = table.read(number, lambda rows: rows.join(firsts, ["src", "dst"], "left_semi"))
            fresh = firsts if existing is None else firsts.join(existing.select("src", "dst"), ["src", "dst"], "left_anti")
            write_version(fresh, log)
        table.add(firsts, number)

    run_to_end(stream, handle, f"{out_dir}/_progress")
    df = table.read()
    if df is None:
        return spark.createDataFrame([], "src bigint, dst bigint, first_seen timestamp, attr double")
    return df.select("src", "dst", "first_seen", "attr")
