"""Reading the input tables and finding a place to write results.

Tables are parquet files named ``<name>.parquet`` under one folder. Output
tables (ingested edges, quarantines, merged edge state, stream progress) go
under the session's checkpoint folder (``spark.checkpoint.dir``), which on a
cluster is shared storage every executor can reach. Where a session sets none,
they go under its warehouse folder (``spark.sql.warehouse.dir``), the other
location a cluster configures on shared storage.
"""

from __future__ import annotations

import hashlib
import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables: the session's checkpoint folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/motifwalk-checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


#: Spark then deletes a query's shuffle files when it ends, not when the driver happens to collect garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """df, computed once into the shared folder and read from there, so that Spark knows its size when it plans joins; its shuffle files go."""
    session = df.sparkSession
    path, before = f"{work_root(session)}/stored-{uuid4().hex}", session.conf.get(CLEANUP, "false")
    session.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        session.conf.set(CLEANUP, before)
    return session.read.schema(df.schema).parquet(path)


def stream_table(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a parquet table, whether it is one file or a folder of part files; a missing one is an error."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    status = place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if status.isFile():
        return reader.option("pathGlobFilter", place.getName()).parquet(os.path.dirname(path))
    return reader.parquet(path)


def output_path(spark: SparkSession, job: str, source: str) -> str:
    """Folder for ``job`` applied to ``source``; the same in every session, so that a job finds its earlier work."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    key = hashlib.md5(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared.rstrip('/')}/motifwalk/{job}/{key}"
