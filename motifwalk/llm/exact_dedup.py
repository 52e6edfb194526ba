"""Finding documents with identical texts, however many copies a text has.

Copies are combined in three stages: within each input partition, then within
each of a few salts, then globally. So a text that fills a third of the corpus
reaches any later task only a few times. All stages group by the whole text;
the digest in front of it only makes comparing cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALTS = 16


def _texts(docs: DataFrame, id_column: str, text_column: str, *more: Column) -> DataFrame:
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    return docs.select(F.sha2(text, 256).alias("_digest"), text.alias("_text"), F.col(f"`{id_column}`").alias("_id"), *more)


def _combined(texts: DataFrame, best: str) -> DataFrame:
    """For each distinct text the greatest value of ``best`` and the number of rows."""
    return (
        texts.withColumn("_salt", F.spark_partition_id() % SALTS)
        .groupBy("_digest", "_text", "_salt")
        .agg(F.max(best).alias("_best"), F.count("*").alias("_size"))
        .groupBy("_digest", "_text")
        .agg(F.max("_best").alias("_best"), F.sum("_size").alias("_size"))
    )


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document the group of identical texts that it belongs to.

    Texts are equal when identical; null counts as empty. The row with the
    largest id stays; of rows that repeat an id and a text, one stays, and a null
    id only where the whole group has none.

    Returns a row for each row of docs: the id, keep_id (the id that stays),
    group_size, kept and text_sha256. Other columns of docs don't matter.
    """
    winners = _combined(_texts(docs, id_column, text_column), "_id").select(
        F.col("_digest").alias("_of"), F.col("_best").alias("keep_id"), F.col("_size").alias("group_size")
    )
    repeats = Window.partitionBy("_id", "_digest").orderBy("_digest")
    rows = _texts(docs, id_column, text_column).select("_id", "_digest").withColumn("_repeat", F.row_number().over(repeats))
    return rows.join(winners, F.col("_digest") == F.col("_of")).select(
        F.col("_id").alias(id_column),
        "keep_id",
        "group_size",
        (F.col("_id").eqNullSafe(F.col("keep_id")) & (F.col("_repeat") == 1)).alias("kept"),
        F.col("_digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of docs for each distinct text, with all its columns: the one with the largest id.

    Between rows that share text and id, the greatest in the other columns
    stays. Null texts count as empty and come back as empty.
    """
    others = [c for c in docs.columns if c not in (id_column, text_column)]
    row = F.struct(F.col(f"`{id_column}`"), *[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(others)])
    kept = _combined(_texts(docs, id_column, text_column, row.alias("_row")), "_row")
    names = {id_column: F.col(f"_best.`{id_column}`"), text_column: F.col("_text")}
    names |= {c: F.col(f"_best._{i}") for i, c in enumerate(others)}
    return kept.select(*[names[c].alias(c) for c in docs.columns])
