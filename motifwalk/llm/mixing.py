"""Mixing the sources of a corpus to target weights.

Each document gets a hash-random key. Within a source, documents are taken in
the order of their keys until the source's budget of words is used up; a source
whose budget exceeds its size is taken whole first, and again from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motifwalk.llm.running_totals import hash_key, with_total_before
from motifwalk.llm.shared_storage import written

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_EPOCHS = 2


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST_EPOCHS) -> DataFrame:
    """Columns source, source_size and target, from documents with source and size.

    Sources in code point order, null last, get the weights in turn. Together
    they share ``share`` times all words by weight; what would take a source
    beyond ``most`` times its size goes to the others by weight. The windows here
    run over one row for each source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(turn - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("_weight", weight)
    by_fill = Window.orderBy(F.col("source_size") / F.col("_weight"), F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy()
    full = F.coalesce(F.sum("source_size").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    open_weight = F.sum("_weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    # The level at which the sources from this one on would share what fuller ones leave.
    level = (F.sum("source_size").over(everywhere) * share - full) / open_weight
    sources = sources.withColumn("_level", level)
    holds = F.col("source_size") * most >= F.col("_level") * F.col("_weight")
    common = F.coalesce(F.max(F.when(holds, F.col("_level"))).over(everywhere), F.lit(float("inf")))
    return sources.withColumn("_common", common).select(
        "source",
        "source_size",
        F.least(F.col("source_size") * F.lit(float(most)), F.col("_common") * F.col("_weight")).alias("target"),
    )


def _keyed(docs: DataFrame, id_column: str, text_column: str, source_column: str, seed: int) -> DataFrame:
    size = F.coalesce(F.regexp_count(F.col(f"`{text_column}`"), F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(
        F.col(f"`{id_column}`").alias("_id"),
        F.col(f"`{source_column}`").alias("source"),
        size.alias("size"),
        _key(id_column, seed).alias("_key"),
    )


def _key(id_column: str, seed: int):
    return hash_key(F.col(f"`{id_column}`"), F.lit(seed))


def mix_words(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 7,
    **mix,
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns a row for each row of docs: the id, source, size (words of the text;
    null: 0), source_size, target (of the source), taken, and epochs, the number
    of times that the source is taken whole. The document at which a budget ends
    is taken in part, so the words taken of a source are its target, rounded.
    The same documents and seed give the same mix. A null source is a source.
    """
    return _taken(docs, id_column, text_column, source_column, seed, **mix).drop("_key")


def _taken(docs, id_column, text_column, source_column, seed, **mix) -> DataFrame:
    sizes = written(_keyed(docs, id_column, text_column, source_column, seed))
    targets = source_targets(sizes, **mix).withColumnRenamed("source", "_source")
    rows = with_total_before(sizes, "source", "_key", "size", "_before", [F.col("_id"), F.col("size")])
    budget = F.floor(F.col("target") + 0.5)
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = F.greatest(F.lit(0), F.least(F.col("size"), budget - F.col("epochs") * F.col("source_size") - F.col("_before")))
    return (
        rows.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("epochs", epochs)
        .withColumn("taken", F.col("epochs") * F.col("size") + rest)
        .select(F.col("_id").alias(id_column), "source", "size", "source_size", "target", "taken", "epochs", "_key")
    )


def mix_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 7,
    **mix,
) -> DataFrame:
    """The documents of the mix, whole, with the columns of docs; repeated ones as repeated rows.

    The document at which a source's budget ends is in if at least half of it
    fits. Documents without words are taken like their neighbours in the order.
    """
    taken = _taken(docs, id_column, text_column, source_column, seed, **mix)
    rest = F.col("taken") - F.col("epochs") * F.col("size")
    last = F.max(F.when((rest > 0) & (2 * rest >= F.col("size")), F.col("_key")))
    cuts = taken.groupBy("source").agg(F.max("epochs").alias("_epochs"), last.alias("_last"))
    cuts = cuts.withColumnRenamed("source", "_source")
    # As one column, the documents can't have names in common with what they are joined to.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(F.col(f"`{source_column}`").alias("source"), _key(id_column, seed).alias("key"), row)
    again = F.coalesce((F.col("key") <= F.col("_last")).cast("int"), F.lit(0))
    copies = F.array_repeat(F.lit(0), F.col("_epochs").cast("int") + again)
    return rows.join(cuts, F.col("source").eqNullSafe(F.col("_source"))).select("row", F.explode(copies)).select("row.*")
