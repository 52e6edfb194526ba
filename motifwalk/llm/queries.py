"""The operators of this package over the tables in a folder.

Each function takes the session and the folder with the tables ``documents``,
``pages``, ``embeddings`` and ``labels``, and returns a row for each input row
(searches and scans: for each hit). Texts come back as digests and lengths; the
operators themselves return them whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motifwalk.llm import (
    exact_dedup,
    html_extraction,
    jaccard_join,
    largest_products,
    license_scan,
    mixing,
    nearest_neighbours,
    packing,
    quality,
    substring_dedup,
    suffix_dedup,
)
from motifwalk.sources.tables import read_table


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without repeated passages of 35 words and more."""
    rest = substring_dedup.remove_repeated_passages(read_table(spark, root, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return html_extraction.extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of identical texts of each document, and the row of it that stays."""
    return exact_dedup.copy_groups(read_table(spark, root, "documents"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of each document under links of 85 % similarity between sets of four-word shingles."""
    return jaccard_join.link_similar(read_table(spark, root, "documents"), words=4, percent=85)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The license notices in all documents."""
    return license_scan.scan_licenses(read_table(spark, root, "documents"))


def repeated_string_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without repeated strings of 400 bytes and more."""
    rest = suffix_dedup.remove_repeated_strings(read_table(spark, root, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return nearest_neighbours.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of each piece of each document in sequences of 2048 tokens."""
    return packing.pack(read_table(spark, root, "documents"), packing.default_tokenizer())


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mix = mixing.mix_words(read_table(spark, root, "documents"))
    return mix.select("doc_id", "source", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of each document, learned from two thirds of the labelled ones.

    The others, whose ids' CRC-32 leaves 1 when divided by 3, are held out for
    measuring how well the scores do.
    """
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = quality.fit(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def largest_whole_products(spark: SparkSession, root: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector, with components in whole 64ths."""
    table = read_table(spark, root, "embeddings")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    hits = largest_products.largest_products(table.select("vec_id", _finite_or_null("embedding", whole)), F.col("vec_id") % 20 == 0)
    return hits.withColumn("score", F.floor("score"))


def _finite_or_null(column: str, value):
    """value where all components of a vector are numbers; rounding would hide that some are not."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, value).alias(column)
