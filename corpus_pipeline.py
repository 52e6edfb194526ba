"""A corpus made ready for training, in five stages from documents to packed sequences.

Each stage takes the session, the documents that the stage before it kept and
the folder with the other tables. All but the last return documents with the
columns they got.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motifwalk.llm import exact_dedup, jaccard_join, mixing, packing, quality
from motifwalk.sources.tables import read_table, work_root


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones takes for good; null texts count as empty."""
    model = quality.fit(docs, read_table(spark, root, "labels"))
    return docs.where(quality.score(model, F.col("text")) >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_dedup.drop_copies(docs)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document for each group of similar ones: 80 % of their five-word shingles shared."""
    return jaccard_join.drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of all sources in the proportions of the mix; repeated ones as repeated rows."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of each piece of each document in the training sequences."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_similar_documents),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The result of all stages on the documents in a folder; each stage's rows are written to the session's shared folder."""
    docs, folder = read_table(spark, root, "documents"), f"{work_root(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
