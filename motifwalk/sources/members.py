"""Vertex attributes from the member export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motifwalk.functions.columns import normalise_handle, unicode_trim


def clean_members(members: DataFrame) -> DataFrame:
    """One row per id: handle trimmed and lower-cased, empty names null.

    Repeated rows of an id are exact copies, so any one of them serves.
    """
    name = unicode_trim(F.col("name"))
    return (
        members.dropDuplicates(["id"])
        .select(
            "id",
            normalise_handle(F.col("handle")).alias("handle"),
            F.when(name != "", name).alias("name"),
            "joined_at",
        )
    )
