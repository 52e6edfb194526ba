"""Cutting lineage with files that every executor can read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from motifwalk.sources.tables import CLEANUP, stored, work_root

__all__ = ["stored", "written"]


def written(df: DataFrame) -> DataFrame:
    """df, computed once and kept in the session's checkpoint folder; its shuffle files go."""
    conf = df.sparkSession.conf
    work_root(df.sparkSession)
    before = conf.get(CLEANUP, "false")
    conf.set(CLEANUP, "true")
    try:
        return df.select("*").checkpoint(eager=True)
    finally:
        conf.set(CLEANUP, before)
