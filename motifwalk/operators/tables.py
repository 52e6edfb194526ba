"""Tables that jobs keep in a folder: whole versions, and tables that grow by changes.

``write_version`` writes a table anew as ``v0000000001`` and so on; the latest
complete version counts.

A ``ChangeTable`` gets each batch as a folder of its own, ``c0000000001`` and so
on, and combines rows by key when it is read. So a batch writes in proportion to
its own rows, not to the table's. Once the changes hold as many bytes as the last
whole version, or there are very many, they are merged into a new one.

A stop in between leaves an incomplete folder that nobody reads and the next
attempt replaces. Batches are numbered: a batch that comes again after a failure
is not added twice, and the table can be read as it was before any batch. Nothing is
deleted here, so results that were read before stay readable; whoever owns the
folder may remove all before the latest whole version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_CHANGES = 100


def _complete(spark: SparkSession, path: str, kind: str) -> list[int]:
    """The numbers of the complete folders of a kind, in order."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{kind}*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(int(mark.getPath().getParent().getName()[1:]) for mark in found or ())


def _folder(path: str, kind: str, number: int) -> str:
    return f"{path}/{kind}{number:010d}"


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest version of the table at ``path``, or None before the first."""
    versions = _complete(spark, path, "v")
    return spark.read.parquet(_folder(path, "v", versions[-1])) if versions else None


def write_version(df: DataFrame, path: str) -> DataFrame:
    """df, written as the next version of the table at ``path``."""
    target = _folder(path, "v", max(_complete(df.sparkSession, path, "v"), default=0) + 1)
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)


def best_row(keys: list[str], order: list[str], pick: str = "max") -> Callable[[DataFrame], DataFrame]:
    """Keeps, per key, the row whose ``order`` columns are greatest (``'max'``) or least (``'min'``)."""

    def merge(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c not in order]
        best = (F.max if pick == "max" else F.min)(F.struct(*order, *values))
        return rows.groupBy(*keys).agg(best.alias("_w")).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order + values])

    return merge


def summed(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Adds up all other columns per key."""
    return lambda rows: rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])


class ChangeTable:
    """A table at ``path`` whose rows ``merge`` combines; merging merged rows again must change nothing."""

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.merge = spark, path, merge

    def _folders(self, before: int | None) -> list[str]:
        """The last whole version and the changes after it, of the batches numbered below ``before``."""
        counts = lambda number: before is None or number < before
        version = max(filter(counts, _complete(self.spark, self.path, "v")), default=0)
        changes = [n for n in _complete(self.spark, self.path, "c") if n > version and counts(n)]
        return [_folder(self.path, "v", version)] * bool(version) + [_folder(self.path, "c", n) for n in changes]

    def read(self, before: int | None = None, only: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame | None:
        """The table, or as it was before a batch; None if there was nothing.

        ``only`` may leave out rows by their key before they are merged.
        """
        folders = self._folders(before)
        if not folders:
            return None
        rows = self.spark.read.parquet(*folders)
        return self.merge(only(rows) if only else rows)

    def add(self, rows: DataFrame, number: int | None = None) -> None:
        """Add a batch; one whose number is there already was added before a restart and is left as it is."""
        changes, versions = (_complete(self.spark, self.path, kind) for kind in "cv")
        if number is None:
            number = max(changes + versions, default=0) + 1
        if number not in changes + versions:
            kind = "c" if versions or changes else "v"
            self.merge(rows).write.mode("overwrite").parquet(_folder(self.path, kind, number))
        version, *later = self._folders(None)
        if later and (len(later) > MOST_CHANGES or sum(map(self._bytes, later)) >= self._bytes(version)):
            self.read().write.mode("overwrite").parquet(_folder(self.path, "v", max(changes + versions + [number])))

    def _bytes(self, folder: str) -> int:
        place = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return place.getFileSystem(self.spark._jsc.hadoopConfiguration()).getContentSummary(place).getLength()
