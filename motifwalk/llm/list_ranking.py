"""Running totals along a linked list whose items lie anywhere in the cluster.

Each round takes out about a quarter of the items: every item and round has a
random bit, and an item with a one leaves where the item before it has a zero,
which then stands for both. What is left in the end is added up in one task. Then
the items come back in reverse order, each behind the item that stood for it.
All rounds together handle about four times as many rows as the list has.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motifwalk.llm.shared_storage import stored

#: The most items that one task adds up.
LAST_ROWS = 50_000


def _walk(values: list[str]):
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = {}
        for batch in batches:
            items, following, *amounts = (column.to_pylist() for column in batch.columns)
            rows |= {item: (after, own) for item, after, own in zip(items, following, zip(*amounts))}
        found = []
        for item in rows.keys() - {after for after, _ in rows.values()}:
            total = (0,) * len(values)
            while item in rows:
                found.append((item, *total))
                item, own = rows[item]
                total = tuple(map(int.__add__, total, own))
        columns = zip(*found) if found else [()] * (1 + len(values))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", *values])

    return walk


def totals_before(links: DataFrame, values: list[str], last_rows: int = LAST_ROWS) -> DataFrame:
    """For each item the sums of the whole-number columns ``values`` over all items before it.

    ``links`` has the columns item and next (both long; null after the last
    item). It may hold several lists, which are added up apart.
    """
    links, gone = stored(links.select("item", "next", *[F.col(v).cast("long").alias(v) for v in values])), []
    own = [F.col(f"before.{v}") for v in values]
    while links.count() > last_rows:
        turn = F.lit(len(gone))
        one = lambda item: F.xxhash64(item, turn).bitwiseAND(1) == 1
        takes = ~one(F.col("item")) & F.col("next").isNotNull() & one(F.col("next"))
        takers = links.where(takes).select(F.col("next").alias("taken"), F.struct("item", *values).alias("before"))
        pairs = stored(links.where(one(F.col("item"))).join(takers, F.col("item") == F.col("taken"), "left").drop("taken"))
        merged = pairs.where("before IS NOT NULL").select("before.item", "next", *[(F.col(v) + b).alias(v) for v, b in zip(values, own)])
        left = pairs.where("before IS NULL").drop("before")
        gone.append(pairs.where("before IS NOT NULL").select("item", F.col("before.item").alias("after"), *[b.alias(f"_{v}") for v, b in zip(values, own)]))
        links = stored(links.where(~one(F.col("item")) & ~takes).unionByName(left).unionByName(merged))
    schema = ", ".join(f"{name} long" for name in ["item", *values])
    totals = links.repartition(1).mapInArrow(_walk(values), schema)
    for items in reversed(gone):
        totals = stored(totals)
        ahead = totals.withColumnRenamed("item", "after")
        back = items.join(ahead, "after").select("item", *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])
        totals = totals.unionByName(back)
    return totals
