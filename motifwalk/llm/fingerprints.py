"""Finding out which 64-bit fingerprints occur more than once in a whole corpus.

Texts are dealt into blocks. Each block sends its distinct fingerprints, sorted
and cut into packets by value range; all packets of a range meet in one task,
which answers each packet with one byte for each fingerprint. A block then reads
its answers in the order in which it sent. So a fingerprint costs 8 bytes of
shuffle (4 where it only preselects) and no row of its own, a fingerprint that
occurs in a third of all rows is sent once for each block, and texts are shuffled
once, by block, however many exchanges follow.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motifwalk.llm.textbytes import strings, text_bytes

ALONE, FIRST, LATER = 0, 1, 2


def in_blocks(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Columns _id, _text (null: empty) and _block; twice as many blocks as shuffle partitions."""
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    return dealt(docs.select(F.col(f"`{id_column}`").alias("_id"), text.alias("_text")), "_id", "_text")


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows with _id and _text, dealt into blocks by some of their columns."""
    return rows.withColumn("_block", F.pmod(F.xxhash64(*keys), F.lit(2 * _partitions(rows))))


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def texts_of(table: pa.Table) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray]:
    """Ids and text bytes of a block, in an order that doesn't depend on how its rows arrived."""
    table = table.select(["_id", "_text"]).sort_by([("_id", "ascending"), ("_text", "ascending")])
    return table["_id"], *text_bytes(table["_text"])


def packets(prints: np.ndarray, block: int, ranges: int, step: int, narrow: bool) -> pa.Table:
    """A row for each value range with fingerprints; prints are sorted and distinct."""
    of = ((prints >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(of, prepend=np.uint64(ranges)))
    bounds = np.append(starts, len(prints))
    width = 4 if narrow else 8
    raw = (prints.astype(np.uint32) if narrow else prints).view(np.uint8)
    n = len(starts)
    return pa.table(
        {
            "_block": pa.array(np.full(n, block, np.int64)),
            "_range": pa.array(of[starts].astype(np.int64)),
            "_step": pa.array(np.full(n, step, np.int32)),
            "_prints": strings(raw, bounds * width, pa.binary()),
        }
    )


PACKETS = "_block long, _range long, _step int, _prints binary"


def exchange(
    blocks: DataFrame, prints_of: Callable, step: int = 0, answers: DataFrame | None = None, narrow: bool = False, fewer: int = 1
) -> DataFrame:
    """Answers to the fingerprints that prints_of(data, bounds, heard) makes of each block.

    prints_of returns them sorted and distinct; heard holds the answers of
    earlier steps by step. narrow compares 32 bits and the value range only: for
    preselection, where a chance match costs work but no wrong result. There are
    as many value ranges as shuffle partitions, or so many times ``fewer`` where a
    block sends little. The answers are dealt by block here, so that all later
    steps read the same shuffle files.
    """
    partitions = _partitions(blocks)
    ranges = max(1, partitions // fewer)

    def send(key: tuple, table: pa.Table, replies: pa.Table | None = None) -> pa.Table:
        _, data, bounds = texts_of(table)
        return packets(prints_of(data, bounds, heard(replies)), key[0].as_py(), ranges, step, narrow)

    def count(table: pa.Table) -> pa.Table:
        table = table.sort_by("_block")
        raw, bounds = text_bytes(table["_prints"])
        width = np.uint32 if narrow else np.uint64
        _, first, inverse, times = np.unique(raw.view(width), return_index=True, return_inverse=True, return_counts=True)
        answer = np.where(times[inverse] > 1, LATER, ALONE).astype(np.uint8)
        answer[first[times > 1]] = FIRST
        return table.set_column(3, "_prints", strings(answer, bounds // np.dtype(width).itemsize, pa.binary()))

    if answers is None:
        sent = blocks.groupBy("_block").applyInArrow(lambda key, table: send(key, table), PACKETS)
    else:
        sent = blocks.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(send_after(send), PACKETS)
    return sent.groupBy("_range").applyInArrow(count, PACKETS).repartition(partitions, "_block")


def send_after(send: Callable) -> Callable:
    """The form cogroup() asks for; a block without texts sends nothing."""
    return lambda key, table, replies: send(key, table, replies)


def heard(replies: pa.Table | None) -> dict[int, np.ndarray]:
    """The answers a block got, by step, in the order in which it sent its fingerprints."""
    if replies is None or not len(replies):
        return {}
    replies = replies.sort_by([("_step", "ascending"), ("_range", "ascending")])
    raw, bounds = text_bytes(replies["_prints"])
    steps = replies["_step"].to_numpy()
    return {int(k): raw[bounds[np.searchsorted(steps, k)] : bounds[np.searchsorted(steps, k, "right")]] for k in np.unique(steps)}


def finish(blocks: DataFrame, answers: DataFrame, rows_of: Callable, schema: str) -> DataFrame:
    """The rows that rows_of(ids, data, bounds, heard) makes of each block and its answers."""

    def close(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        return rows_of(*texts_of(table), heard(replies))

    return blocks.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(close, schema)


def repeated(prints: np.ndarray, answers: np.ndarray | None) -> np.ndarray:
    """For each fingerprint of a block, repeats included: does it occur twice in the corpus?"""
    if not len(prints):
        return np.zeros(0, bool)
    _, inverse, times = np.unique(prints, return_inverse=True, return_counts=True)
    return ((times > 1) | (answers > ALONE))[inverse]
