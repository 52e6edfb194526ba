"""Removing passages that occur more than once in a corpus.

Every window of a fixed number of words gets a Rabin-Karp hash; the hashes of
the whole corpus are counted, and the repeated windows of a document merge into
maximal intervals of words to remove.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from motifwalk.llm import fingerprints as fp
from motifwalk.llm import textbytes as tb

WINDOW_WORDS = 35


def window_hashes(data: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all whole windows of the texts, in text order."""
    found = [np.empty(0, np.uint64)]
    for _, _, own, cut in tb.slices(data, bounds):
        starts, ends, words = tb.word_spans(own, cut)
        windows = tb.whole_windows(words, length)
        found.append(tb.range_hashes(tb.prefix_hashes(tb.word_hashes(own, starts, ends)), windows, windows + length))
    return np.concatenate(found)


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """Each document without the words that a repeated window covers.

    A window is ``window`` consecutive words of one document, and repeated if
    the same words start anywhere else, in the same document too. Windows are
    judged on the input, so all copies of a passage go.

    Returns a row for each row of docs: the id, n_words, n_removed, removed (the
    maximal intervals of removed words, as numbers of the first word and of the
    word after the last) and kept_text, the other words joined by one space.
    Null and empty texts have no words; rows with a null id are handled like any
    other; documents shorter than a window stay as they are. Other columns of
    docs don't matter.
    """

    def prints_of(data, bounds, heard):
        return np.unique(window_hashes(data, bounds, window))

    def rows_of(ids, data, bounds, heard):
        again = fp.repeated(window_hashes(data, bounds, window), heard.get(0))
        parts, at = [], 0
        for first, after, own, cut in tb.slices(data, bounds):
            starts, ends, words = tb.word_spans(own, cut)
            windows = tb.whole_windows(words, window)
            gone = tb.covered(windows[again[at : at + len(windows)]], window, len(starts))
            at += len(windows)
            parts.append(_rows(ids.slice(first, after - first), own, cut, starts, ends, words, gone))
        return pa.concat_tables(parts)

    blocks = fp.in_blocks(docs, id_column, text_column)
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, n_words long, n_removed long, removed array<struct<first:int,after:int>>, kept_text string"

    def named(*args):
        return rows_of(*args).rename_columns([id_column, "n_words", "n_removed", "removed", "kept_text"])

    return fp.finish(blocks, fp.exchange(blocks, prints_of), named, schema)


def _rows(ids, data, bounds, starts, ends, words, gone) -> pa.Table:
    kept = np.flatnonzero(~gone)
    of = np.searchsorted(kept, words)
    # A kept word takes the byte behind it as its space, unless it is the last one of its text.
    inner = np.ones(len(kept), bool)
    inner[of[1:][of[:-1] < of[1:]] - 1] = False
    spaced = np.where(tb.WORD_BYTE[data], data, np.uint8(32))
    change = np.zeros(len(data) + 2, np.int32)
    change[starts[kept]] += 1
    np.subtract.at(change, ends[kept] + inner, 1)
    inside = np.cumsum(change[: len(data)]) > 0
    out_bounds = np.concatenate([[0], np.cumsum(inside)])[bounds]
    first, after, cut = tb.runs(gone, words)
    base = np.repeat(words[:-1], np.diff(cut))
    spans = pa.StructArray.from_arrays(
        [pa.array((first - base).astype(np.int32)), pa.array((after - base).astype(np.int32))], ["first", "after"]
    )
    return pa.table(
        {
            "id": ids,
            "n_words": np.diff(words).astype(np.int64),
            "n_removed": np.diff(np.concatenate([[0], np.cumsum(gone)])[words]).astype(np.int64),
            "removed": pa.ListArray.from_arrays(pa.array(cut.astype(np.int32)), spans),
            "kept_text": tb.strings(spaced[inside], out_bounds),
        }
    )
