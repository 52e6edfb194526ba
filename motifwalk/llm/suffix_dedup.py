"""Removing long byte strings that occur more than once in a corpus.

Matches are found by sorting suffixes as the difference-cover algorithm does,
to the depth that a match needs. Only the suffixes whose place in their
document falls into a difference cover are sorted at first (one in eleven): two
equal strings always have a sampled suffix at the same distance from their
starts. The other suffixes near a repeated one are merged in afterwards, and
neighbours in the sorted order are compared.

Names of suffix prefixes are Rabin-Karp hashes instead of ranks. A hash of a
longer prefix follows from prefix sums, so naming the names of the sample, which
the general algorithm does by recursion, takes no sort of its own here.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from motifwalk.llm import fingerprints as fp
from motifwalk.llm import textbytes as tb

MATCH_BYTES = 400
#: Difference covers by period: the differences of their members give every number modulo the period.
COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    133: (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109),
}
CUT_BYTES, CUT_MASK = 16, 31


class Suffixes:
    """The suffixes of a block's documents, and what earlier steps found out about them."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, length: int, heard: dict[int, np.ndarray]):
        self.data, self.bounds, self.length, self.heard = data, bounds, length, heard
        self.hashes = tb.prefix_hashes(data, tb.BYTE_VALUE)
        self.period = max(v for v in COVERS if 2 * v <= length or v == 1)

    def names(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return tb.byte_range_hashes(self.data, self.hashes, starts, ends)

    def sample(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sampled suffixes, their documents and the names of what they share with any match."""
        depth = self.length - self.period + 1
        longest = int(np.diff(self.bounds).max(initial=0))
        places = np.flatnonzero(np.isin(np.arange(longest) % self.period, COVERS[self.period]))
        counts = np.searchsorted(places, np.diff(self.bounds) - depth, "right")
        of = np.repeat(np.arange(len(counts)), counts)
        starts = places[np.arange(len(of)) - (np.cumsum(counts) - counts)[of]] + self.bounds[of]
        return starts, of, self.names(starts, starts + depth)

    def segments(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of suffixes that may begin a match, cut where the text itself says, and the names of all they span.

        The same text is cut at the same places wherever it stands.
        """
        starts, of, names = self.sample()
        again = fp.repeated(names, self.heard.get(0))
        starts, of = starts[again], of[again]
        first = np.maximum(starts - self.period + 1, self.bounds[of])
        after = np.minimum(starts, self.bounds[of + 1] - self.length) + 1
        some = first < after
        first, after, of = first[some], after[some], of[some]
        opens = np.ones(len(first) + 1, bool)
        opens[1:-1] = (first[1:] > after[:-1]) | (of[1:] != of[:-1])
        run, run_end = first[opens[:-1]], after[opens[1:]]
        inside = tb.positions(run, run_end)
        cuts = self.names(inside, inside + min(CUT_BYTES, self.length)) & np.uint64(CUT_MASK) == 0
        starts = np.union1d(run, inside[cuts])
        ends = np.minimum(np.append(starts[1:], len(self.data)), run_end[np.searchsorted(run, starts, "right") - 1])
        return starts, ends, self.names(starts, ends - 1 + self.length)

    def remaining(self) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes known to begin a match, and those to merge: of equal segments the first, and all others."""
        starts, ends, names = self.segments()
        if not len(names):
            return starts, starts
        _, first, inverse, times = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
        elsewhere = self.heard[1][inverse]
        known = (times[inverse] > 1) | (elsewhere > fp.ALONE)
        speaks = ~known | ((first[inverse] == np.arange(len(names))) & (elsewhere != fp.LATER))
        return tb.positions(starts[known], ends[known]), tb.positions(starts[speaks], ends[speaks])

    def removed(self) -> np.ndarray:
        """Which bytes a repeated string covers."""
        known, merged = self.remaining()
        again = merged[fp.repeated(self.names(merged, merged + self.length), self.heard.get(2))]
        return tb.covered(np.union1d(known, again), self.length, len(self.data))


def remove_repeated_strings(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = MATCH_BYTES
) -> DataFrame:
    """Each document without the bytes that a repeated string of ``length`` bytes covers.

    Texts are taken as UTF-8 bytes. A string is repeated if it also starts
    anywhere else, in the same document too; overlapping ones count. Strings
    never cross documents and are judged on the input.

    Returns a row for each row of docs: the id, n_bytes, n_removed, removed (the
    maximal removed runs as first byte and byte after the last) and kept, the
    remaining bytes, which may begin or end inside a character. Null and empty
    texts have no bytes; null ids are handled like others; documents shorter than
    ``length`` stay whole. Other columns of docs don't matter.
    """

    def sampled(data, bounds, heard):
        return np.unique(Suffixes(data, bounds, length, heard).sample()[2])

    def spanned(data, bounds, heard):
        return np.unique(Suffixes(data, bounds, length, heard).segments()[2])

    def merged(data, bounds, heard):
        suffixes = Suffixes(data, bounds, length, heard)
        starts = suffixes.remaining()[1]
        return np.unique(suffixes.names(starts, starts + length))

    def rows_of(ids, data, bounds, heard):
        gone = Suffixes(data, bounds, length, heard).removed()
        first, after, cut = tb.runs(gone, bounds)
        base = np.repeat(bounds[:-1], np.diff(cut))
        spans = pa.StructArray.from_arrays([pa.array(first - base), pa.array(after - base)], ["first", "after"])
        lost = np.concatenate([[0], np.cumsum(after - first)])[cut]
        columns = [
            ids,
            pa.array(np.diff(bounds)),
            pa.array(np.diff(lost)),
            pa.ListArray.from_arrays(pa.array(cut.astype(np.int32)), spans),
            tb.strings(data[~gone], bounds - lost, pa.binary()),
        ]
        return pa.table(columns, names=[id_column, "n_bytes", "n_removed", "removed", "kept"])

    blocks = fp.in_blocks(docs, id_column, text_column)
    answers = fp.exchange(blocks, sampled, step=0, narrow=True)
    answers = answers.unionByName(fp.exchange(blocks, spanned, step=1, answers=answers, fewer=8))
    answers = answers.unionByName(fp.exchange(blocks, merged, step=2, answers=answers))
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, n_bytes long, n_removed long, removed array<struct<first:long,after:long>>, kept binary"
    return fp.finish(blocks, answers, rows_of, schema)
