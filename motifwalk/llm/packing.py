"""Packing tokenised documents into sequences of a fixed length.

Only the number of pieces of each length matters for what fits together, so the
packing is found on that histogram, which has at most as many rows as a sequence
has tokens. It fills one sequence at a time by minimum bin slack: the longest
piece left, and of the others the combination that fills the rest best. A
combination is used as often as the pieces last. The pieces then look up their
places by their rank among pieces of the same length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motifwalk.llm.running_totals import hash_key, with_total_before
from motifwalk.llm.shared_storage import written

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKENIZER = "byte_bpe_50k.json"

_encoders: dict[str, Callable[[str], np.ndarray]] = {}


def _letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones themselves, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def encoder(definition: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, for the JSON definition of a tokenizer.

    A byte-level BPE whose ids follow the order of its merges is run by tiktoken,
    which gives the same ids several times faster; any other by tokenizers.
    """
    if definition not in _encoders:
        _encoders[definition] = _ranked(json.loads(definition)) or _general(definition)
    return _encoders[definition]


def _general(definition: str) -> Callable[[str], np.ndarray]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def _ranked(parts: dict) -> Callable[[str], np.ndarray] | None:
    import tiktoken

    model, before = parts["model"], parts.get("pre_tokenizer") or {}
    special = {t["content"]: t["id"] for t in parts.get("added_tokens", [])}
    plain = not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts.get("added_tokens", []))
    by_bytes = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
    if model.get("type") != "BPE" or not by_bytes or not plain or parts.get("normalizer") or model.get("ignore_merges"):
        return None
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    ids = [model["vocab"].get(a + b, -1) for a, b in merges]
    if ids != sorted(set(ids)) or min(ids, default=256) < 256:
        return None
    letters = _letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    encoding = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


def pieces(docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text", length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The documents as token ids, each with an end-of-document id, cut where longer than a sequence.

    All pieces of a long document but the first have the full length. Null texts
    count as empty. Columns: the id, piece (from 0), start (ids before it),
    length and ids_crc32 (of the ids as little-endian 32-bit numbers).
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition)
        for batch in batches:
            of, nth, starts, lengths, sums = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), END_OF_DOCUMENT).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % length + 1, len(ids) + 1, length)]
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    of.append(i)
                    nth.append(k)
                    starts.append(a)
                    lengths.append(b - a)
                    sums.append(zlib.crc32(ids[a:b]))
            columns = [batch.column(0).take(pa.array(of, pa.int64())), pa.array(nth, pa.int32())]
            columns += [pa.array(x, pa.int64()) for x in (starts, lengths, sums)]
            yield pa.RecordBatch.from_arrays(columns, [id_column, "piece", "start", "length", "ids_crc32"])

    schema = f"`{id_column}` {kind}, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col(f"`{id_column}`"), F.col(f"`{text_column}`").cast("string")).mapInArrow(cut, schema)


def fullest(room: int, counts: dict[int, int]) -> list[int]:
    """Lengths that together fill the room as far as the available ones can, long ones first.

    Bit i of a set says that some of the lengths so far sum up to i.
    """
    sums, steps, full = 1, [], (1 << (room + 1)) - 1
    for size in sorted((s for s in counts if s <= room), reverse=True):
        left, times = min(counts[size], room // size), 1
        while left:
            times = min(times, left)
            steps.append((sums, size, times))
            sums |= (sums << (size * times)) & full
            left, times = left - times, 2 * times
        if sums >> room & 1:
            break
    at, chosen = sums.bit_length() - 1, []
    for before, size, times in reversed(steps):
        if not before >> at & 1:
            at -= size * times
            chosen += [size] * times
    return chosen


def combinations(counts: dict[int, int], room: int) -> Iterator[tuple[dict[int, int], int]]:
    """Combinations of lengths that share a sequence, and how many sequences hold each; every piece is used once."""
    counts = dict(counts)
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        one = [longest, *fullest(room - longest, {s: n for s, n in counts.items() if n})]
        counts[longest] += 1
        needs = {s: one.count(s) for s in one}
        times = min(counts[s] // n for s, n in needs.items())
        for s, n in needs.items():
            counts[s] -= n * times
            if not counts[s]:
                del counts[s]
        yield needs, times


def places(counts: dict[int, int], room: int) -> dict[int, np.ndarray]:
    """For each length, rows of (first rank, first sequence, pieces in a sequence, offset of the first) by rank."""
    found: dict[int, list] = {s: [] for s in counts}
    used, sequence = dict.fromkeys(counts, 0), 0
    for needs, times in combinations(counts, room):
        offset = 0
        for size, n in needs.items():
            found[size].append((used[size], sequence, n, offset))
            used[size] += n * times
            offset += size * n
        sequence += times
    return {s: np.array(rows, np.int64) for s, rows in found.items()}


def pack(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document stands when all are packed into few sequences.

    Returns the columns of pieces() with sequence_id (from 0) and offset (tokens
    of the sequence before it, without gaps). Equal rows of docs are packed each.
    No documents give no rows.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    cut = written(pieces(docs, definition, id_column, text_column, length))
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    where, names = places(counts, length), [*cut.columns, "sequence_id", "offset"]
    named = cut.select(*[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(cut.columns)], F.lit(1).alias("_one"))
    ranked = with_total_before(named.withColumn("_key", hash_key("_0", "_1", "_4")), "_3", "_key", "_one", "_rank", [F.col("_0"), F.col("_1")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ranks = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            sequences, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                first, sequence, n, offset = where[int(size)][np.searchsorted(where[int(size)][:, 0], ranks[own], "right") - 1].T
                sequences[own] = sequence + (ranks[own] - first) // n
                offsets[own] = offset + (ranks[own] - first) % n * size
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequences), pa.array(offsets)], names)

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.select("_0", "_1", "_2", "_3", "_4", "_rank").mapInArrow(look_up, schema)


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
