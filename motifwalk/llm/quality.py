"""A quality classifier: a small byte-level convolutional network in numpy.

Bytes become vectors, learned filters run over them, and the maximum of each
filter over a chunk of text goes into one output. Overlapping chunks cover the
whole document; the mean of their outputs gives its probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motifwalk.llm import textbytes as tb

WIDTH, DIMS, FILTERS, STEP = 8, 8, 48, 2
CHUNK, HOP = 512, 448
TRAIN_DOCS, TRAIN_CHUNKS, EPOCHS, BATCH = 4000, 4, 12, 64
SCORE_SLICE = 1 << 17
PADDING = b"\0" * WIDTH

Model = dict[str, np.ndarray]


def chunks(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the chunks of padded texts, and the bounds of each text's chunks.

    The last chunk of a text ends with it, so chunks overlap and cover every byte.
    """
    lengths = np.diff(bounds)
    counts = 1 + np.maximum(0, -(-(lengths - CHUNK) // HOP))
    of = np.repeat(np.arange(len(lengths)), counts)
    cut = np.concatenate([[0], np.cumsum(counts)])
    nth = np.arange(len(of)) - cut[:-1][of]
    starts = bounds[:-1][of] + np.minimum(nth * HOP, np.maximum(0, lengths[of] - CHUNK))
    return starts, np.minimum(starts + CHUNK, bounds[1:][of]), cut


def strongest(model: Model, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The maximum of each filter over each chunk.

    Filters start at every second byte; those of a phase don't overlap, so each
    phase is one matrix product.
    """
    vectors = model["bytes"][data]
    best = np.full((len(starts), FILTERS), -np.inf, np.float32)
    for phase in range(0, WIDTH, STEP):
        rows = (len(data) - phase) // WIDTH
        if rows <= 0:
            continue
        out = vectors[phase : phase + rows * WIDTH].reshape(rows, WIDTH * DIMS) @ model["filters"]
        first, after = -(-(starts - phase) // WIDTH), (ends - phase) // WIDTH
        has = np.flatnonzero(first < after)
        if len(has):
            cuts = np.column_stack([first[has], np.minimum(after[has], rows)]).ravel()
            out = np.concatenate([out, out[-1:]])
            best[has] = np.maximum(best[has], np.maximum.reduceat(out, cuts)[::2])
    return best


def chunk_logits(model: Model, best: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One output for each chunk; a short one has had fewer places for a filter to match."""
    return np.maximum(best + model["shift"], 0) @ model["out"] + _missing(lengths) @ model["missing"] + model["base"]


def _missing(lengths: np.ndarray) -> np.ndarray:
    gone = 1 - np.minimum(lengths, CHUNK) / CHUNK
    return np.column_stack([gone, gone**4, gone**16]).astype(np.float32)


def probabilities(model: Model, texts: pa.Array) -> np.ndarray:
    """The probability of good quality for each text; null counts as empty."""
    raw = pa.large_binary()
    padded = pc.binary_join_element_wise(texts.cast(raw).fill_null(b""), pa.scalar(PADDING, raw), pa.scalar(b"", raw))
    data, bounds = tb.text_bytes(padded)
    found = [np.empty(0)]
    for _, _, own, cut in tb.slices(data, bounds, SCORE_SLICE):
        starts, ends, of = chunks(cut)
        total = np.add.reduceat(chunk_logits(model, strongest(model, own, starts, ends), ends - starts), of[:-1])
        found.append(1 / (1 + np.exp(-np.clip(total / np.diff(of), -30, 30))))
    return np.concatenate(found).astype(np.float64)


def train(texts: list[bytes], labels: np.ndarray, seed: int = 1) -> Model:
    """Fits the network to texts and labels 0 or 1; both labels weigh the same.

    Each epoch takes up to TRAIN_CHUNKS random chunks of each text, and shortens
    half of them so that short texts are judged as well. Without texts
    of both labels, every text gets the same probability.
    """
    rng = np.random.default_rng(seed)
    model = {
        "bytes": rng.normal(0, 0.5, (256, DIMS)).astype(np.float32),
        "filters": rng.normal(0, 0.2, (WIDTH * DIMS, FILTERS)).astype(np.float32),
        "shift": np.zeros(FILTERS, np.float32),
        "out": rng.normal(0, 0.2, FILTERS).astype(np.float32),
        "missing": np.zeros(3, np.float32),
        "base": np.zeros(1, np.float32),
    }
    share = float(labels.mean()) if len(labels) else 0.5
    if share in (0.0, 1.0) or not len(labels):
        model["out"][:] = 0
        model["base"][:] = 0.0 if not len(labels) else 4 * (2 * share - 1)
        return model
    data, bounds = tb.text_bytes(pa.array([t + PADDING for t in texts], pa.large_binary()))
    starts, ends, cut = chunks(bounds)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.items()}
    step = 0
    for _ in range(EPOCHS):
        picks = [rng.permutation(np.arange(a, b))[:TRAIN_CHUNKS] for a, b in zip(cut[:-1], cut[1:])]
        of = np.repeat(np.arange(len(picks)), [len(p) for p in picks])
        order = rng.permutation(len(of))
        picked = np.concatenate(picks)[order]
        weights = (np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / np.array([len(p) for p in picks]))[of[order]]
        for i in range(0, len(picked), BATCH):
            some = picked[i : i + BATCH]
            step += 1
            lengths = ends[some] - starts[some]
            short = np.maximum(np.minimum(lengths, 2 * WIDTH), (lengths * rng.random(len(some)) ** 3).astype(int))
            until = starts[some] + np.where(rng.random(len(some)) < 1 / 2, short, lengths)
            slopes = _slopes(model, data, starts[some], until, labels[of[order]][i : i + BATCH], weights[i : i + BATCH])
            for k, slope in slopes.items():
                mean, square = moments[k]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                rate = 0.005 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                model[k] -= (rate * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
    return model


def _slopes(model: Model, data, starts, ends, labels, weights) -> Model:
    """Gradients of the weighted log loss over one batch of chunks."""
    counts = np.maximum(0, (ends - starts - WIDTH) // STEP + 1)
    cut = np.concatenate([[0], np.cumsum(counts)])
    places = np.arange(cut[-1]) * STEP + np.repeat(starts - cut[:-1] * STEP, counts)
    windows = data[places[:, None] + np.arange(WIDTH)]
    inputs = model["bytes"][windows].reshape(len(places), -1)
    out = inputs @ model["filters"]
    top = np.array([a + out[a:b].argmax(0) for a, b in zip(cut[:-1], cut[1:])])
    best = np.take_along_axis(out, top, 0)
    active = np.maximum(best + model["shift"], 0)
    error = 1 / (1 + np.exp(-np.clip(chunk_logits(model, best, ends - starts), -30, 30))) - labels
    error = (error * weights / len(labels)).astype(np.float32)
    back = error[:, None] * model["out"] * (active > 0)
    filters = np.einsum("cfi,cf->if", inputs[top], back)
    into = np.einsum("cf,if->cfi", back, model["filters"]).reshape(-1, DIMS)
    vectors = np.zeros_like(model["bytes"])
    np.add.at(vectors, windows[top].ravel(), into)
    return {
        "bytes": vectors,
        "filters": filters,
        "shift": back.sum(0),
        "out": active.T @ error,
        "missing": _missing(ends - starts).T @ error,
        "base": error.sum(keepdims=True),
    }


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", most: int = TRAIN_DOCS) -> Model:
    """A model of ``labels`` (id, quality 0 or 1), learned on the driver.

    It sees at most ``most`` documents, half of them of each label, chosen by a
    hash of their ids. Labels that are null or belong to no document are left out.
    """
    ids = labels.select(F.col(f"`{id_column}`").alias("_labelled"), "quality").where("_labelled is not null")
    sample = None
    for quality in (0, 1):
        part = ids.where(F.col("quality") == quality).orderBy(F.xxhash64("_labelled"), "_labelled").limit(most // 2)
        sample = part if sample is None else sample.unionByName(part)
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit("")).cast("binary")
    texts = docs.select(F.col(f"`{id_column}`").alias("_id"), text.alias("_text"))
    rows = texts.join(F.broadcast(sample), F.col("_id") == F.col("_labelled")).select("_id", "_text", "quality")
    rows = sorted(map(tuple, rows.orderBy(F.xxhash64("_id"), "_id").limit(2 * most).collect()))
    return train([bytes(r[1]) for r in rows], np.array([r[2] for r in rows], np.float32))


def score(model: Model, text: Column) -> Column:
    """The probability from 0 to 1 that a text is of good quality, from the whole text alone."""

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(probabilities(model, texts))

    return F.arrow_udf(scores, "double")(text)
