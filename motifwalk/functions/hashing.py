"""Reproducible randomness for sampling and walks.

Every random choice is a hash of the row that makes it, never a call to
``rand``: ``walk_hash(seed, trial, start, slot)`` is the first 15 hex digits
(60 bits) of the MD5 of the text ``"seed|trial|start|slot"``. Because the value
depends only on the row, a retried task, a recomputed stage or a different
partitioning draws exactly the same walks, and any SQL engine with ``md5`` can
replay an estimate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60
HASH_RANGE = 1 << HASH_BITS


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def walk_hash(seed, trial, start, slot) -> Column:
    """60-bit hash of ``seed|trial|start|slot`` as a non-negative bigint."""
    text = F.concat_ws("|", *[_as_col(v).cast("string") for v in (seed, trial, start, slot)])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def sample_threshold(fraction: float) -> int:
    """Integer cut-off: a start is kept when its slot-0 hash is below it.

    ``fraction`` must lie in [0, 1]. Scaling a double by a power of two is
    exact, so ``int`` gives the floor of ``fraction * 2**60`` exactly.
    """
    if fraction is None or not (0.0 <= float(fraction) <= 1.0):
        raise ValueError(f"fraction must lie in [0, 1], got {fraction!r}")
    return int(float(fraction) * HASH_RANGE)


def start_kept(seed, trial, start, fraction: float) -> Column:
    """Boolean column: does ``start`` begin a walk in ``trial``?"""
    threshold = sample_threshold(fraction)
    if threshold >= HASH_RANGE:
        return F.lit(True)
    if threshold <= 0:
        return F.lit(False)
    return walk_hash(seed, trial, start, 0) < F.lit(threshold)
