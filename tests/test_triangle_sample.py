import random
from datetime import datetime, timedelta
from statistics import fmean, pstdev

import pytest
from conftest import edges_df

from motifwalk.operators.exact import triangle_total
from motifwalk.streaming.edge_dedupe import OBSERVATION_SCHEMA
from motifwalk.streaming.triangle_sample import stream_triangle_estimate

RNG = random.Random(6)
PAIRS = [(RNG.randrange(25), RNG.randrange(25)) for _ in range(260)]


def write(spark, pairs, folder, name):
    rows = [(a, b, 1.0, datetime(2026, 1, 1) + timedelta(minutes=i)) for i, (a, b) in enumerate(pairs)]
    spark.createDataFrame(rows, OBSERVATION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_same_sample_whatever_the_batches(spark, tmp_path):
    """One batch, and several with repeats, reversed edges and a restart in between."""
    write(spark, PAIRS, tmp_path, "whole")
    whole = rows(stream_triangle_estimate(spark, f"{tmp_path}/whole", f"{tmp_path}/one", 60, 200))
    for part in (PAIRS[130:], [(b, a) for a, b in PAIRS[:200]], PAIRS[50:], PAIRS[::-1]):
        write(spark, part, tmp_path, "parts")
        parts = rows(stream_triangle_estimate(spark, f"{tmp_path}/parts", f"{tmp_path}/many", 60, 200, max_files_per_trigger=1))
    assert parts == whole and {kept for _, kept, _ in whole} == {60}
    exact = triangle_total(edges_df(spark, PAIRS)).first().triangles
    found = [estimate for _, _, estimate in whole]
    assert abs(fmean(found) - exact) < 4 * pstdev(found) / len(found) ** 0.5


def test_exact_while_all_edges_fit(spark, tmp_path):
    write(spark, PAIRS, tmp_path, "whole")
    n_edges = len({frozenset(e) for e in PAIRS if e[0] != e[1]})
    exact = triangle_total(edges_df(spark, PAIRS)).first().triangles
    assert rows(stream_triangle_estimate(spark, f"{tmp_path}/whole", f"{tmp_path}/out", n_edges, 2)) == [(t, n_edges, exact) for t in (0, 1)]


def test_too_small(spark, tmp_path):
    with pytest.raises(ValueError):
        stream_triangle_estimate(spark, f"{tmp_path}/none", f"{tmp_path}/out", 2)
