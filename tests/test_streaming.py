import os
import random

import duckdb
from conftest import bag
from motifwalk.operators.tables import ChangeTable, best_row, summed
from motifwalk.streaming.edge_dedupe import stream_dedupe_edges
from motifwalk.streaming.live_triangles import stream_triangle_counts


def split_into_files(src_file, folder, n_files, order):
    """Write the rows of a parquet file as ``n_files`` parquet files, in ``order``."""
    os.makedirs(folder, exist_ok=True)
    con = duckdb.connect()
    rows = con.sql(f"select count(*) from '{src_file}'").fetchall()[0][0]
    size = rows // n_files + 1
    for i in range(n_files):
        con.sql(
            f"copy (select * from '{src_file}' order by {order} limit {size} offset {i * size}) "
            f"to '{folder}/part-{i:03d}.parquet' (format parquet)"
        )


def test_stream_dedupe_keeps_earliest_sighting(spark, sf001, tmp_path):
    links = os.path.join(sf001, "links.parquet")
    src = str(tmp_path / "links")
    split_into_files(links, src, 4, "seen_at desc")
    out = stream_dedupe_edges(spark, src, str(tmp_path / "dedupe"), max_files_per_trigger=1)
    con = duckdb.connect()
    con.execute("set TimeZone='UTC'")
    exp = con.sql(
        f"with l as (select * from '{links}'), f as (select src, dst, min(seen_at) m from l group by 1, 2) "
        "select f.src, f.dst, f.m, min(l.attr) from f join l on l.src = f.src and l.dst = f.dst and l.seen_at = f.m "
        "group by 1, 2, 3"
    ).fetchall()
    assert bag(out.collect()) == bag(exp)


def as_part_files(root, folder, name):
    """A folder with the table ``name`` as several part files, as jobs on a cluster write it."""
    split_into_files(os.path.join(root, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"), 3, "all")


def test_a_write_that_broke_off_loses_nothing(spark, tmp_path):
    table = ChangeTable(spark, str(tmp_path / "table"), best_row(["k"], ["t"]))
    rows = spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], "k int, t int, v string")
    table.add(rows)
    earlier = table.read()
    # Made-up incomplete folders: their writer stopped before the mark of success.
    os.makedirs(f"{table.path}/c0000000002")
    os.makedirs(f"{table.path}/v0000000002")
    table.add(spark.createDataFrame([(2, 2, "c"), (3, 1, "d")], rows.schema))
    assert bag(table.read().collect()) == bag([(1, 1, "a"), (2, 2, "c"), (3, 1, "d")])
    assert bag(earlier.collect()) == bag(rows.collect())


def folder_bytes(folder):
    return sum(os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder) if f.endswith(".parquet"))


def test_small_batches_write_little_and_count_once(spark, tmp_path):
    table = ChangeTable(spark, str(tmp_path / "table"), summed(["k"]))
    table.add(spark.range(100_000).selectExpr("id AS k", "1L AS n"), 1)
    for number in (2, 3, 3, 2):  # the last two come again
        table.add(spark.createDataFrame([(5, number)], "k long, n long"), number)
    folders = {f: folder_bytes(f"{table.path}/{f}") for f in os.listdir(table.path)}
    assert sorted(folders) == ["c0000000002", "c0000000003", "v0000000001"]
    assert folders["c0000000002"] * 100 < folders["v0000000001"]
    only = lambda rows: rows.where("k = 5")
    assert [table.read(before, only).first().n for before in (2, 3, 4, None)] == [1, 3, 6, 6]
    assert table.read(1) is None and table.read().count() == 100_000
    # Changes as large as the table are merged into it.
    table.add(spark.range(100_000).selectExpr("id AS k", "1L AS n"), 4)
    assert "v0000000004" in os.listdir(table.path) and table.read(None, only).first().n == 7 == table.read(5, only).first().n


def triangles_at_vertices(links):
    """By brute force, for the vertices of directed links."""
    near = {v: set() for link in links for v in link}
    for a, b in links:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    return {v: sum(len(near[v] & near[w]) for w in near[v]) // 2 for v in near}


def test_live_triangles_after_every_batch(spark, tmp_path):
    """Made-up events in a small dense graph, some late, delivered twice or of no known kind."""
    rng, source, events = random.Random(4), tmp_path / "feed", []
    for i in range(600):
        op = rng.choice(["add", " ADD", "add", "remove", "Remove ", "upsert", None])
        events.append((i, rng.randrange(12), rng.randrange(12), op, rng.randrange(500)))
    schema, seen = "event_id long, src long, dst long, op string, at long", []
    for part in range(4):
        new = events[part * 150 : part * 150 + 150] + rng.sample(seen, min(len(seen), 20))
        seen += new
        feed = spark.createDataFrame(new, schema).selectExpr("event_id", "src", "dst", "op", "1.0D attr", "timestamp_seconds(at) event_time", "timestamp_seconds(at) ingest_time")
        feed.coalesce(1).write.mode("append").parquet(str(source))
        got = stream_triangle_counts(spark, str(source), str(tmp_path / "out"), max_files_per_trigger=1)
        last = {}
        for i, a, b, op, at in seen:
            if (op or "").strip().lower() in ("add", "remove"):
                last[a, b] = max(last.get((a, b), (-1,)), (at, i, op.strip().lower()))
        assert {r.id: r.triangles for r in got.collect()} == triangles_at_vertices([e for e, (_, _, op) in last.items() if op == "add"])
