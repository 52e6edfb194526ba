"""Page text extraction and vector search, on small inputs made up for the tests."""

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from motifwalk.llm import html_extraction, nearest_neighbours

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li>menu</ul></nav><div id="cookie-notice">We use cookies</div>
<article class="post comments-open"><header><h1>Title &amp; more</h1></header><p>One<br>two <b>th</b>ree &nbsp; 4 &lt; 5
<p>Next<ul><li>a<li>b</ul><script>var a="<p>no</p>"</script><form><p>sign up</p></form><aside>side</aside>
<div hidden>hidden</div></article><section id="comments"><article class="comment">nice</article></section><footer>f</footer>"""


def test_markup(spark):
    pages = spark.createDataFrame([(1, "http://a.example/x", PAGE, "old"), (2, None, None, ""), (3, "no url", "", "")], "page_id int, url string, html string, text string")
    got = {r.page_id: r.text for r in html_extraction.extract_text(pages).collect()}
    assert got == {1: "Title & more\n\nOne two three 4 < 5\n\nNext\n\na\n\nb", 2: "", 3: ""}


def test_only_whole_names_set_branches_aside():
    def texts(page):
        return [b.text for b in html_extraction.blocks(page)]

    story = "<h1>Title</h1><p>A story of some length</p>"
    for name in ("container has-sidebar", "no-sidebar", "widget", "header"):
        assert texts(f"<div class='{name}'><article>{story}</article></div>") == ["Title", "A story of some length"]
    assert texts("<div><header class='entry-header'><h1>Title</h1></header><h2 id='related-work'>Work</h2><p>x</p></div>") == ["Title", "Work", "x"]
    assert texts("<article><div class='header'><h2>Title</h2></div><p>x</p><div class='related'><h2>More</h2></div></article>") == ["Title", "x"]
    assert texts(f"<div>{story}</div><div id='cookie-notice'>c</div><section id='comments'><article>nice</article></section>") == ["Title", "A story of some length"]


@pytest.mark.parametrize("page, text", [
    ("<form id=f action=/x><a href=#c>Skip</a><h1>Title</h1><p>A story of some length</p><input></form>", "Skip|Title|A story of some length"),
    ("<a>Skip</a><form id=f action=/x><div>A story of some length</div></form>", "Skip|A story of some length"),
    ("<article><p>Story</p><form><p>sign up</p></form></article>", "Story"),
    ("<h1>Title</h1><div class=share>s</div><article><p>Story</p></article>", "Title|Story"),
    ("<h1>Site</h1><article><h1>Title</h1><p>Story</p></article>", "Title|Story"),
    ("<nav><ul><li>menu<li>b</ul><article><h1>Title</h1><p>Story</p></article>", "Title|Story"),
    ("<article><p>Story</p></article><aside><article><p>A teaser longer than the story</p></article></aside>", "Story"),
    ("<head><title>x</title><meta a=b><body><article><p>Story</p></article>", "Story"),
    ("<article><p class=it's>one</p><p>two isn't</p><p>three</p></article>", "one|two isn't|three"),
    ("<p data-a=\"x>y\" title='a\"b'>1 < 2 and 3 > 2</p><p class=\"open>b</p><p>c</p>", "1 < 2 and 3 > 2|b|c"),
])
def test_ordinary_and_broken_markup(page, text):
    assert "|".join(b.text for b in html_extraction._main(page)) == text


@pytest.mark.parametrize("part", ['<a b="', "<a ", "<!", "<p a='\"><p b=\"'>x", "<div></p>", "<!-- ", "<a b   \n  c", "<nav><h1>x"])
def test_broken_markup_takes_time_in_proportion(part):
    started = time.process_time()
    html_extraction.blocks(part * (500_000 // len(part)))
    assert time.process_time() - started < 5


def test_what_a_site_repeats_goes(spark):
    page = "<body><div class='x1'>Read us daily</div><div class='body'><p>Story {0}</p><p>Same start</p></div></body>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(8)] + [(9, "http://b.example/", page.format(9))]
    rows += [(20 + i, f"http://c.example/{i}", page.format("copied")) for i in range(6)]
    got = {r.page_id: r.text for r in html_extraction.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got[3] == "Story 3\n\nSame start"
    assert got[9] == "Read us daily\n\nStory 9\n\nSame start"
    assert got[22] == "Read us daily\n\nStory copied\n\nSame start"


def test_repeated_siblings_of_a_story_go(spark):
    page = "<body><div>Home News Sport</div>{1}<div>Story {0}</div><div><p>Part {0}</p><p>End</p></div><div><p>Get our newsletter</p></div></body>"
    rows = [(i, f"http://a.example/{i}", page.format(i, f"<div>Extra {i}</div>" * (i % 3))) for i in range(9)]
    got = {r.page_id: r.text for r in html_extraction.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got[3] == "Story 3\n\nPart 3\n\nEnd"
    assert got[4] == "Extra 4\n\nStory 4\n\nPart 4\n\nEnd"


def test_no_pages(spark):
    assert html_extraction.extract_text(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0


def best(ids, vectors, query, k):
    score = (vectors * vectors[query]).sum(1)
    other = np.flatnonzero(ids != ids[query])
    return [(int(ids[i]), score[i]) for i in other[np.lexsort((ids[other], -score[other]))][:k]]


def test_recall(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    rows = table.select("vec_id", "embedding").collect()
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    found = {}
    for r in nearest_neighbours.nearest(table, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = [len(found[ids[q]] & {i for i, _ in best(ids, vectors, q, 20)}) for q in np.flatnonzero(ids % 20 == 0)]
    assert np.mean(hits) / 20 >= 0.9


def test_recall_with_many_equal_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(9000, 64))
    vectors = (vectors / np.sqrt((vectors**2).sum(1, keepdims=True))).astype(np.float32).astype(float)
    ids = np.arange(len(vectors))
    vectors[ids % 3 == 0] = vectors[0]
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_neighbours.nearest(table, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id))
    hits = {True: [], False: []}
    for q in range(0, len(ids), 20):
        assert [rank for rank, _ in sorted(found[q])] == list(range(1, 21))
        hits[q % 3 == 0].append(len({i for _, i in found[q]} & {i for i, _ in best(ids, vectors, q, 20)}) / 20)
    assert np.mean(hits[True]) == 1 and np.mean(hits[False]) >= 0.9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, [1.0, 2.0, 3.0]), (None, [1.0, 1.0])]
    rows += [(i, [2.0, 1.0]) for i in range(10, 40)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_neighbours.nearest(table, F.col("vec_id").isin(0, 1, 2, 12), k=4).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [(0, i, 2.0) for i in (10, 11, 12, 13)] + [(12, i, 5.0) for i in (10, 11, 13, 14)]
    assert nearest_neighbours.nearest(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_pipeline(spark, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == documents.columns and docs.count() > 0
    packed = corpus_pipeline.run(spark, sf001)
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == {r[0] for r in docs.select("doc_id").distinct().collect()}
