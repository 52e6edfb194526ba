"""Extracting the main text of web pages.

The pages of a host are merged into a site style tree. Its nodes are the places
of text in the pages' markup. Siblings in the same place are told apart by what
they show, tags and text, which aligns those that pages share wherever they stand.
What most articles of a site show in a place has an importance near zero: it
belongs to the site, and goes from every page, while its siblings stay. The
paragraphs of one parent are one text and are judged together, so a sentence that
recurs among them stays. Branches whose markup says that they are
navigation, adverts, forms or comments go as well, unless they turn out to hold
the article or its title.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What a place shows goes if its importance, from 0 to 1, is below this on at least so many different articles.
LEAST_IMPORTANCE, LEAST_ARTICLES = 0.2, 4
#: Parts into which the pages of each host are dealt, so that a large host keeps many tasks busy.
HOST_PARTS = 64

#: A quote opens a value only after an equals sign. Nothing is tried twice, so broken markup takes no longer.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*+)?+)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.S
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")

#: Elements that hold no text for readers.
SILENT = {"script", "style", "template", "noscript", "iframe", "svg", "canvas", "object", "textarea", "title", "xmp"}
#: Elements that stand beside the article, and hold none unless their end is missing.
ASIDE = {"nav", "aside", "footer", "menu", "dialog"}
#: What may stand in the head of a page; anything else begins its body.
HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that run on within a block of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "label", "mark", "meter", "nobr", "q", "ruby", "rt", "rp", "s", "samp", "small", "span", "strike",
    "strong", "sub", "sup", "td", "th", "time", "tt", "u", "var", "wbr",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that make up one running text with their siblings of the same kind.
RUNNING = {"p"} | HEADINGS
#: Classes and ids of what isn't part of an article consist of these words.
BOILERPLATE = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "login", "masthead", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "related", "replies",
    "respond", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Of these, the ones that may also name the head of an article.
HEADERS = {"banner", "header", "masthead"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "alert", "alertdialog", "dialog", "menu", "menubar"}


class Block(NamedTuple):
    """A block of text, the place of its branch in the style tree and the text it runs on in."""

    text: str
    place: int
    run: int
    tags: int
    in_article: bool
    is_title: bool


class _Element(NamedTuple):
    tag: str
    place: int
    #: Elements by number in page order; of paragraphs and headings, the number of their parent.
    run: int
    number: int
    hidden: bool
    #: The innermost doubt around it, and the outermost article or form, both by number; 0 for none.
    doubt: int
    region: int
    in_article: bool


class _Doubts:
    """Branches that may be no part of the article, each with the doubt around it."""

    def __init__(self) -> None:
        self.names, self.around, self.closed, self.spared = [""], [0], [True], [True]
        self.seen: dict[bool, set[int]] = {True: {0}, False: {0}}

    def add(self, name: str, around: int) -> int:
        self.names.append(name)
        self.around.append(around)
        self.closed.append(False)
        self.spared.append(False)
        return len(self.names) - 1

    def spare(self, doubt: int, only_headers: bool = False) -> None:
        """A heading or the article itself is in there, so names mean nothing; those of elements still do."""
        while doubt not in self.seen[only_headers]:
            self.seen[only_headers].add(doubt)
            if self.names[doubt] not in ASIDE and (not only_headers or self.names[doubt] in HEADERS):
                self.spared[doubt] = True
            doubt = self.around[doubt]

    def count(self, *, unclosed: bool = True, forms: bool = True) -> list[int]:
        """For each doubt how many hold, it and those around it; without those that lack an end, or that are forms."""
        held = [0]
        for n in range(1, len(self.names)):
            holds = not self.spared[n] and (unclosed or self.closed[n]) and (forms or self.names[n] != "form")
            held.append(held[self.around[n]] + holds)
        return held


def _attributes(raw: str) -> tuple[dict[str, str], set[str]]:
    """Attributes with values, and those without."""
    found, names = {}, set()
    for m in ATTRIBUTE.finditer(raw):
        if m[2] is m[3] is m[4] is None:
            names.add(m[1].lower())
        else:
            found[m[1].lower()] = html.unescape(m[2] or m[3] or m[4] or "")
    return found, names


def _is_hidden(tag: str, found: dict[str, str], names: set[str]) -> bool:
    """Whether the markup leaves no doubt that a branch is no part of an article."""
    if tag in ("button", "select", "head"):
        return True
    if tag in ("html", "body", "main"):
        return False
    if "hidden" in names or "hidden" in found or found.get("aria-hidden") == "true" or found.get("role", "").lower() in ROLES:
        return True
    return bool(re.search(r"display\s*:\s*none", found.get("style", "")))


def _named_aside(tag: str, found: dict[str, str], in_article: bool) -> str:
    """What names a branch boilerplate, its tag, class or id, or nothing: 'cookie-notice' does, 'has-sidebar' and 'related-work' don't."""
    if tag in ASIDE or tag == "form" or tag == "header" and not in_article:
        return tag
    if tag in HEADINGS or tag in ("html", "body", "main"):
        return ""
    named = [n for n in f"{found.get('class', '')} {found.get('id', '')}".lower().split() if BOILERPLATE.issuperset(re.findall(r"[^\W\d_]+", n) or [""])]
    return next((n for n in named if n not in HEADERS), named[0] if named else "")


def blocks(page: str) -> list[Block]:
    """The blocks of a page in order, without those that the markup sets aside.

    A branch that only its name sets aside, or a form, stays if it holds the
    article's title, or an article longer than all text outside such branches. A menu
    or sidebar without an end doesn't take the article after it along.
    """
    stack = [_Element("", 0, 0, 0, False, 0, 0, False)]
    is_open: Counter[str] = Counter()
    parts: list[str] = []
    tags = number = position = 0
    found: list[tuple[Block, _Element]] = []
    doubts = _Doubts()
    #: The doubt around each article or form.
    around = [0]
    titled = False

    def flush() -> None:
        top = stack[-1]
        text = " ".join(html.unescape("".join(parts)).split())
        if text and not top.hidden:
            found.append((Block(text, top.place, top.run, tags, top.in_article, top.tag == "h1"), top))
        parts.clear()

    def close(n: int, has_end: bool = False) -> None:
        """Close the innermost n elements; only the outermost of them may have an end of its own."""
        for element in stack[-n:]:
            is_open[element.tag] -= 1
        if has_end and stack[-n].doubt != stack[-n - 1].doubt:
            doubts.closed[stack[-n].doubt] = True
        del stack[-n:]

    while True:
        match = MARKUP.search(page, position)
        if not stack[-1].hidden:
            parts.append(page[position : match.start() if match else len(page)])
        if not match:
            break
        position, tag = match.end(), (match[2] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            tags = crc32(tag.encode(), tags)
            if tag in ("br", "td", "th", "img"):
                parts.append(" ")
            continue
        flush()
        tags = 0
        if match[1]:
            if is_open[tag] > 0:
                close(next(n for n in range(1, len(stack)) if stack[-n].tag == tag), has_end=True)
        elif tag not in VOID:
            if stack[-1].tag == "head" and tag not in HEAD:
                close(1)
            if tag == stack[-1].tag and tag in ("p", "li", "dt", "dd", "option", "tr") or stack[-1].tag == "p":
                close(1)
            top = stack[-1]
            if tag in SILENT:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, position)
                position = end.end() if end else len(page)
                continue
            raw = match[3].strip().rstrip("/")
            place = crc32(f"{tag} {re.sub(r'[0-9]+', '', raw)}".encode(), top.place)
            values, names = _attributes(raw) if raw else ({}, set())
            hidden, doubt, region, in_article = top.hidden or _is_hidden(tag, values, names), top.doubt, top.region, top.in_article
            if not hidden and tag in HEADINGS:
                title = tag == "h1" and not titled
                doubts.spare(doubt, only_headers=not title)
                titled = titled or title and (in_article or not doubt)
            if not in_article and (tag in ("article", "main") or values.get("role", "").lower() in ("main", "article")):
                in_article, region = True, len(around)
                around.append(doubt)
            if not hidden and (name := _named_aside(tag, values, top.in_article)):
                doubt = doubts.add(name, doubt)
                if tag == "form" and not region:
                    region = len(around)
                    around.append(doubt)
            number += 1
            is_open[tag] += 1
            stack.append(_Element(tag, place, top.number if tag in RUNNING else number, number, hidden, doubt, region, in_article))
    flush()

    held, lengths = doubts.count(), [0] * len(around)
    for block, element in found:
        outside = around[element.region]
        if held[element.doubt] == held[outside]:
            lengths[element.region if held[outside] else 0] += len(block.text)
    doubts.spare(around[max(range(len(around)), key=lengths.__getitem__)])
    held, ended = doubts.count(), doubts.count(unclosed=False)
    inside = lambda e: held[e.doubt] == held[around[e.region]] and not ended[around[e.region]] if e.in_article else not held[e.doubt]
    for counts in (None, ended, doubts.count(unclosed=False, forms=False)):
        kept = [block for block, element in found if (inside(element) if counts is None else not counts[element.doubt])]
        if kept:
            return kept
    return []


def _main(page: str | None) -> list[Block]:
    """The blocks of the article, with the title before it if it has none, or all blocks where no article is marked."""
    found = blocks(page or "")
    own = [b for b in found if b.in_article]
    if own and not any(b.is_title for b in own):
        own = [b for b in found[: found.index(own[0])] if b.is_title][-1:] + own
    return own or found


def _shown(found: list[Block]) -> list[int]:
    """For each block, a key of its place and of all that its running text shows there."""
    runs: dict[tuple[int, int], int] = {}
    for b in found:
        runs[b.place, b.run] = crc32(b"%d %s" % (b.tags, b.text.encode()), runs.get((b.place, b.run), 0))
    return [b.place << 31 ^ runs[b.place, b.run] for b in found]


NODES = "_host string, _place long, _shown long, _article long"


def _tree_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each place with text in a page, what it shows and the article it stands by, and a row without the former."""
    for batch in batches:
        rows = []
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = _main(page.as_py())
            article = crc32("\n".join(b.text for b in found).encode())
            places = [b.place for b in found]
            rows += [(host, *node, article) for node in {*zip(places, _shown(found)), *((place, None) for place in places)}]
        columns = zip(*rows) if rows else [[]] * 4
        kinds = [pa.string(), *[pa.int64()] * 3]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["_host", "_place", "_shown", "_article"])


def site_boilerplate(pages: DataFrame) -> DataFrame:
    """For each host of pages (_host, _html) what its pages share: _host and _shared.

    The importance of what n of the N articles with a place show there is its part
    in the entropy of the place, 1 - log n / log N: 0 if all show it, 1 if one does.
    """
    nodes = pages.select("_host", "_html").mapInArrow(_tree_nodes, NODES).distinct()
    counts = nodes.groupBy("_host", "_place", "_shown").agg(F.count("*").alias("_n")).where(F.col("_n") >= LEAST_ARTICLES)
    articles = F.max(F.when(F.col("_shown").isNull(), F.col("_n"))).over(Window.partitionBy("_host", "_place"))
    importance = 1 - F.log("_n") / F.log("_articles")
    common = counts.withColumn("_articles", articles).where(F.col("_shown").isNotNull() & (importance < LEAST_IMPORTANCE))
    return common.groupBy("_host").agg(F.collect_set("_shown").alias("_shared"))


def main_text(pages: Column, shared: Column) -> Column:
    """The text of each page's article without what its site shares."""

    def texts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for some, gone in batches:
            found = []
            for page, common in zip(some, gone.to_pylist()):
                own, common = _main(page.as_py()), set(common or ())
                found.append("\n\n".join(b.text for b, shown in zip(own, _shown(own)) if shown not in common))
            yield pa.array(found, pa.string())

    return F.arrow_udf(texts, "string")(pages, shared)


def extract_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """pages with the main text in place of the html, in a column named text.

    A block's character references are decoded and its white space becomes
    single spaces; blocks follow each other with an empty line between. Null and
    empty pages give an empty text. Pages without a host in their url are judged
    by their own markup alone. A column of pages that is already called text is
    replaced.
    """
    host = F.lower(F.regexp_extract(F.col(f"`{url_column}`"), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    keep = [c for c in pages.columns if c.lower() not in (html_column.lower(), "text")]
    rows = pages.select(
        *[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(keep)],
        F.when(host != "", host).alias("_host"),
        F.col(f"`{html_column}`").alias("_html"),
        F.pmod(F.xxhash64(f"`{url_column}`", f"`{html_column}`"), F.lit(HOST_PARTS)).cast("int").alias("_part"),
    )
    shared = site_boilerplate(rows.where("_host is not null"))
    shared = shared.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    joined = rows.join(shared, ["_host", "_part"], "left")
    return joined.select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(keep)], main_text(F.col("_html"), F.col("_shared")).alias("text"))
