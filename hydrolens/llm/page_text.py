"""Main text of web pages: the article without menus, notices, comments and other page furniture.

Sites repeat their furniture. Every element subtree of a page is hashed, Spark counts each hash
per host, and subtrees that recur on most pages of a host are deleted as its template. Element
names and usual class names identify furniture on hosts with too few pages for that.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.session import stored

#: A subtree is part of the template if it occurs on this share of the host's pages. Above one
#: half, a host's template holds at most twice as many subtrees as its pages do on average.
SHARE = 0.5
#: Inside an article, where sentences can recur by chance, the share has to be higher.
SHARE_IN_ARTICLE = 0.9
#: Hosts with fewer different pages than this have no template.
LEAST_PAGES = 8
#: Hashes of all templates together that are broadcast (about 32 MB); more are shuffled.
BROADCAST_HASHES = 4_000_000
SALTS = 32
#: Enclosing elements that are looked at above a block, besides its own.
DEPTH = 15

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold article text.
FURNITURE = frozenset(
    "aside audio button canvas datalist dialog embed fieldset footer form head iframe input map menu nav noscript object"
    " option script select style svg template textarea title video".split()
)
#: Words that name furniture in class, id and role attributes.
CUES = frozenset(
    "ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments"
    " contentinfo cookie cookies consent disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices"
    " pager pagination popup promo replies respond sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
#: Words that name furniture or the subject of a text. In an article they count only where links fill the element.
DOUBTFUL = frozenset(
    "alert complementary dialog discussion promotion related search share sharing subscription teaser".split()
)
#: Words that may stand beside those in a name; a name with any other word, such as share-prices, tells nothing.
BESIDE = frozenset(
    "area articles bar block body bottom box button buttons card container content desktop form global group header icon inner item"
    " items left link links list main mobile module page panel post posts primary right row secondary section site slot sticky tabs"
    " the toggle top unit with wrap wrapper".split()
)
COMMENTS = frozenset("comment comments disqus replies respond".split())
#: Their ids are made from headings, so they tell what the text is about.
TITLED = frozenset("h1 h2 h3 h4 h5 h6 p section".split())
#: Start tags that end an open element of these names.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: An implied end never reaches beyond these.
SCOPE = frozenset("html body article section main div ul ol dl table blockquote aside nav header footer form".split())

_CUE_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class PageTree(HTMLParser):
    """A page as flat lists: per element its parent, name, marks and hash, and the texts in order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.name, self.cues, self.digest = [-1], ["#page"], [frozenset()], [0]
        self.parts: list[list[str]] = [[]]
        self.open = [0]
        self.texts: list[tuple[int, str | None]] = []  # None ends a block
        self.feed(html)
        self.close()
        while self.open:
            self._end()

    def _end(self) -> None:
        node = self.open.pop()
        parts, self.parts[node] = self.parts[node], []
        if parts:
            found = blake2b("\x00".join([self.name[node], *parts]).encode("utf-8", "replace"), digest_size=8).digest()
            self.digest[node] = int.from_bytes(found, "big", signed=True)
            if self.open:
                self.parts[self.open[-1]].append(str(self.digest[node]))
        if self.name[node] not in INLINE:
            self.texts.append((node, None))

    def _end_implied(self, names: set[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.name[self.open[at]] in names:
                while len(self.open) > at:
                    self._end()
                return
            if self.name[self.open[at]] in SCOPE:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.texts.append((self.open[-1], " "))
            return
        if tag not in INLINE:
            if tag not in VOID:
                self._end_implied(ENDS.get(tag, {"p"}))
            self.texts.append((self.open[-1], None))
        if tag in VOID:
            return
        marks = set()
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                for name in value.split():
                    words = {w.lower() for w in _CUE_WORDS.findall(name)}
                    if words <= CUES | DOUBTFUL | BESIDE and (key != "id" or tag not in TITLED or words <= COMMENTS):
                        marks |= words
            elif key == "hidden" or key == "aria-hidden" and value == "true" or key == "style" and value and re.search(r"display\s*:\s*none", value):
                marks.add("#hidden")
        self.parent.append(self.open[-1])
        self.name.append(tag)
        self.cues.append(frozenset(marks))
        self.digest.append(0)
        self.parts.append([])
        self.open.append(len(self.name) - 1)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # a slash closes no element in HTML

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.name[self.open[at]] == tag:
                while len(self.open) > at:
                    self._end()
                return

    def handle_data(self, data: str) -> None:
        self.texts.append((self.open[-1], data))
        if self.name[self.open[-1]] not in ("script", "style") and (text := " ".join(data.split())):
            self.parts[self.open[-1]].append(text)

    def sizes(self, within: list[bool] | None = None) -> list[int]:
        """Characters of text in each subtree, or only of the text within some elements."""
        size = [0] * len(self.name)
        for node, text in self.texts:
            if self.name[node] not in ("script", "style") and (within is None or within[node]):
                size[node] += len("".join((text or "").split()))
        for node in range(len(self.name) - 1, 0, -1):
            size[self.parent[node]] += size[node]
        return size

    def inside(self, marked: list[bool]) -> list[bool]:
        """Marks handed down to all descendants."""
        for node in range(1, len(self.name)):
            marked[node] = marked[node] or marked[self.parent[node]]
        return marked

    def articles(self) -> list[bool]:
        """Elements within an article, else within the main element, else all."""
        for names in (("article",), ("main",)):
            found = [n in names and not (self.cues[i] & CUES) for i, n in enumerate(self.name)]
            if any(found):
                return self.inside(found)
        return [True] * len(self.name)

    def furniture(self) -> list[bool]:
        """Elements within furniture, by name or by the words of their attributes."""
        size, linked = self.sizes(), self.sizes(self.inside([n == "a" for n in self.name]))
        in_article = self.inside([n in ("article", "main") for n in self.name])
        holds = [n in ("article", "main", "h1") for n in self.name]
        for node in range(len(self.name) - 1, 0, -1):
            holds[self.parent[node]] |= holds[node]
        out = []
        for node, name in enumerate(self.name):
            doubtful = self.cues[node] & DOUBTFUL and (not in_article[node] or 2 * linked[node] > size[node])
            cued = bool(self.cues[node] & CUES or doubtful) and name not in ("html", "body", "main")
            if cued and holds[node] and 2 * size[node] > size[0] and not self.cues[node] & COMMENTS:
                cued = False  # a layout element around the article, such as "with-sidebar"
            header = name == "header" and not holds[node]
            out.append(name in FURNITURE or header or cued or "#hidden" in self.cues[node])
        return self.inside(out)


def article_blocks(html: str) -> tuple[bool, list[tuple[str, list[int]]]]:
    """Blocks of text outside known furniture, each with the hashes of the elements around it.

    The first value tells whether they come from an article or main element.
    """
    page = PageTree(html)
    keep, drop = page.articles(), page.furniture()
    around: dict[int, list[int]] = {0: []}
    for node in range(1, len(page.name)):
        up = around[page.parent[node]]
        own = page.name[node] not in INLINE and page.name[node] not in ("html", "body") and page.digest[node]
        around[node] = [*up[-DEPTH:], page.digest[node]] if own else up
    blocks: list[tuple[str, list[int]]] = []
    block: list[str] = []
    last = 0
    for node, text in [*page.texts, (0, None)]:
        if text is not None:
            if keep[node] and not drop[node]:
                block.append(text)
                last = node
        elif block:
            if found := " ".join("".join(block).split()):
                blocks.append((found, around[last]))
            block = []
    return not keep[0], blocks


def _host(url: str):
    return F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def parse_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``in_article`` and ``blocks`` of each page."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                found = [article_blocks(html) if html else (False, []) for html in part["html"]]
                yield pd.DataFrame({
                    "page_id": part["page_id"], "url": part["url"], "host": part["host"],
                    "in_article": [f[0] for f in found],
                    "blocks": [[{"text": t, "around": a} for t, a in f[1]] for f in found],
                })

    key = dict(pages.dtypes)["page_id"]
    return pages.select("page_id", "url", _host("url").alias("host"), "html").mapInPandas(
        parse,
        f"page_id {key}, url string, host string, in_article boolean, blocks array<struct<text string, around array<long>>>",
    )


def site_templates(parsed: DataFrame, share: float = SHARE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``host`` and ``template``, the hashes of subtrees on at least ``share`` of the host's pages.

    Pages with the same texts count once, so an article does not become template by its copies.
    """
    subtrees = F.array_distinct(F.flatten(F.col("blocks.around")))
    known = stored(
        parsed.where("host != ''").select("host", F.xxhash64("blocks.text").alias("content"), F.struct("in_article", subtrees.alias("subtrees")).alias("page"))
        .groupBy("host", "content").agg(F.min("page").alias("page")).select("host", "page.*"), "contents")
    counts = (
        known.select("host", "in_article", F.explode("subtrees").alias("hash"))
        .groupBy("host", "hash").agg(F.count("*").alias("n"), F.max("in_article").alias("in_article"))
    )
    totals = known.groupBy(F.col("host").alias("of")).agg(F.count("*").alias("pages")).where(F.col("pages") >= least_pages)
    needed = F.when(F.col("in_article"), F.lit(SHARE_IN_ARTICLE)).otherwise(F.lit(share)) * F.col("pages")
    return (
        counts.join(totals, F.col("host") == F.col("of")).where(F.col("n") >= needed)
        .groupBy("host").agg(F.collect_set("hash").alias("template"))
    )


def extract_main_text(pages: DataFrame, share: float = SHARE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    One output row per input row. Null and empty pages, and pages of furniture only, give an empty
    text; a null or odd url joins no template; pages are read whole whatever their length; repeated
    rows are extracted each and count once towards their host's template. Other columns are left out.
    """
    parsed = stored(parse_pages(pages), "pages")
    templates = stored(site_templates(parsed, share, least_pages), "templates")
    if (templates.agg(F.sum(F.size("template") + 4)).first()[0] or 0) <= BROADCAST_HASHES:
        rows = parsed.join(F.broadcast(templates), "host", "left")
    else:  # in parts, as one host may hold a third of all pages
        parts = templates.select("host", "template", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("part"))
        rows = parsed.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int")).join(parts, ["host", "part"], "left")
    own = F.filter("blocks", lambda b: ~F.coalesce(F.arrays_overlap(b["around"], F.col("template")), F.lit(False)))
    text = F.concat_ws(" ", F.transform(own, lambda b: b["text"]))
    return rows.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
