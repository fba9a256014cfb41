"""Main text of web pages, by the style tree of their site.

Pages of one site share a template.  Their element trees are merged into one
style tree: a node is a chain of block elements with their classes, and holds
how many pages have it, with which children, and which texts stand there.  A
menu or notice has few different texts and always the same children, so its
entropy over the pages is low; an article differs from page to page.  Branches
of low importance are cut from every page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cinestat.session import stored

#: Elements that start a block of text; all others stand inside a line.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer"
    " form frameset h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search"
    " section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose text a reader of the page never sees as text.
UNSEEN = frozenset(
    "applet audio button canvas datalist head iframe math noembed noframes noscript object script select style svg"
    " template textarea title video".split())
#: An opening tag ends an open element of the first set, unless one of the second stands between them.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
#: Elements that are never part of an article, by the meaning that HTML gives them.
FRAME_TAGS = frozenset("aside dialog footer form menu nav search".split())
#: Words in a class or id that name a part of the frame around an article.
FRAME_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus"
    " footer masthead menu nav navbar navigation newsletter notice pagination popup promo promoted related replies"
    " share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DIGITS = re.compile(r"[0-9]+")


def _code(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\n".join(parts)) - (1 << 63)


@dataclass(frozen=True)
class Node:
    """An open element: ``code`` stands for the chain of elements down to it."""

    tag: str
    code: int
    frame: bool


class PageReader(HTMLParser):
    """Reads a page into blocks of text and the nodes of its element tree, however badly it is nested."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Node("", 0, False)]
        self.tags: Counter[str] = Counter()
        self.unseen, self.depth = "", 0
        self.line: list[str] = []
        #: Blocks of text in page order: node, text, and whether it belongs to the frame.
        self.blocks: list[tuple[int, str, bool]] = []
        #: The kinds of children of each node.
        self.children: dict[int, set[str]] = {}

    def read(self, html: str) -> PageReader:
        self.feed(html)
        self.close()
        self._end_line()
        return self

    def _end_line(self) -> None:
        text = " ".join("".join(self.line).split())
        self.line.clear()
        if text:
            self.children.setdefault(self.open[-1].code, set())
            self.blocks.append((self.open[-1].code, text, self.open[-1].frame))

    def _leave(self, tags: set[str], until: set[str]) -> None:
        """Close the innermost open element of these, and all inside it."""
        if not any(self.tags[tag] for tag in tags):
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in until:
                return
            if self.open[at].tag in tags:
                self._end_line()
                self.tags.subtract(node.tag for node in self.open[at:])
                del self.open[at:]
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen == "head" and tag in BLOCKS:
            self.unseen = ""  # a head may end without its closing tag
        if self.unseen:
            self.depth += tag == self.unseen
        elif tag in UNSEEN:
            self.unseen, self.depth = tag, 1
        elif tag == "br":
            self.line.append(" ")
        elif tag in BLOCKS:
            self._enter(tag, " ".join(sorted(v for name, v in attrs if v and name in ("class", "id", "role"))))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in UNSEEN or self.unseen:  # <svg/> has no content
            self.handle_starttag(tag, attrs)

    def _enter(self, tag: str, names: str) -> None:
        self._end_line()
        if self.open[-1].tag == "p":
            self._leave({"p"}, set())
        if tag in ENDS:
            self._leave(*ENDS[tag])
        above = self.open[-1]
        step = f"{tag} {_DIGITS.sub('0', names)}"
        self.children.setdefault(above.code, set()).add(step)
        if tag == "hr":
            return
        frame = above.frame or tag in FRAME_TAGS or (
            tag == "header" and not self.tags["article"] and not self.tags["main"])
        if names and tag not in ("html", "body", "main"):
            frame |= any(word.lower() in FRAME_NAMES for word in _WORDS.findall(names))
        self.open.append(Node(tag, _code(str(above.code), step), frame))
        self.tags[tag] += 1
        self.children.setdefault(self.open[-1].code, set())

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            self.depth -= tag == self.unseen
            if not self.depth:
                self.unseen = ""
        elif tag in BLOCKS:
            self._leave({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.line.append(data)


def _features(html: str) -> Iterator[tuple[int, int, bool]]:
    """(node, feature, is text): the set of children of each node, and each different text there."""
    page = PageReader().read(html)
    for node, steps in page.children.items():
        yield node, _code(*sorted(steps)), False
    for node, text in {(node, text) for node, text, _ in page.blocks}:
        yield node, _code(text), True


def style_tree(pages: DataFrame) -> DataFrame:
    """``importance`` (0 to 1) and ``pages`` of every node with text, for each site and for all sites together.

    ``pages`` has ``site`` and ``html``; the tree of all sites has a null
    ``site``.  Of m pages with a node, k share one of its features.  The
    importance of its content is the mean of 1 - log(k) / log(m) over its
    different texts; that of its presentation is the entropy of its sets of
    children, to base m.  The greater of both counts: noise is uniform in both.
    A third of all pages may belong to one site, or hold one text: both are
    counted in part before they meet.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for site, html in zip(batch.column("site"), batch.column("html")):
                found = list(_features(html.as_py() or ""))
                if found:
                    node, feature, text = zip(*found)
                    yield pa.record_batch([pa.array([site.as_py()] * len(node), pa.string()), node, feature, text],
                                          names=["site", "node", "feature", "text"])

    features = (pages.select("site", "html")
                .mapInArrow(read, "site string, node long, feature long, text boolean")
                .groupBy("site", "node", "text", "feature").agg(F.count(F.lit(1)).alias("k")))
    trees = features.withColumn("site", F.explode(F.array("site", F.lit(None)))).groupBy(
        "site", "node", "text", "feature").agg(F.sum("k").alias("k"))
    # the sum of k * log(k) gives the entropy of children; k sums to the number of pages there
    sums = trees.groupBy("site", "node").agg(
        F.sum(F.when(~F.col("text"), F.col("k"))).alias("pages"),
        F.sum(F.when(~F.col("text"), F.col("k") * F.log("k"))).alias("k_log_k"),
        F.avg(F.when(F.col("text"), F.log("k"))).alias("log_k")).filter("log_k is not null")
    base = F.log("pages")
    return sums.select("site", "node", "pages", F.when(F.col("pages") < 2, 1.0).otherwise(
        F.greatest(1 - F.col("log_k") / base, 1 - F.col("k_log_k") / F.col("pages") / base)).alias("importance"))


def site_of(url: Column) -> Column:
    """The host of an address in lower case, without user and port; empty for anything else."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.coalesce(F.lower(host), F.lit(""))


def main_text(pages: DataFrame, least: float = 0.6, min_pages: int = 100) -> DataFrame:
    """The article of every page, without the frame that its site puts around it.

    A block of text goes if the importance of its node is below ``least``.  A
    node that fewer than ``min_pages`` pages of the site have is judged by the
    tree of all sites; one that is rare there too stays.  Parts which HTML's own elements
    or the names of classes mark as frame (menus, footers, forms, adverts,
    comments) count as unimportant however much they vary, so pages of small
    sites come out clean too.

    Returns ``page_id``, ``url`` and ``text``: the blocks in page order,
    joined by one space, white space inside them turned into one space, and
    character references decoded.  A null or empty page, or one without any
    article, gives an empty text.  A null address belongs to the site without
    a name.  Repeated rows stay.
    """
    docs = pages.select(pages["page_id"].alias("page_id"), pages["url"].cast("string").alias("url"),
                        pages["html"].cast("string").alias("html"))
    docs = docs.withColumn("site", site_of(F.col("url")))
    tree = stored(style_tree(docs), "style-tree")
    everywhere = tree.filter("site is null").select("node", F.col("pages").alias("all_pages"), F.col("importance").alias("overall"))
    importance = F.when(F.col("pages") >= min_pages, F.col("importance")).when(
        F.col("all_pages") >= min_pages, F.col("overall")).otherwise(1.0)
    # written first, so that Spark knows its size and can send it to the pages instead of shuffling them
    cuts = stored(tree.filter("site is not null").join(everywhere, "node").filter(importance < least)
                  .groupBy("site").agg(F.collect_list("node").alias("cuts")), "style-cuts")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, cut in zip(batch.column("html"), batch.column("cuts")):
                unimportant = set(cut.as_py() or ())
                texts.append(" ".join(text for node, text, frame in PageReader().read(html.as_py() or "").blocks
                                      if not frame and node not in unimportant))
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                  names=["page_id", "url", "text"])

    return docs.join(cuts, "site", "left").select("page_id", "url", "html", "cuts").mapInArrow(
        extract, StructType([docs.schema["page_id"], docs.schema["url"], StructField("text", StringType())]))
