"""Main text of web pages by wrapper induction.

Pages of a host come from few templates.  Each page's tree is reduced to its
skeleton, in which repeated siblings are one node, and aligned by simple tree
matching with the host's most frequent skeleton.  Aligned nodes that hold the
same text on nearly all pages are template; nodes whose text varies are slots,
and slots are content unless their element says that they serve as menu,
advert, form, comments or the like.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparetrace.llm.common import whole_text, written

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>|<[!?/a-zA-Z][^>]*>", re.S | re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp
    small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element that opens ends open ones of these kinds, up to the nearest container.
ENDS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
        "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
        "option": (("option",), ("select",))}
#: Elements that frame a page; some sites wrap the whole page in one.
FRAME_TAGS = frozenset("head header footer aside form".split())
FRAME_NAMES = frozenset("""banner complementary contentinfo footer header left-sidebar login masthead modal page-footer
    right-sidebar search search-form sidebar sidebar-left sidebar-right sidebar-widget signup site-footer site-header
    toolbar widget widget-area""".split())
#: Elements with text that is not the page's own.
FOREIGN_TAGS = frozenset("nav button select menu dialog object audio video canvas".split())
FOREIGN_NAMES = frozenset("""ad ad-banner ad-container ad-slot ad-unit ad-wrapper ads advert advertisement adverts
    breadcrumb breadcrumbs comment comment-body comment-content comment-form comment-list comment-section comments
    comments-area comments-section consent cookie cookie-banner cookie-consent cookie-notice cookies disqus
    disqus-thread main-menu main-nav main-navigation menu nav nav-bar nav-menu navbar navigation newsletter
    newsletter-signup notice notices pagination popup post-navigation promo related related-articles related-posts share
    share-buttons sharing site-nav site-navigation social social-links social-media social-share sponsor sponsored
    subscribe top-nav""".split())
COMMENT_NAMES = frozenset(n for n in FOREIGN_NAMES if n.startswith("comment"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FRAME, FOREIGN = 1, 2
#: Deeper elements share the node at this depth; their text is kept.
MOST_DEPTH = 100


@lru_cache(1 << 16)
def _role(tag: str, attributes: str) -> tuple[str, int]:
    """Name of an element in the skeleton, with its classes, and whether it is FRAME, FOREIGN or neither (0)."""
    words = [w for n in NAMED.findall(attributes) for w in n.strip("\"'").lower().split()]
    return " ".join((tag, *words)), _kind(tag, words)


def _kind(tag: str, words: list[str]) -> int:
    names = {w.replace("_", "-") for w in words}
    if tag in ("html", "body", "article", "main"):
        return FOREIGN * (tag == "article" and not COMMENT_NAMES.isdisjoint(names))
    if tag in FOREIGN_TAGS or not FOREIGN_NAMES.isdisjoint(names):
        return FOREIGN
    return FRAME * (tag in FRAME_TAGS or tag not in HEADINGS and not FRAME_NAMES.isdisjoint(names))


class Page:
    """Text blocks of a page, each with its node in the skeleton."""

    def __init__(self, html: str):
        self.names, self.parents, self.children = ["#"], [-1], [[]]
        self.blocks: list[tuple[int, int, str]] = []
        self.articles = 0
        # Of each open element: tag, node, whether it is in a frame or foreign, its outermost article's number or 0,
        # next child to look at.
        self.stack = [["#", 0, False, 0, 0]]
        self.text: list[str] = []
        self.open: Counter[str] = Counter()
        at = 0
        for m in MARKUP.finditer(html):
            self.text.append(html[at:m.start()])
            at = m.end()
            if m[3]:
                (self._end if m[2] else self._start)(m[3].lower(), m[4])
        self.text.append(html[at:])
        self._flush()

    def _flush(self) -> None:
        text = " ".join(unescape("".join(self.text)).split())
        self.text = []
        if text:
            _, node, _, article, _ = self.stack[-1]
            self.blocks.append((node, article, text))

    def _pop(self, tags: tuple[str, ...], until: tuple[str, ...] = ()) -> None:
        if not any(self.open[t] for t in tags):
            return
        for k in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[k][0]
            if tag in tags:
                self._flush()
                self.open.subtract(s[0] for s in self.stack[k:])
                del self.stack[k:]
                return
            if tag in until:
                return

    def _start(self, tag: str, attributes: str) -> None:
        name, kind = _role(tag, attributes)
        if tag in INLINE and not kind or tag in VOID:
            if tag in ("br", "hr"):
                self._flush()
            return
        self._flush()
        if tag not in INLINE:
            self._pop(("p",), ("button", "td", "th"))
        if tag in ENDS:
            self._pop(*ENDS[tag])
        top = self.stack[-1]
        article = top[3]
        if not article and tag in ("article", "main") and not kind:
            self.articles += 1
            article = self.articles
        self.stack.append([tag, self._node(top, name, kind), top[2] or kind > 0, article, 0])
        self.open[tag] += 1

    def _node(self, top: list, name: str, kind: int) -> int:
        if len(self.stack) > MOST_DEPTH and (top[2] or not kind):
            return top[1]
        own = self.children[top[1]]
        for k in range(max(0, top[4] - 1), len(own)):
            if self.names[own[k]] == name:
                top[4] = k + 1
                return own[k]
        self.names.append(name)
        self.parents.append(top[1])
        self.children.append([])
        own.append(len(self.names) - 1)
        top[4] = len(own)
        return own[-1]

    def _end(self, tag: str, _: str) -> None:
        self._pop((tag,))

    def skeleton(self) -> str:
        """All nodes in the order of their numbers, each as its parent's number and its name."""
        return "\n".join(f"{p} {n}" for p, n in zip(self.parents, self.names))


def _tree(skeleton: str) -> tuple[list[str], list[list[int]]]:
    names, children = [], []
    for line in skeleton.split("\n"):
        parent, _, name = line.partition(" ")
        if int(parent) >= 0:
            children[int(parent)].append(len(names))
        names.append(name)
        children.append([])
    return names, children


@lru_cache(4096)
def matched_nodes(own: str, other: str) -> dict[int, int]:
    """Simple tree matching: the nodes of ``own`` in a largest ordered match, with their counterparts."""
    names, children = _tree(own)
    other_names, other_children = _tree(other)

    def match(a: int, b: int) -> list[tuple[int, int]]:
        rows = [[[]] * (len(other_children[b]) + 1)]
        for x in children[a]:
            row = [[]]
            for k, y in enumerate(other_children[b]):
                best = max(rows[-1][k + 1], row[k], key=len)
                if names[x] == other_names[y]:
                    best = max(best, rows[-1][k] + match(x, y), key=len)
                row.append(best)
            rows.append(row)
        return [(a, b), *rows[-1][-1]]

    return dict(match(0, 0))


@lru_cache(4096)
def _layout(skeleton: str) -> tuple[list[str], list[int], list[int], list[bool], list[bool], list[bool]]:
    """Of each node: tag, parent, kind, whether it is in an article, in a frame or foreign, and foreign."""
    tags, parents, kinds, in_article, framed, foreign = [], [], [], [], [], []
    for line in skeleton.split("\n"):
        parent, tag, *words = line.split(" ")
        up, kind = int(parent), _kind(tag, words)
        root = up < 0
        article = tag in ("article", "main") and not kind
        inside = article or not root and in_article[up]
        if inside and kind == FRAME and (tag == "header" or "header" in words):
            kind = 0
        tags.append(tag)
        parents.append(up)
        kinds.append(kind)
        in_article.append(inside)
        framed.append(kind > 0 or not root and framed[up])
        foreign.append(kind == FOREIGN or not root and foreign[up] and not article)
    return tags, parents, kinds, in_article, framed, foreign


def _main_container(kept: list[int], nodes: list[int], articles: list[int], sizes: list[int], tags: list[str],
                    parents: list[int]) -> list[int]:
    """The blocks in articles or those outside, by which hold the main text; both where that is open."""
    held, outside = Counter(), Counter()
    for k in kept:
        if articles[k]:
            held[articles[k]] += sizes[k]
        else:
            outside[nodes[k]] += sizes[k]
    if not held or not outside:
        return kept
    (largest, size), = held.most_common(1)
    if size >= outside.total():
        first = start = next(i for i, k in enumerate(kept) if articles[k] == largest)
        while start and not articles[kept[start - 1]] and tags[nodes[kept[start - 1]]] in HEADINGS:
            start -= 1
        return [k for i, k in enumerate(kept) if articles[k] or start <= i < first]
    if len(held) == 1 or held.total() >= outside.total():
        return kept
    # Many small articles beside a longer text are teasers, but for those that stand in the text's own element.
    (home, _), = outside.most_common(1)
    if tags[home] in HEADINGS or tags[home] in ("p", "pre", "blockquote", "li"):
        home = parents[home]

    def in_home(node: int) -> bool:
        while node > home:
            node = parents[node]
        return node == home

    return [k for k in kept if not articles[k] or in_home(nodes[k])]


def main_blocks(skeleton: str, nodes: list[int], articles: list[int], sizes: list[int], constant: set[int]) -> list[int]:
    """Which text blocks of a page are its main text, in their order.

    Frames and foreign elements are set aside, unless one holds most of the
    page's varying prose: then it is a wrapper.  Beside an article that stands
    free, only one with nearly all of the prose is.
    """
    tags, parents, kinds, in_article, framed, foreign = _layout(skeleton)
    varying = [k for k, node in enumerate(nodes) if node not in constant]
    prose = [0] * len(tags)
    for k in varying:
        tag, kind = tags[nodes[k]], kinds[nodes[k]]
        if tag not in ("li", "option", "label") and (not kind or kind == FRAME and tag in ("form", "div", "section")):
            prose[nodes[k]] += sizes[k]
    free = any(articles[k] and not framed[nodes[k]] for k in varying)
    own = sum(n for n, f in zip(prose, foreign) if not f)
    if free or 10 * own >= sum(prose):
        prose = [0 if f else n for n, f in zip(prose, foreign)]
    total = sum(prose)
    for node in range(len(tags) - 1, 0, -1):
        prose[parents[node]] += prose[node]
    aside = [False]
    for node in range(1, len(tags)):
        most = 0.9 if free and not in_article[node] else 0.5
        aside.append(aside[parents[node]] or kinds[node] > 0 and prose[node] <= most * total)
    return _main_container([k for k in varying if not aside[nodes[k]]], nodes, articles, sizes, tags, parents)


HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)"
PARSED = ("skeleton string, nodes array<int>, articles array<int>, lines array<string>,"
          " filled array<int>, hashes array<long>, content long")


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Rows (page_id, url, host, shape, skeleton, nodes, articles, lines, filled, hashes, content), one for each page.

    ``lines`` are the page's text blocks; ``nodes`` tells where each stands in
    the skeleton and ``articles`` in which article, 0 for none.  ``hashes`` are
    of the whole text of each node in ``filled``, ``content`` is that of what
    the page alone shows as its main text, and ``shape`` the skeleton's.
    """

    def digest(lines: list[str]) -> int:
        return xxhash.xxh64_intdigest("\n".join(lines)) >> 1

    @F.pandas_udf(PARSED)
    def parse(texts: pd.Series) -> pd.DataFrame:
        out = []
        for html in texts:
            page, by_node = Page(html), {}
            for node, _, text in page.blocks:
                by_node.setdefault(node, []).append(text)
            skeleton, (nodes, articles, lines) = page.skeleton(), ([b[k] for b in page.blocks] for k in range(3))
            main = main_blocks(skeleton, nodes, articles, list(map(len, lines)), set())
            out.append((skeleton, nodes, articles, lines, list(by_node), [digest(t) for t in by_node.values()],
                        digest([lines[k] for k in main])))
        return pd.DataFrame(out, columns=[c.split()[0] for c in PARSED.split(", ")])

    host = F.lower(F.regexp_extract(whole_text("url"), HOST, 1)).alias("host")
    return pages.select("page_id", "url", host, parse(whole_text("html")).alias("p")).select(
        "page_id", "url", "host", F.xxhash64("p.skeleton").alias("shape"), "p.*")


def template_nodes(parsed: DataFrame, min_pages: int = 8, same_share: float = 0.9) -> DataFrame:
    """Rows (host, shape, constant): the nodes of each skeleton that are template on its host.

    Skeletons are aligned with the host's most frequent one.  A node of that
    is constant if one text fills it on ``same_share`` of the pages that have
    it, ``min_pages`` at least.  Pages with the same main text count as one: an
    article under many addresses is no template.
    """
    shapes = parsed.groupBy("host", "shape").agg(F.count(F.lit(1)).alias("n"), F.first("skeleton").alias("skeleton"))
    shapes = written(shapes, "page-shapes")
    references = shapes.groupBy("host").agg(F.max(F.struct("n", "skeleton")).alias("r")).select(
        "host", F.col("r.skeleton").alias("reference"))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [(host, shape, node, to)
                   for host, shape, own, other in zip(batch["host"], batch["shape"], batch["skeleton"], batch["reference"])
                   for node, to in matched_nodes(own, other).items()]
            yield pd.DataFrame(out, columns=["host", "shape", "node", "to"])

    aligned = written(shapes.join(references, "host").select("host", "shape", "skeleton", "reference").mapInPandas(
        align, "host string, shape long, node int, to int"), "page-alignment")
    filled = (parsed.select("host", "shape", F.col("content").alias("page"),
                            F.explode(F.arrays_zip("filled", "hashes")).alias("t"))
              .select("host", "shape", "page", F.col("t.filled").alias("node"), F.col("t.hashes").alias("text"))
              .join(aligned, ["host", "shape", "node"]).select("host", "to", "text", "page").distinct()
              .groupBy("host", "to", "text").agg(F.count(F.lit(1)).alias("n")))
    constant = (filled.groupBy("host", "to").agg(F.sum("n").alias("all"), F.max("n").alias("same"))
                .where((F.col("all") >= min_pages) & (F.col("same") >= same_share * F.col("all"))))
    return aligned.join(constant, ["host", "to"]).groupBy("host", "shape").agg(F.collect_list("node").alias("constant"))


def extract_main_text(pages: DataFrame, **options) -> DataFrame:
    """Rows (page_id, url, text, n_chars) for every page.

    The text has one line for each block that is a slot of its host's wrapper
    and belongs to the page's main text: an article with the headline before
    it, or the text outside where that is longer.
    Null and empty pages have an empty text; pages without a host in their url
    share one wrapper.  Repeated rows and null ids stay, an empty table gives
    an empty result, and other columns are not read.
    """
    @F.pandas_udf("array<int>")
    def main(skeletons: pd.Series, nodes: pd.Series, articles: pd.Series, sizes: pd.Series,
             constant: pd.Series) -> pd.Series:
        return pd.Series([main_blocks(s, n.tolist(), a.tolist(), z.tolist(), set() if c is None else set(c.tolist()))
                          for s, n, a, z, c in zip(skeletons, nodes, articles, sizes, constant)], dtype=object)

    parsed = written(parsed_pages(pages), "page-blocks")
    template = written(template_nodes(parsed, **options), "page-template")
    chosen = parsed.join(template, ["host", "shape"], "left").select("page_id", "url", "lines", main(
        "skeleton", "nodes", "articles", F.transform("lines", F.length), "constant").alias("main"))
    text = F.array_join(F.transform("main", lambda k: F.get("lines", k)), "\n")
    return chosen.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
