"""The main text of web pages, without what a site repeats around it.

Every element of a page is hashed with all it holds. Spark counts, host by
host, on how many pages each hash occurs; what recurs on many pages of a host
is its template and is deleted. Pages of a host with the same text count as one,
so a page that stands under many addresses is no template, and an element with
most of a page's running text stays there with all it holds. Inside an article, running text (paragraphs,
headings, lists, quotations) is never taken for template, since an article may
quote what others quote. Menus, headers and footers of the page, sidebars,
notices, adverts, forms, scripts, styles and reader comments are also known by
their element names and classes, so that small sites work too.

The text left in the article, or in the whole page where it marks none, is cut
into blocks: white space inside a block becomes one space, and two line feeds
join blocks. NULL, empty and textless pages give an empty text. Every input
row gets a row; markup that is cut off in the middle of a tag loses that tag.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.llm.storage import stored

#: An element is template if it stands on this share of its host's pages, and on so many at least.
LEAST_SHARE, LEAST_PAGES = 0.1, 5
#: No task gets more than this part of all pages because they are of one host.
PARTS = 1000

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Never text of an article.
OUTSIDE = frozenset("head title script style noscript template nav aside form button select textarea iframe object svg canvas audio video dialog menu".split())
ARTICLE = frozenset(("article", "main"))
#: Elements in which a slash at the end of a tag closes it.
FOREIGN = frozenset(("svg", "math"))
RUNNING = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd table thead tbody tfoot tr td th figure figcaption".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup td th time tt u var wbr".split())
NEVER_TEMPLATE = INLINE | ARTICLE | {"html", "body", "head", "title"}
NEVER_TEMPLATE_INSIDE = NEVER_TEMPLATE | RUNNING
#: Elements whose classes say nothing.
UNMARKED = frozenset(("html", "body", "main"))
#: Words in a class, id or role that mark what surrounds an article.
AROUND = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: An element that opens closes these, up to the nearest of the second group.
CLOSES = {
    **{t: (("p",), ()) for t in "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()},
    "li": (("li", "p"), ("ul", "ol", "menu")), "dt": (("dt", "dd", "p"), ("dl",)), "dd": (("dt", "dd", "p"), ("dl",)),
    "tr": (("tr", "td", "th", "p"), ("table",)), "td": (("td", "th", "p"), ("tr", "table")), "th": (("td", "th", "p"), ("tr", "table")),
    "tbody": (("thead", "tbody", "tr", "td", "th", "p"), ("table",)), "option": (("option",), ("select",)),
}
CUT_OFF = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")


@lru_cache(maxsize=10_000)
def surrounding(marks: str) -> bool:
    return not AROUND.isdisjoint(re.split(r"[^a-z0-9]+", marks))


class Node:
    """An element: its name, the words of its class, id and role, and the elements and texts inside.

    ``surrounds``: its words mark what surrounds an article. ``holds``: an article stands in it.
    ``foreign``: it belongs to a drawing or formula. ``in_article``: it is an article or stands in one.
    """

    __slots__ = ("tag", "marks", "inside", "parent", "surrounds", "holds", "foreign", "in_article")

    def __init__(self, tag: str, marks: str = "", parent: Node | None = None):
        self.tag, self.marks, self.parent, self.inside, self.holds = tag, marks, parent, [], False
        self.surrounds = marks != "" and tag not in UNMARKED and surrounding(marks)
        self.foreign = tag in FOREIGN or (parent is not None and parent.foreign)
        self.in_article = tag in ARTICLE or (parent is not None and parent.in_article)


class Tree(HTMLParser):
    """Builds the tree of a page; elements that are never closed end with what holds them.

    ``nodes`` lists all elements in page order, so work that goes down the tree runs over it forwards and work that goes up runs
    backwards. Nothing recurses: elements may be nested to any depth.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open, self.nodes, self.depth = [self.root], [self.root], defaultdict(int)
        self.feed(CUT_OFF.sub("", html))
        self.close()
        for node in reversed(self.nodes):
            if node.parent and (node.holds or (node.tag in ARTICLE and not node.surrounds)):
                node.parent.holds = True

    def handle_starttag(self, tag: str, attrs: list) -> None:
        closed, limit = CLOSES.get(tag, ((), ()))
        for k in range(len(self.open) - 1, 0, -1) if closed and any(self.depth[t] for t in closed) else ():
            t = self.open[k].tag
            if t in limit or t in ("article", "body", "div", "section"):
                break
            if t in closed:
                self._close(k)
        node = Node(tag, " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower() if attrs else "", self.open[-1])
        self.open[-1].inside.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.open.append(node)
            self.depth[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if self.open[-1].foreign and self.open[-1] is self.nodes[-1]:  # elsewhere the slash means nothing
            self._close(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        if self.depth[tag]:
            self._close(next(k for k in range(len(self.open) - 1, 0, -1) if self.open[k].tag == tag))

    def handle_data(self, data: str) -> None:
        self.open[-1].inside.append(data)

    def updatepos(self, i: int, j: int) -> int:
        """Lines aren't counted: nothing here asks for them."""
        return j

    def _close(self, k: int) -> None:
        for node in self.open[k:]:
            self.depth[node.tag] -= 1
        del self.open[k:]


def hashes(tree: Tree) -> dict[int, int]:
    """The hash of every element that may be template, by the element's identity."""
    own: dict[int, int] = {}
    for node in reversed(tree.nodes):
        parts = [" ".join(x.split()) if isinstance(x, str) else str(own[id(x)]) for x in node.inside]
        own[id(node)] = xxhash.xxh64_intdigest("\x00".join([node.tag, node.marks, *parts])) - 2**63
    return {id(n): own[id(n)] for n in tree.nodes if n.tag not in (NEVER_TEMPLATE_INSIDE if n.in_article else NEVER_TEMPLATE)}


def running(tree: Tree) -> dict[int, int]:
    """The characters of running text in every element, by the element's identity; links don't count."""
    inside: set[int] = set()
    skipped: set[int] = set()
    for node in tree.nodes:
        if node.tag == "a" or node.tag in OUTSIDE or id(node.parent) in skipped:
            skipped.add(id(node))
        elif node.tag in RUNNING or id(node.parent) in inside:
            inside.add(id(node))
    found: dict[int, int] = {}
    for node in reversed(tree.nodes):
        found[id(node)] = sum(found[id(x)] if isinstance(x, Node) else (id(node) in inside) * len("".join(x.split())) for x in node.inside)
    return found


def articles(tree: Tree) -> list[Node]:
    """The outermost articles of a page that are no reader's comments; of a ``main`` with articles, these."""
    live: set[int] = set()  # elements with neither an article nor what surrounds one above them
    for node in tree.nodes:
        above = node.parent
        if (above is None or (id(above) in live and above.tag != "article")) and not around(node, False):
            live.add(id(node))
    found, holding = [], set()
    for node in reversed(tree.nodes):
        if id(node) in live and node.tag in ARTICLE and id(node) not in holding:
            found.append(node)
            holding.add(id(node))
        if id(node) in holding:
            holding.add(id(node.parent))
    return found[::-1]


def around(node: Node, in_article: bool) -> bool:
    """Is this element known to surround articles rather than to belong to one?"""
    if node.tag in OUTSIDE or node.tag == "footer" or (node.tag == "header" and not in_article):
        return True
    return node.surrounds and (node.tag == "article" or not node.holds)


def text_of(html: str | None, template: frozenset[int] | set[int] = frozenset()) -> str:
    """The main text of a page of whose site the elements with hashes in ``template`` are known."""
    return _text(Tree(html or ""), template)


def _text(tree: Tree, template: frozenset[int] | set[int] = frozenset()) -> str:
    ids = hashes(tree) if template else {}
    sizes: dict[int, int] = {}
    blocks: list[list[str]] = [[]]
    found = articles(tree)
    in_article = bool(found)
    # What is still to be read, the next on top; None ends a block. The flag is set in an element that holds most of the page's text.
    left: list[tuple[Node | str | None, bool]] = [(node, False) for node in reversed(found or [tree.root])]
    while left:
        x, own = left.pop()
        if x is None:
            blocks.append([])
        elif isinstance(x, str):
            blocks[-1].append(x)
        elif not around(x, in_article):
            if not own and ids.get(id(x)) in template:
                sizes = sizes or running(tree)
                own = 2 * sizes[id(x)] > sizes[id(tree.root)]
                if not own:
                    continue
            if x.tag not in INLINE:
                blocks.append([])
                left.append((None, own))
            elif x.tag in ("br", "td", "th"):
                blocks[-1].append(" ")
            left += [(y, own) for y in reversed(x.inside)]
    return "\n\n".join(t for b in blocks if (t := " ".join("".join(b).split())))


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def templates(pages: DataFrame, share: float = LEAST_SHARE, least: int = LEAST_PAGES) -> DataFrame:
    """Hashes of the elements that recur on the different pages (url, html) of a host: host, template (at most elements per page / share)."""

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts, held = [], []
            for html in b["html"].to_pylist():
                tree = Tree(html or "")
                texts.append(xxhash.xxh64_intdigest(_text(tree)) - 2**63)
                held.append([None, *set(hashes(tree).values())])
            yield pa.record_batch([b["host"], pa.array(texts, pa.int64()), pa.array(held, pa.list_(pa.int64()))], ["host", "text", "hashes"])

    each = pages.select(host(F.col("url")).alias("host"), "html").mapInArrow(elements, "host string, text long, hashes array<long>")
    different = each.groupBy("host", "text").agg(F.min("hashes").alias("hashes"))
    seen = different.select("host", F.explode("hashes").alias("hash")).groupBy("host", "hash").agg(F.count("*").alias("n"))
    seen = seen.where(F.col("n") >= least)
    whole = seen.where("hash IS NULL").select("host", F.col("n").alias("pages"))
    return seen.where("hash IS NOT NULL").join(whole, "host").where(F.col("n") >= share * F.col("pages")).groupBy("host").agg(F.collect_list("hash").alias("template"))


def extracted(pages: DataFrame) -> DataFrame:
    """Per page (page_id, url, html): page_id, url and its main ``text``."""
    sited = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
    # The pages of a large host are dealt to parts, as many as its size asks for; there are PARTS large hosts at most.
    counts = stored(sited.groupBy("host").agg(F.count("*").alias("n")), "host-pages")
    most = max(1, (counts.agg(F.sum("n")).first()[0] or 0) // PARTS)
    large = F.broadcast(counts.where(F.col("n") > most).select("host", F.ceil(F.col("n") / most).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    known = templates(pages).join(large, "host", "left").select(F.col("host").alias("site"), "template", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    sited = sited.join(large, "host", "left").withColumn("salt", F.pmod(F.xxhash64("url", "page_id"), parts).cast("int"))
    rows = sited.join(known, (sited["host"] == known["site"]) & (F.col("salt") == F.col("part")), "left").select("page_id", "url", "html", "template")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [text_of(h, set(t or ())) for h, t in zip(b["html"].to_pylist(), b["template"].to_pylist())]
            yield pa.record_batch([b["page_id"], b["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return rows.mapInArrow(extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")
