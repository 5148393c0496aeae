"""Main text of web pages by composite text density.

Every element of the page tree gets a density: characters per tag, lowered where
much of the text is links.  An element's density sum adds up its children's; the
subtree with the largest sum holds the article.  The lowest density on the path
from there up to the body is the threshold below which parts around it are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = regex.compile(r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>? | <(/?)([A-Za-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)(?:>|\Z)""",
                      regex.S | regex.X)
SPACES = regex.compile(r"\s+")
NAMES = regex.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", regex.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template xmp noframes".split())
# Elements that never hold article text.
ASIDE = frozenset("""script style head noscript iframe template nav aside footer form button select option textarea
                     svg canvas object audio video dialog menu title""".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby rb rt s
                      samp small span strike strong sub sup time tt u var wbr""".split())
# What an opening tag closes when it is still open, as browsers do.
CLOSES = {tag: frozenset({"p"}) for tag in """address article aside blockquote div dl fieldset figure footer form h1 h2 h3
          h4 h5 h6 header hr main nav ol p pre section table ul""".split()}
CLOSES |= {"li": frozenset({"li", "p"}), "dt": frozenset({"dt", "dd", "p"}), "dd": frozenset({"dt", "dd", "p"}),
           "tr": frozenset({"tr", "td", "th", "p"}), "td": frozenset({"td", "th", "p"}), "th": frozenset({"td", "th", "p"}),
           "option": frozenset({"option"})}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 header hgroup".split())
BARRIER = frozenset("table ul ol dl div article section body html td th blockquote main".split())
# Words in class, id or role that mark menus, notices, adverts and reader comments,
# unless the element turns out to be a wrapper around the article.
ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright disqus footer masthead menu modal nav navbar navigation newsletter notice notices
    pagination paywall popup promo promoted promotion related replies respond search share sharing sidebar signup skip
    social sponsor sponsored subscribe toolbar widget widgets complementary contentinfo""".split())
# Text of this many characters outside links can be an article.
LEAST_TEXT = 100


class Node:
    __slots__ = ("tag", "parent", "parts", "order", "chars", "link_chars", "tags", "link_tags", "density", "total", "aside", "named")

    def __init__(self, tag: str, parent: Node | None, aside: bool, named: bool, order: int):
        self.tag, self.parent, self.aside, self.named, self.order = tag, parent, aside, named, order
        self.parts: list = []  # texts and child nodes, in page order
        self.clear()

    def clear(self) -> None:
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.total = 0.0


def _is_aside(tag: str, parent: Node) -> bool:
    if tag in ASIDE:
        return True
    if tag == "header":  # a page's header, not the heading of its article
        node = parent
        while node is not None and node.tag not in ("article", "main"):
            node = node.parent
        return node is None
    return False


def _is_named_aside(tag: str, attributes: str) -> bool:
    if tag in ("html", "body") or "=" not in attributes:
        return False
    return any(w in ASIDE_WORDS for found in NAMES.findall(attributes)
               for w in regex.split(r"[^a-z]+", regex.sub(r"(?<=[a-z])(?=[A-Z])", "-", "".join(found)).lower()))


def parse(html: str) -> list[Node]:
    """The page's elements in page order, the root first.  Broken and cut-off markup is accepted."""
    root = node = Node("html", None, False, False, 0)
    nodes, at, size = [root], 0, len(html)
    while at < size:
        found = TOKEN.search(html, at)
        if found is None or found.start() > at:
            node.parts.append(html[at:found.start() if found else size])
        if found is None:
            break
        at = max(found.end(), found.start() + 1)
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if tag == "br":
                node.parts.append(" ")
            up = node
            while up is not None and up.tag != tag and not (tag in INLINE | {"p"} and up.tag in BARRIER):
                up = up.parent
            if up is not None and up.tag == tag and up.parent is not None:
                node = up.parent
            continue
        if tag in ("html", "body") and any(n.tag == tag for n in nodes[:3]):
            continue
        closes = CLOSES.get(tag)
        if closes:
            up = node
            while up is not None and up.tag not in BARRIER - closes:
                if up.tag in closes and up.parent is not None:
                    node = up.parent
                up = up.parent
        child = Node(tag, node, node.aside or _is_aside(tag, node), _is_named_aside(tag, found[3]), len(nodes))
        nodes.append(child)
        node.parts.append(child)
        if tag in RAW:
            end = regex.compile(rf"</{regex.escape(tag)}\b[^>]*>?", regex.I).search(html, at)
            at = end.end() if end else size
        elif tag not in VOID and not found[3].rstrip().endswith("/"):
            node = child
    return nodes


def _measure(nodes: list[Node]) -> None:
    """Fill in counts from the leaves up, then densities and their sums."""
    for n in reversed(nodes):
        if n.aside:
            continue
        for part in n.parts:
            if isinstance(part, str):
                size = len(part) - part.count(" ") - part.count("\n")
                n.chars += size
                n.link_chars += size if n.tag == "a" else 0
        if n.tag == "a":
            n.link_chars = n.chars
        if n.parent is not None:
            up = n.parent
            up.chars += n.chars
            up.link_chars += n.link_chars
            up.tags += n.tags + 1
            up.link_tags += n.link_tags + (n.tag == "a")
    body = nodes[0]
    body_links = body.link_chars / max(body.chars, 1)
    for n in nodes:
        if n.aside or not n.chars:
            continue
        plain = max(n.chars - n.link_chars, 1)
        tags, links, link_tags = max(n.tags, 1), max(n.link_chars, 1), max(n.link_tags, 1)
        base = math.log(n.chars * links / plain + body_links * n.chars + math.e)
        n.density = n.chars / tags * math.log(max(n.chars * tags / (links * link_tags), 1.0)) / math.log(max(base, 1.0) + 1)
        if n.parent is not None:
            n.parent.total += n.density


def _leave_out_named(nodes: list[Node]) -> None:
    """Leave out the elements whose names mark them, except those around the article.

    The article is the largest article or main element, or any with half as much
    text.  On a page without these it is the densest subtree, if that lies with
    the page's title or hardly any text is left elsewhere; else it may be a long
    list of comments.
    """
    if not any(n.named for n in nodes):
        return
    _measure(nodes)
    marked = [n for n in nodes if n.tag in ("article", "main") and n.chars]
    marked = [n for n in marked if not n.named] or marked
    if marked:
        most = max(n.chars for n in marked)
        around = {up for n in marked if 2 * n.chars >= most for up in _upwards(n)}
    else:
        around = set(_upwards(max(nodes, key=lambda n: (n.total, -n.order))))
        inside, rest = set(), nodes[0].chars - nodes[0].link_chars
        for n in nodes[1:]:
            if n.parent in inside or n.named:
                inside.add(n)
                rest -= n.chars - n.link_chars if n.parent not in inside else 0
        if rest >= LEAST_TEXT:
            around &= {up for n in nodes if n.tag == "h1" and not n.aside for up in _upwards(n)}
    for n in nodes[1:]:
        n.aside = n.aside or n.parent.aside or n.named and n not in around and n.tag not in ("article", "main")
    for n in nodes:
        n.clear()


def _upwards(node: Node | None) -> Iterator[Node]:
    while node is not None:
        yield node
        node = node.parent


def _belongs(part: Node, inside: bool, path: list[Node], threshold: float) -> bool:
    """Whether a part around the article is article text.

    Everything ``inside`` the article is.  Around it, thin parts are left out,
    except for inline text, and headings and neighbours that are not mostly links.
    """
    if inside or part.density >= threshold or part.tag in INLINE or part in path:
        return True
    return part.link_chars * 2 <= part.chars and (part.tag in HEADINGS or path[0].parent is part.parent)


def main_text(html: str | None) -> str:
    """The article text of a page: its blocks in page order, joined by one space.

    White space within a block becomes one space.  A null or empty page, and one
    without text outside menus and the like, gives an empty text.
    """
    nodes = parse(html or "")
    _leave_out_named(nodes)
    _measure(nodes)
    best = max(nodes, key=lambda n: (n.total, -n.order))
    if not best.total:
        best = nodes[0]
    # The path from the best subtree up to the body sets the threshold.  The
    # article starts at its own element if the page names one, else below the body.
    path, node, top = [], best, best
    while node is not None:
        path.append(node)
        if node.tag not in ("html", "body") and top.tag not in ("article", "main"):
            top = node
        node = node.parent
    threshold = min((n.density for n in path if n.density > 0), default=0.0)

    blocks, texts = [], []
    todo: list = [(top, top is best or top.tag in ("article", "main"))]
    while todo:
        part, inside = todo.pop()
        if part is None:
            blocks.append("".join(texts))
            texts = []
        elif isinstance(part, str):
            texts.append(part)
        elif part.tag == "br":
            texts.append(" ")
        elif not part.aside and _belongs(part, inside, path, threshold):
            edge = [] if part.tag in INLINE else [(None, inside)]
            inside = inside or part is best
            todo += [*edge, *((p, inside) for p in reversed(part.parts)), *edge]
    blocks.append("".join(texts))
    return " ".join(filter(None, (SPACES.sub(" ", unescape(b)).strip() for b in blocks)))


def extract_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the ``html`` column by the page's article (``text``) and its length (``n_chars``)."""
    rest = pages.drop("text", "n_chars") if html not in ("text", "n_chars") else pages
    names = [c for c in rest.columns if c != html]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = [main_text(h.as_py()) for h in part.column(0)]
            yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             [*names, "text", "n_chars"])

    schema = "".join(f"`{c}` {rest.schema[c].dataType.simpleString()}, " for c in names)
    return rest.select(F.col(html).cast("string"), *names).mapInArrow(batches, schema + "text string, n_chars long")


def page_articles(spark, folder: str) -> DataFrame:
    """The article text of all ``pages``."""
    return extract_pages(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
