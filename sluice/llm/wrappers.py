"""Main texts of web pages, told from each site's template.

Pages of one host share a template.  Their element trees are aligned by simple tree
matching and merged into one tree for the host, which counts the texts at each place: a
text that stands there on page after page belongs to the template, all others are the
article.  Menus, adverts, forms and the like are left out by their element names and
classes even where they vary, unless they hold most of what varies on their pages.

Tasks merge the pages they read, then the hosts' few trees are merged in two steps, so a
host with most of the pages is no more work for one task than any other.
"""

from __future__ import annotations

import hashlib
import html
import json
import operator
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import add_columns, stored

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I
)
#: Elements whose content isn't text of the page.  Without an end tag the first four run to the
#: page's end, as in browsers; the others are then taken as ordinary elements.
HIDDEN = {n: re.compile(rf"</{n}\s*>", re.I) for n in "script style textarea title template noscript iframe svg math".split()}
UNTIL_END = frozenset("script style textarea title".split())
#: Elements that a slash before the bracket closes.
FOREIGN = frozenset("svg math".split())
#: Elements nested deeper than this become text of the one at this depth.
DEPTH = 150
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements within a line of text; all others begin a block of their own.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
#: Elements that a block of the same kind, or any block for a paragraph, closes.
CLOSED_BY_SAME = frozenset("li dt dd tr td th option".split())
#: Elements and words in classes, ids and roles of what isn't the article.
ASIDE = frozenset("nav footer aside form button select menu dialog head".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice popup modal "
    "menu nav navbar navigation breadcrumb breadcrumbs sidebar widget related recommended footer comment comments respond replies "
    "disqus share sharing social newsletter subscribe subscription login signup search pagination toolbar masthead".split()
)
#: Pages of a place that make a text there part of the template, if they are half of the place's
#: pages; where the host has few pages, three quarters of them are enough, but two at least.
CONSTANT = 6
#: Share of a small host's text that differs between its pages at least, unless they are versions of one.
VARYING = 0.2
#: Texts that are counted for a place.
COUNTED = 256


@dataclass
class Node:
    """An element of a page or of a host's template."""

    label: str
    aside: bool = False
    children: list[Node] = field(default_factory=list)
    #: Pages and length of the most frequent texts here by hash; length and number of all texts; pages.
    texts: dict[int, tuple[int, int]] = field(default_factory=dict)
    mass: int = 0
    filled: int = 0
    pages: int = 1
    #: Only in a page: the parts of its text in order, with the elements between them.
    parts: list = field(default_factory=list)

    def pack(self) -> list:
        texts = [[h, n, size] for h, (n, size) in self.texts.items()]
        return [self.label, self.aside, texts, self.mass, self.filled, self.pages, [c.pack() for c in self.children]]

    @staticmethod
    def unpack(row: list) -> Node:
        return Node(row[0], row[1], [Node.unpack(c) for c in row[6]], {h: (n, size) for h, n, size in row[2]}, *row[3:6])


def parse(page: str) -> Node:
    """The page's tree of blocks; unclosed and stray tags are taken as browsers take them."""
    root = Node("page")
    stack, names, at = [root], ["page"], 0
    unclosed: set[str] = set()
    while token := TOKEN.search(page, at):
        if token.start() > at:
            stack[-1].parts.append(html.unescape(page[at : token.start()]))
        at = token.end()
        name = (token[2] or "").lower()
        if not name or (name in FOREIGN and token[3].endswith("/")):
            continue
        if name in HIDDEN and not token[1] and name not in unclosed:
            if end := HIDDEN[name].search(page, at):
                at = end.end()
                continue
            if name in UNTIL_END:
                return root
            unclosed.add(name)
        named = {w for found in NAMES.findall(token[3]) for w in re.split(r"[^a-z]+", "".join(found).lower())} if "=" in token[3] else set()
        aside = name in ASIDE or bool(named & ASIDE_WORDS)
        if token[1]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if names[k] == name), 0)
            if depth:
                if len(stack) > DEPTH:
                    stack[-1].parts.append(" ")
                del stack[depth:], names[depth:]
            elif name not in INLINE:
                stack[-1].parts.append(" ")
            continue
        if name in INLINE and not aside:
            continue
        if name in VOID:
            stack[-1].parts.append(" " if name in ("br", "hr") else "")
            continue
        if name not in INLINE:
            for k in range(len(stack) - 1, 0, -1):
                open_ = names[k]
                if open_ == "p" or (open_ == name and name in CLOSED_BY_SAME):
                    del stack[k:], names[k:]
                    break
                if open_ not in INLINE:
                    break
        names.append(name)
        if len(stack) >= DEPTH:
            stack[-1].parts.append(" ")
            stack.append(stack[-1])
            continue
        if name == "header" and not {"article", "main"} & set(names):
            aside = True
        node = Node(".".join([name, *sorted(named - {""})]), aside)
        stack[-1].parts.append(node)
        stack.append(node)
    if at < len(page):
        stack[-1].parts.append(html.unescape(page[at:]))
    return root


def own_text(node: Node) -> str:
    return " ".join("".join(p if isinstance(p, str) else " " for p in node.parts).split())


def outline(node: Node) -> Node:
    """A page's tree as the template of that page alone; equal neighbours are one repeated element."""
    out = Node(node.label, node.aside)
    if text := own_text(node):
        out.texts, out.mass, out.filled = {hash_text(text): (1, len(text))}, len(text), 1
    for part in node.parts:
        if isinstance(part, Node):
            child = outline(part)
            if out.children and out.children[-1].label == child.label:
                out.children[-1] = merged(out.children[-1], child, max)
            else:
                out.children.append(child)
    return out


def hash_text(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=7).digest())


def matching(a: Node, b: Node) -> int:
    """Simple tree matching: the number of nodes in the largest common top-down alignment."""
    return 0 if a.label != b.label else 1 + alignment(a.children, b.children)[-1][-1]


def alignment(left: list[Node], right: list[Node]) -> list[list[int]]:
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            score = matching(a, b) if a.label == b.label else 0
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + score)
    return best


def pairs(left: list[Node], right: list[Node]) -> list[tuple[Node | None, Node | None]]:
    """The children of two matched nodes side by side, in order."""
    if [c.label for c in left] == [c.label for c in right]:
        return list(zip(left, right))
    best, out, i, j = alignment(left, right), [], len(left), len(right)
    while i or j:
        if i and j and left[i - 1].label == right[j - 1].label and best[i][j] > max(best[i - 1][j], best[i][j - 1]):
            i, j = i - 1, j - 1
            out.append((left[i], right[j]))
        elif i and (not j or best[i - 1][j] >= best[i][j - 1]):
            i -= 1
            out.append((left[i], None))
        else:
            j -= 1
            out.append((None, right[j]))
    return out[::-1]


def merged(a: Node, b: Node, count: Callable[[int, int], int] = operator.add) -> Node:
    """The template of all pages behind two templates; ``count`` is ``max`` for two parts of one page."""
    texts = dict(a.texts)
    for h, (n, size) in b.texts.items():
        texts[h] = (count(texts[h][0], n) if h in texts else n, size)
    if count is not max and len(texts) > COUNTED:
        # All counts fall by the same amount, in all by no more than a COUNTED-th of the texts.
        low = sorted((n for n, _ in texts.values()), reverse=True)[COUNTED]
        texts = {h: (n - low, size) for h, (n, size) in texts.items() if n > low}
    children = [x and y and merged(x, y, count) or x or y for x, y in pairs(a.children, b.children)]
    return Node(a.label, a.aside, children, texts, a.mass + b.mass, a.filled + b.filled, count(a.pages, b.pages))


def settled(template: Node) -> Node:
    """The host's final template: only its constant texts, and only elements aside that are small.

    An element that holds most of the text that varies on its pages is never aside.  The few
    pages of a small host that agree in nearly all text are versions of one page, not several
    pages with a template, so all their text stays.
    """

    def constant(node: Node, least: float = 2) -> Node:
        enough = max(least, node.pages / 2, min(CONSTANT, template.pages * 3 / 4))
        texts = {h: (n, size) for h, (n, size) in node.texts.items() if n >= enough}
        # Among repeated elements that mostly vary, such as paragraphs, one that recurs is text too.
        if 2 * sum(n for n, _ in texts.values()) <= node.filled:
            texts = {}
        children = [constant(c, least) for c in node.children]
        mass = node.mass - sum(n * size for n, size in texts.values()) + sum(c.mass for c in children)
        return Node(node.label, node.aside, children, texts, mass, node.filled, node.pages)

    def shared(node: Node) -> int:
        """Length of the texts that every page has."""
        return sum(n * size for n, size in node.texts.values() if n >= template.pages) + sum(map(shared, node.children))

    def judge(node: Node) -> None:
        node.aside = node.aside and 2 * node.mass * whole.pages <= whole.mass * node.pages
        for child in node.children:
            judge(child)

    whole = constant(template)
    if template.pages < CONSTANT:
        all_text = constant(template, template.pages + 1)
        if all_text.mass - shared(template) < all_text.mass * VARYING:
            whole = all_text
    judge(whole)
    return whole


def read(node: Node, template: Node | None, out: list[str]) -> None:
    """Collect a page's text, without what is aside or constant in its host's template."""
    if template.aside if template else node.aside:
        return
    constant = template is not None and hash_text(own_text(node)) in template.texts
    slots = template.children if template else []
    place = 0
    for part in node.parts:
        if isinstance(part, str):
            if not constant:
                out.append(part)
            continue
        # Repeated neighbours share a slot; others take the next one of their kind.
        found = next((k for k in range(place, len(slots)) if slots[k].label == part.label), None)
        if found is not None:
            place = found
        out.append(" ")
        read(part, slots[found] if found is not None else None, out)
        out.append(" ")


def article(page: Node, template: Node) -> str:
    """All text of the page that is neither aside nor part of its host's template."""
    out: list[str] = []
    read(page, template, out)
    return " ".join("".join(out).split())


def host_of(url: str) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))


def templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``template`` for every host of ``pages`` (``host``, ``html``)."""

    def fold(batches):
        hosts: dict[str, Node] = {}
        for batch in batches:
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                if page:
                    own = outline(parse(page))
                    hosts[host] = merged(hosts[host], own) if host in hosts else own
        yield pa.RecordBatch.from_pylist(
            [{"host": h, "template": json.dumps(t.pack())} for h, t in hosts.items()],
            pa.schema([("host", pa.string()), ("template", pa.string())]),
        )

    def join(table: pa.Table) -> pa.Table:
        tree = reduce(merged, (Node.unpack(json.loads(t)) for t in table["template"].to_pylist()))
        return table.slice(0, 1).select(["host"]).append_column("template", pa.array([json.dumps(tree.pack())]))

    def finish(table: pa.Table) -> pa.Table:
        tree = settled(Node.unpack(json.loads(join(table)["template"][0].as_py())))
        return table.slice(0, 1).select(["host"]).append_column("template", pa.array([json.dumps(tree.pack())]))

    kind = "host string, template string"
    # A page under several addresses is one page, or its article would be a constant.
    parts = pages.select("host", "html").distinct().mapInArrow(fold, kind).withColumn("part", F.pmod(F.spark_partition_id(), F.lit(64)))
    return parts.groupBy("host", "part").applyInArrow(join, kind).groupBy("host").applyInArrow(finish, kind)


def with_article(pages: DataFrame, url: str = "url", name: str = "text") -> DataFrame:
    """Add the main text of each page; a null or empty page has none.

    Pages without a host in their ``url`` are taken as one site.
    """
    pages = pages.withColumn("host", host_of(url))
    joined = pages.join(stored(templates(pages), "templates"), "host", "left")

    def compute(batch: pa.RecordBatch):
        known: dict[str, Node] = {}
        out = []
        for page, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist()):
            if page and template not in known:
                known[template] = Node.unpack(json.loads(template))
            out.append(article(parse(page), known[template]) if page else "")
        yield batch, [pa.array(out, pa.string())]

    return add_columns(joined, f"`{name}` string", compute).drop("host", "template")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet").select("page_id", "url", "html")
    return with_article(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
