"""Main text of web pages by wrapper induction.

Pages of one host are built from one template. The smallest page of each host is
its reference. Every other page's tree is aligned with the reference by simple
tree matching. A node that says the same on all pages of the host is template; a
node whose text varies is a content slot. That alone would keep what varies but
is no article, such as rotating adverts, so named parts of the page (navigation,
footers, adverts, comments, ...) are left out too. An ``article`` or ``main``
element is a slot as a whole: if anything in it varies, it is text to the last word,
and if it is the same on all pages, it is a notice beside the text.

Alignment works on structure and text hashes. Whether a node is constant follows
from the least and greatest hash of its text over the host, so a host with any
number of pages is summed up before it is shuffled.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.common import cut, read_columns

#: Pages with different texts that a host needs before its constant nodes count as template.
LEAST_PAGES = 8
#: Characters of all templates up to which every task gets them.
MOST_BROADCAST = 32 << 20

_BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_CONTAINERS = frozenset("html body div section center header table".split())
_ARTICLES = ("article", "main")
_LEFT_OUT = frozenset("nav footer aside form menu button select dialog head".split())
#: Blocks whose names may tell that they are no article text. A heading or paragraph is named for what it says.
_NAMED = frozenset("div section header details table ul ol dl center fieldset".split())
_LEFT_OUT_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!no[_-])(?<!has[_-])(?<!with[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|footer|header|menu|modal|nav\w*|"
    r"newsletter|notices?|popup|promo\w*|related|share|sidebar|social|sponsor\w*|subscribe|toolbar)"
    # What follows tells the state of a page, such as menu-open.
    r"(?![_-](?:open|closed?|active|visible|hidden|enabled|disabled|on|off)(?:$|\s))(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Texts in elements nested deeper than this are read as if they lay at this depth, one after the other.
_DEEPEST = 150
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<svg(?=[\s/])(?:[^>\"']|\"[^\"]*\"|'[^']*')*/>"
    r"|<(script|style|title|textarea|noscript|iframe|svg|template|object)(?=[\s/>]|$)[^>]*(?:>.*?(?:</\1\s*>|$)|$)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*)(?:>|$)"
    r"|<[!?/][^>]*(?:>|$)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
#: Elements that an opening tag of the same kind closes.
_SIBLINGS = {"p": "p", "li": "li", "tr": "tr", "td": "td th", "th": "td th", "dt": "dt dd", "dd": "dt dd"}


@dataclass
class Node:
    """A block element, or one run of text in it (``tag`` empty)."""

    tag: str
    text: str = ""
    left_out: bool = False
    children: list[Node] = field(default_factory=list)


def page_tree(page: str | None) -> Node:
    """Block elements and their texts. Inline tags and line breaks only separate words or nothing."""
    root = Node("page")
    path, pending = [root], []

    def flush() -> None:
        text = " ".join(html.unescape("".join(pending)).split())
        pending.clear()
        if text and not any(x.left_out for x in path[_DEEPEST:]):
            path[min(len(path), _DEEPEST) - 1].children.append(Node("", text))

    at, page = 0, page or ""
    for token in _TOKEN.finditer(page):
        pending.append(page[at : token.start()])
        at = token.end()
        closing, tag = token[2], (token[3] or "").lower()
        if tag == "br":
            pending.append(" ")
        if tag not in _BLOCKS and tag not in _LEFT_OUT:
            continue
        flush()
        if closing:
            depth = next((i for i in range(len(path) - 1, 0, -1) if path[i].tag == tag), 0)
            del path[depth or len(path) :]
            continue
        if tag in _BLOCKS and path[-1].tag == "p" or path[-1].tag in _SIBLINGS.get(tag, "").split():
            path.pop()
        names = " ".join(filter(None, (x for m in _NAMES.finditer(token[4]) for x in m.groups())))
        named = tag in _NAMED and bool(names and _LEFT_OUT_NAMES.search(names))
        page_header = tag == "header" and all(x.tag not in _ARTICLES for x in path)
        node = Node(tag, left_out=tag in _LEFT_OUT or named or page_header)
        # An article within an article is a comment on it.
        if tag == "main" or tag == "article" and all(x.tag != "article" for x in path):
            for holder in path:
                holder.left_out = holder.tag in _LEFT_OUT
        if len(path) < _DEEPEST:
            path[-1].children.append(node)
        if tag not in _VOID:
            path.append(node)
    pending.append(page[at:])
    flush()
    return root


def _text_nodes(node: Node) -> Iterator[Node]:
    if node.left_out:
        return
    if not node.tag:
        yield node
    for child in node.children:
        yield from _text_nodes(child)


def _texts(node: Node) -> Iterator[str]:
    return (text.text for text in _text_nodes(node))


def _regions(node: Node) -> Iterator[Node]:
    if node.left_out:
        return
    if node.tag in _ARTICLES:
        yield node
        return
    for child in node.children:
        yield from _regions(child)


def main_regions(root: Node) -> list[Node]:
    """The ``article`` or ``main`` elements that are not left out; without any, the whole page."""
    return list(_regions(root)) or [root]


def text_hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def skeleton(root: Node) -> list:
    """Nested ``[tag, 0, children]`` of what is not left out; a text is ``["", hash, its number on the page]``."""
    number = count()

    def part(node: Node) -> list:
        if not node.tag:
            return ["", text_hash(node.text), next(number)]
        return [node.tag, 0, [part(c) for c in node.children if not c.left_out]]

    return part(root)


def layouts(root: Node, tree: list) -> list[int]:
    """The groups of like pages to which a page belongs: a wide and a narrow one.

    The wide group is all pages of the host with an article or main element, or all
    without. Pages of a narrow group also first split into the same containers.
    """
    kind = "page" if main_regions(root)[0] is root else "article"
    while True:
        parts = [c for c in tree[2] if c[0] in _CONTAINERS]
        if len(parts) != 1 or len(tree[2]) != 1:
            return [text_hash(kind), text_hash(" ".join([kind, tree[0], *(c[0] for c in parts)]))]
        tree = parts[0]


def align(page: list, reference: list, place: str = "") -> tuple[int, list[tuple[str, int, int]]]:
    """Simple tree matching: the largest order-preserving match of two trees with equal roots.

    Returns its size and, for each matched text, its place in the reference, the
    hash of the page's own text and its number on the page.
    """
    if page[0] != reference[0]:
        return 0, []
    if not page[0]:
        return 1, [(place, page[1], page[2])]
    rows = [(0, None)] * (len(reference[2]) + 1)
    for child in page[2]:
        above, rows = rows, [(0, None)]
        for j, other in enumerate(reference[2]):
            best = above[j + 1] if above[j + 1][0] >= rows[j][0] else rows[j]
            if child[0] == other[0]:
                size, found = align(child, other, f"{place}.{j}")
                if above[j][0] + size > best[0]:
                    best = (above[j][0] + size, (above[j][1], found))
            rows.append(best)
    size, last = rows[-1]
    parts = []
    while last:
        last, found = last
        parts.append(found)
    return size + 1, [match for found in reversed(parts) for match in found]


def host(url: Column) -> Column:
    """Lower-case host of a URL, or the empty text."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def _outline(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Skeleton of each page, its layouts and a hash of its main text; all null for pages without text."""
    for pages in batches:
        trees, kinds, contents = [], [], []
        for page in pages.to_pylist():
            root = page_tree(page)
            text = "\n".join(t for r in main_regions(root) for t in _texts(r))
            tree = skeleton(root) if text else None
            trees.append(json.dumps(tree, separators=(",", ":")) if text else None)
            kinds.append(layouts(root, tree) if text else None)
            contents.append(text_hash(text) if text else None)
        columns = [pa.array(trees, pa.string()), pa.array(kinds, pa.list_(pa.int64())), pa.array(contents, pa.int64())]
        yield pa.StructArray.from_arrays(columns, ["tree", "layouts", "content"])


def _aligned(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for trees, references in batches:
        found = []
        for tree, reference in zip(trees.to_pylist(), references.to_pylist()):
            _, places = align(json.loads(tree), json.loads(reference))
            found.append([{"place": p, "said": s} for p, s, _ in places])
        yield pa.array(found, pa.list_(pa.struct([("place", pa.string()), ("said", pa.int64())])))


def host_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``template``: by layout, a reference tree and its places where all such pages say the same.

    Read from ``host`` and ``html``; the template is JSON text. Pages without text do not
    count. A template needs at least :data:`LEAST_PAGES` different main texts, so copies
    of one page are not taken for one.
    """
    outline = F.arrow_udf(_outline, "tree string, layouts array<long>, content long")
    trees = cut(pages.select("host", outline("html").alias("o")).select("host", "o.*").where("tree is not null"))
    trees = trees.select("host", "tree", "content", F.explode("layouts").alias("layout"))
    hosts = trees.groupBy("host", "layout").agg(
        F.min(F.struct(F.length("tree").alias("size"), "tree")).alias("least"),
        F.count("*").alias("pages"),
        F.approx_count_distinct("content").alias("contents"),
    )
    hosts = hosts.where(F.col("contents") >= LEAST_PAGES)
    hosts = hosts.select("host", "layout", "pages", F.col("least.tree").alias("reference"))
    places = F.arrow_udf(_aligned, "array<struct<place: string, said: long>>")("tree", "reference")
    matched = trees.join(hosts, ["host", "layout"]).select("host", "layout", "pages", F.explode(places).alias("m"))
    said = matched.groupBy("host", "layout", "pages", "m.place").agg(
        F.count("*").alias("n"), F.min("m.said").alias("least"), F.max("m.said").alias("most")
    )
    constant = said.where("n = pages and least = most")
    fixed = constant.groupBy("host", "layout").agg(F.collect_set("place").alias("places"))
    fixed = fixed.join(hosts.select("host", "layout", "reference"), ["host", "layout"])
    parts = F.collect_list(F.struct("layout", "reference", "places"))
    return fixed.groupBy("host").agg(F.to_json(parts).alias("template"))


@lru_cache(maxsize=64)
def _template(text: str) -> dict[int, tuple[list, frozenset[str]]]:
    return {t["layout"]: (json.loads(t["reference"]), frozenset(t["places"])) for t in json.loads(text)}


def _template_texts(root: Node, template: str) -> set[int]:
    """Numbers of the page's texts that stand where all pages of its host say the same."""
    tree, by_layout = skeleton(root), _template(template)
    found = [by_layout[kind] for kind in layouts(root, tree) if kind in by_layout]
    if len(found) == 2 and found[0][0] == found[1][0]:
        found = [(found[0][0], found[0][1] | found[1][1])]
    return {number for reference, places in found for place, _, number in align(tree, reference)[1] if place in places}


def without_template(root: Node, template: str) -> list[str]:
    """The texts in the content slots of a page.

    Of its article and main elements, those count in which something varies over the
    host, or all if none does. Without any such element, every text that varies counts.
    """
    constant = _template_texts(root, template)
    numbered = {id(node): number for number, node in enumerate(_text_nodes(root))}
    articles = main_regions(root)
    regions = [[(numbered[id(node)], node.text) for node in _text_nodes(r)] for r in articles]
    if articles[0] is root:
        return [text for n, text in regions[0] if n not in constant]
    varying = [r for r in regions if any(n not in constant for n, _ in r)]
    return [text for r in varying or regions for _, text in r]


def _extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for pages, templates in batches:
        out = []
        for page, template in zip(pages.to_pylist(), templates.to_pylist()):
            root = page_tree(page)
            # Hosts with few pages have no template; their pages are read by names and elements alone.
            texts = without_template(root, template) if template else (t for r in main_regions(root) for t in _texts(r))
            out.append("\n".join(texts))
        yield pa.array(out, pa.string())


def main_texts(pages: DataFrame) -> DataFrame:
    """``pages`` (``url``, ``html``) with ``main_text``: the blocks of the main text, one per line.

    Null or empty html gives the empty text. Pages without a host in their URL
    are treated as of one host. Rows repeat as they do in ``pages``.
    """
    placed = pages.withColumn("__host", host(F.col("url")))
    templates = host_templates(placed.select(F.col("__host").alias("host"), "html"))
    templates = cut(templates.withColumnRenamed("host", "__host"))
    if (templates.agg(F.sum(F.length("template"))).first()[0] or 0) <= MOST_BROADCAST:
        templates = F.broadcast(templates)
    text = F.arrow_udf(_extract, "string")("html", "template")
    kept = [F.col(f"`{c}`") for c in pages.columns if c != "main_text"]
    return placed.join(templates, "__host", "left").select(*kept, text.alias("main_text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, from its whole html."""
    pages = read_columns(spark, data_dir, "pages", "page_id", "url", "html")
    columns = F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    return main_texts(pages).select("page_id", "url", *columns)
