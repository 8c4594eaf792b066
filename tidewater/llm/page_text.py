"""Main text of web pages by composite text density.

Each element has a density: its characters per tag, less where many of them are
links.  The subtree whose children have the largest sum of densities is the
article, among those at least as dense as the sparsest element between the page
body and its densest element.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidewater.session import read_table

#: Elements whose content is never part of an article's text.
SKIPPED = frozenset("head script style noscript template nav header footer aside button select option textarea iframe svg canvas "
                    "object dialog menu".split())
#: Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title noscript iframe template xmp".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stay inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Names in an element's class, id or role that mark what surrounds an article.
_ASIDE = (r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|gdpr|popup|modal|nav\w*|menu|breadcrumbs?|"
          r"side-?bar|widget|related|recommend\w*|newsletter|subscri\w*|share|sharing|social|comments?|replies|respond|disqus|"
          r"footer|header|masthead|pagination|pager|login|search|complementary|contentinfo|hidden)")
#: A name counts as a whole: site-header and ad-banner do, has-sidebar and no-comments don't.
ASIDE = re.compile(rf"(?<!\S)(?:(?:site|page|main|global|top|bottom|left|right)[-_])*{_ASIDE}(?:[-_]{_ASIDE})*(?!\S)", re.I)
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
_LABEL = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WHITE = re.compile(r"\s+")


class _Node:
    __slots__ = ("name", "parent", "parts", "skipped", "around", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, name: str, parent: _Node | None, skipped: bool, around: bool = False):
        self.name, self.parent, self.skipped, self.around = name, parent, skipped, around
        self.parts: list[_Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def _tree(page: str) -> list[_Node]:
    """All elements, parents first.  End tags close the nearest open element of their name; a block closes an open paragraph."""
    root = _Node("html", None, False)
    nodes, open_, at = [root], root, 0
    while found := _MARKUP.search(page, at):
        if found.start() > at:
            open_.parts.append(page[at:found.start()])
        at = found.end()
        end, name = found[1], (found[2] or "").lower()
        if not name or name in ("html", "body"):
            continue
        if end:
            node = open_
            while node is not root and node.name != name:
                node = node.parent
            open_ = node.parent if node is not root else open_
            continue
        if name not in INLINE:
            node = open_
            while node.name in INLINE and node is not root:
                node = node.parent
            if node.name == "p" or node.name == name == "li":
                open_ = node.parent
        label = " ".join("".join(x) for x in _LABEL.findall(found[3]))
        # An article's own header holds its title.
        skipped = name in SKIPPED and not (name == "header" and _inside(open_, "article"))
        node = _Node(name, open_, open_.skipped or skipped,
                     name == "form" or bool(label and name != "article" and ASIDE.search(label)))
        open_.parts.append(node)
        nodes.append(node)
        if name in RAW:
            close = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif name not in VOID and not found[3].endswith("/"):
            open_ = node
    open_.parts.append(page[at:])
    return nodes


def _inside(node: _Node | None, name: str) -> bool:
    while node and node.name != name:
        node = node.parent
    return node is not None


def _skip_surroundings(nodes: list[_Node]) -> None:
    """Skips what surrounds an article, but no container with more than half of the page's text outside links."""
    plain = dict.fromkeys(nodes, 0)
    for node in reversed(nodes):
        if not node.skipped and node.name != "a":
            plain[node] = sum(len(x.strip()) if isinstance(x, str) else plain[x] for x in node.parts)
    for node in nodes[1:]:
        # On a page with little text, a single block of advertising can be most of it.
        container = any(isinstance(x, _Node) and x.name not in INLINE for x in node.parts)
        node.skipped = node.skipped or node.parent.skipped or node.around and not (container and 2 * plain[node] > plain[nodes[0]])


def _measure(nodes: list[_Node]) -> None:
    for node in reversed(nodes):
        for part in node.parts:
            if isinstance(part, str):
                node.chars += 0 if node.skipped else len(part.strip())
            elif not part.skipped:
                node.tags += part.tags + 1
                node.chars += part.chars
                node.link_chars += part.chars if part.name == "a" else part.link_chars
                node.link_tags += part.link_tags + (part.name == "a")
    body = nodes[0]
    share = body.link_chars / max(1, body.chars)
    for node in reversed(nodes):
        if node.chars:
            plain = max(1, node.chars - node.link_chars)
            base = math.log(node.chars * node.link_chars / plain + share * node.chars + math.e)
            odds = node.chars * max(1, node.tags) / (max(1, node.link_chars) * max(1, node.link_tags))
            node.density = node.chars / max(1, node.tags) * math.log(max(odds, 1.0) + 1) / math.log(base + 1)
    for node in nodes:
        node.total = sum(x.density for x in node.parts if isinstance(x, _Node) and not x.skipped and x.name not in INLINE)


def _article(nodes: list[_Node]) -> _Node:
    usable = [n for n in nodes if n.chars and not n.skipped]
    if not usable:
        return nodes[0]
    node = densest = max(usable, key=lambda n: (n.density, n.chars))
    threshold = densest.density
    while node.parent:
        node = node.parent
        threshold = min(threshold, node.density)
    return max((n for n in usable if n.density >= threshold and n.name not in INLINE), key=lambda n: n.total, default=nodes[0])


def main_text(page: str | None) -> str:
    """The article of a page, its blocks of text separated by blank lines; empty for a null, empty or textless page."""
    if not page:
        return ""
    nodes = _tree(page)
    _skip_surroundings(nodes)
    _measure(nodes)
    blocks: list[list[str]] = [[]]
    stack: list = [_article(nodes)]
    while stack:
        part = stack.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        elif part.name == "br":
            blocks[-1].append(" ")
        elif not part.skipped:
            border = [] if part.name in INLINE else [None]
            stack.extend([*border, *reversed(part.parts), *border])
    lines = (_WHITE.sub(" ", html.unescape("".join(b))).strip() for b in blocks)
    return "\n\n".join(line for line in lines if line)


def extract(pages: DataFrame, html_column: str = "html", output_column: str = "text") -> DataFrame:
    """``pages`` with the main text of each instead of its HTML; a column that is named like the output is replaced."""
    kept = pages.drop(output_column) if output_column != html_column else pages
    rows = kept.withColumnRenamed(html_column, output_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(output_column)
            texts = pa.array([main_text(x.as_py()) for x in batch.column(at)], pa.string())
            yield batch.set_column(at, output_column, texts)

    return rows.mapInArrow(run, rows.schema)


def page_texts(spark, sf_dir: str) -> DataFrame:
    """Main text of every page with its length in code points."""
    texts = extract(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
