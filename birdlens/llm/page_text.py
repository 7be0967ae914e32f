"""Main text of web pages by scoring the element tree.

Paragraphs pass points for their length and commas to the elements around them,
less what is link text.  The element with the most points holds the article.
Inside an article or main element, that element is the text; on other pages all
around it belongs to it too, however short, unless it is mostly links.  Menus,
headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
comments are left out before scoring and again when the text is collected.

A class or id such as "has-sidebar" can also name what surrounds the article.  An
element with such a name stays if it holds an article or main element with text,
or most of the page's points.  Reader comments often outweigh the article, so
their points do not keep them on a page that has other text; nor do the article
elements within an article, which are its comments.  Forms are judged in the same
way, since some site frameworks wrap the whole page in one; the labels and
controls of such a form are left out all the same.

Defined results: a null or empty page, or one without text, gives an empty
string; unclosed and misplaced tags are read as browsers read them, roughly;
repeated rows are answered one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birdlens.llm.common import extended_schema
from birdlens.llm.tokenize import small_batches
from birdlens.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LEFT_OUT = frozenset("script style noscript template head nav header footer aside button select textarea "
                     "label input iframe object svg canvas dialog menu".split())
BLOCKS = frozenset("address article blockquote body caption center dd details div dl dt fieldset figcaption figure "
                   "form h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr "
                   "ul".split())
PARAGRAPHS = frozenset("p pre td blockquote li dd h1 h2 h3 h4 h5 h6 div form section article main "
                       "body".split())
# a new element of these kinds ends an open one of the kinds named
ENDS = {**{tag: ("p",) for tag in BLOCKS}, "li": ("p", "li"), "dt": ("p", "dt", "dd"), "dd": ("p", "dt", "dd"),
        "tr": ("td", "th", "tr"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
CLOSED_WITHIN = frozenset("article aside body div footer form header html li main nav section table td ul ol".split())
SIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|newsletter|"
    r"subscribe|menu|nav|navbar|navigation|breadcrumbs?|sidebar|related|share|sharing|social|comments?|disqus|"
    r"respond|footer|masthead|toolbar|pagination)(?:$|[\s_-])", re.I)
KEPT_AS_LINKS = frozenset("p h1 h2 h3 h4 h5 h6".split())
COMMENTS_NAME = re.compile(r"(?:^|\s)(?:comments?|disqus|respond)(?:$|[\s_-])", re.I)   # the section itself
ARTICLE_POINTS = 25


class Element:
    __slots__ = ("tag", "parent", "children", "side", "side_name", "score")

    def __init__(self, tag: str, parent: Element | None, side: bool = False, side_name: str = ""):
        self.tag, self.parent, self.side = tag, parent, side
        self.side_name = side_name           # class, id and role of a form or if they sound like a side element
        self.children: list[Element | str] = []
        self.score = 0.0


class TreeBuilder(HTMLParser):
    """Builds the element tree; ``root`` holds it after ``feed`` and ``close``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        for ended in ENDS.get(tag, ()):
            self._close(ended)
        named = dict(attrs)
        name = f"{named.get('class') or ''} {named.get('id') or ''} {named.get('role') or ''}"
        side = tag in LEFT_OUT or "hidden" in named or named.get("aria-hidden") == "true"
        side_name = name if tag == "form" or SIDE_NAME.search(name) else ""
        if tag == "header" and self._inside("article"):
            side, side_name = False, ""      # an article's own heading
        child = Element(tag, self.at, side, side_name)
        self.at.children.append(child)
        if tag not in VOID:
            self.at = child

    def handle_endtag(self, tag: str) -> None:
        self._close(tag, everywhere=tag in CLOSED_WITHIN)

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)

    def _inside(self, tag: str) -> bool:
        node = self.at
        while node and node.tag != tag:
            node = node.parent
        return node is not None

    def _close(self, tag: str, everywhere: bool = False) -> None:
        node = self.at
        while node.parent and node.tag != tag and (everywhere or node.tag not in CLOSED_WITHIN):
            node = node.parent
        if node.tag == tag and node.parent:
            self.at = node.parent


def _walk(node: Element) -> Iterator[Element]:
    """Elements in page order without those left out."""
    waiting = [node]
    while waiting:
        node = waiting.pop()
        yield node
        waiting += [c for c in reversed(node.children) if isinstance(c, Element) and not c.side]


def _own_text(node: Element) -> tuple[str, int]:
    """Text of an element without that of blocks inside it, and how much of it is links."""
    parts, links, waiting = [], 0, [(c, False) for c in reversed(node.children)]
    while waiting:
        child, in_link = waiting.pop()
        if isinstance(child, str):
            parts.append(child)
            links += len(child.strip()) * in_link
        elif not child.side and child.tag not in BLOCKS:
            waiting += [(c, in_link or child.tag == "a") for c in reversed(child.children)]
    return " ".join("".join(parts).split()), links


def _points(text: str, links: int) -> float:
    if not text:
        return 0.0
    points = min(1, len(text) / 25) + text.count(",") + min(3.0, len(text) / 100)
    return points * max(0.0, 1 - links / len(text))


def _judge_names(root: Element) -> None:
    """Leaves out forms and the elements named like side elements, except those that hold the article."""
    nodes = list(_walk(root))
    if not any(node.side_name for node in nodes):
        return
    points = dict.fromkeys(nodes, 0.0)       # of an element and all within it
    holds_article, in_article = set(), set()
    for node in nodes:
        if node.parent and (node.parent.tag == "article" or node.parent in in_article):
            in_article.add(node)
    for node in reversed(nodes):
        if node.tag in PARAGRAPHS:
            points[node] += _points(*_own_text(node))
        if node.parent:
            points[node.parent] += points[node]
            if node in holds_article or (node.tag in ("article", "main") and points[node]
                                         and not COMMENTS_NAME.search(node.side_name)):
                holds_article.add(node.parent)
    for node in nodes:
        if not node.side_name or node.tag in ("html", "body", "article", "main"):
            continue
        held = points[node] or _points(*_own_text(node))
        most = held >= points[root] if COMMENTS_NAME.search(node.side_name) else held * 2 > points[root]
        node.side = not (held and most or node in holds_article and node not in in_article)


def _score(root: Element) -> Element:
    """Gives points to containers and returns the best one."""
    best = root
    for node in _walk(root):
        if node.tag not in PARAGRAPHS:
            continue
        points = _points(*_own_text(node))
        if not points:
            continue
        # text straight inside a container counts for that container
        holder, share = (node if node.tag in ("div", "form", "section", "article", "main", "body") else node.parent), 1.0
        while holder and share > 0.1:
            holder.score += points * share
            holder, share = holder.parent, share / 2
    for node in _walk(root):
        if node.tag in ("article", "main") and node.score:
            node.score += ARTICLE_POINTS
        if node.score > best.score:
            best = node
    return best


def _blocks(node: Element) -> list[str]:
    """Texts of the blocks of an element in page order, white space made single."""
    out, open_parts = [], []

    def end_block() -> None:
        if text := " ".join("".join(open_parts).split()):
            out.append(text)
        open_parts.clear()

    waiting: list[Element | str | None] = [node]
    while waiting:
        child = waiting.pop()
        if child is None:
            end_block()
        elif isinstance(child, str):
            open_parts.append(child)
        elif child.tag == "br":
            open_parts.append(" ")
        elif not child.side or child is node:
            if child.tag in BLOCKS:
                end_block()
                waiting.append(None)
            waiting += reversed(child.children)
    end_block()
    return out


def _mostly_links(node: Element) -> bool:
    size, links, waiting = 0, 0, [(node, False)]
    while waiting:
        child, in_link = waiting.pop()
        if isinstance(child, str):
            size += len(child.strip())
            links += len(child.strip()) * in_link
        elif not child.side:
            waiting += [(c, in_link or child.tag == "a") for c in child.children]
    return links * 2 > size


def _beside(children: list[Element | str]) -> list[str]:
    """Texts of neighbours of the best element: blocks, and the text between them."""
    groups: list[Element] = []
    for child in children:
        if isinstance(child, Element) and child.tag in BLOCKS:
            groups.append(child)
        else:
            if not groups or groups[-1].tag != "":
                groups.append(Element("", None))
            groups[-1].children.append(child)
    return [text for g in groups if not g.side and (g.tag in KEPT_AS_LINKS or not _mostly_links(g)) for text in _blocks(g)]


def main_text(html: str | None) -> str:
    """The article of one page, its blocks joined by line feeds."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    _judge_names(builder.root)
    best = _score(builder.root)
    node = best
    while node.parent:                       # a part of an article stands for all of it
        node = node.parent
        if node.tag in ("article", "main"):
            best = node
    before, after, node = [], [], best
    while node.parent and best.tag not in ("article", "main"):
        around = node.parent.children
        at = around.index(node)
        before.append(_beside(around[:at]))
        after.append(_beside(around[at + 1:]))
        node = node.parent
    return "\n".join(text for part in (*reversed(before), _blocks(best), *after) for text in part)


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` and ``n_chars`` in place of the html column."""
    others = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, html_col):
            texts = [main_text(html) for html in batch.column(html_col).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in others], pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=[*others, "text", "n_chars"])

    schema = extended_schema(pages, others, "text string; n_chars bigint")
    return pages.select(*others, F.col(html_col)).mapInArrow(extract, schema)


def page_articles(spark: SparkSession, base: str) -> DataFrame:
    """Main text of each of the ``pages``."""
    return extract_pages(read_table(spark, base, "pages", ["page_id", "url", "html"]))
