"""The main text of web pages by composite text density.

Each element's density is its characters per tag, lowered where much of the
text is links. The element whose children's densities have the largest sum
lies in the article, or is it. All of the article counts, however short its
parts are. The lowest density on the way from that element up to the body is
the threshold for other parts of the page to count as text, too.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wastetrail.sources.tables import read_table

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z) | <[!?][^>]*> | <(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)> """
                   r"""| <(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S | re.X)
#: Elements whose content is no markup.
RAW = ("script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp", "noembed", "noframes")
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements within a line of text; all others start a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr"}
#: Elements that the start of another one ends, by the elements that do so.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}
#: Elements that never belong to an article.
ASIDE = {"nav", "aside", "footer", "form", "button", "select", "dialog", "menu", "svg", "object", "head"}
#: Words in class names, ids and roles of elements that never belong to an article.
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert(?:s|isements?|ising)?|sponsor(?:ed|s)?|promo(?:tion)?s?|banners?|cookies?|consent|notices?|"
    r"alert|popup|modal|newsletter|subscribe|nav(?:igation|bar)?|menu|breadcrumbs?|sidebar|aside|widgets?|masthead|"
    r"footer|comments?|replies|disqus|discussion|related|recommended|share|sharing|social|pagination|pager|toolbar|"
    r"contentinfo|complementary)(?:$|[\s_-])", re.I)
#: Words in class names, ids and roles of elements that hold a whole article.
ARTICLE_WORDS = re.compile(r"(?:^|[\s_-])(?:main|content|article|post|entry|story)(?:$|[\s_-])", re.I)
#: Elements whose ids are often made from an article's headings.
TITLED = {"section", "h1", "h2", "h3", "h4", "h5", "h6"}
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Node:
    """A block element: its own and all characters, those of links, and the tags below it."""

    name: str
    parent: "Node | None" = None
    aside: bool = False
    words: str = ""  # class names, id and role
    unsure: bool = False  # only an id that may be made from a heading speaks against it
    apart: bool = False  # it is unsure, or an element around it is
    same: int = 0  # open elements of its name within a line that it hides
    parts: list = field(default_factory=list)  # text and child nodes in page order
    chars: int = 0
    link_chars: int = 0
    tags: int = 1
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def _is_aside(name: str, words: str, parent: Node) -> bool:
    if name in ASIDE:
        return True
    if name == "header":  # a page's, not an article's own
        while parent and parent.name not in ("article", "main"):
            parent = parent.parent
        return parent is None
    if name == "article":  # one within another may be a comment on it
        while parent and parent.name != "article":
            parent = parent.parent
        if parent is None:
            return False
    return name not in ("html", "body", "main") and bool(words and ASIDE_WORDS.search(words))


def _names(attributes: str) -> list[tuple[str, str]]:
    """The class names, id and role among a tag's attributes, each with its kind."""
    return [(kind.lower(), "".join(m)) for kind, *m in NAMES.findall(attributes)] if attributes else []


def parse(page: str) -> Node:
    """The tree of block elements. Tags within a line leave no trace but the count of links.

    Those named as adverts or the like are nodes too, so that they can be left out. End tags without a
    start are skipped, and open elements end with their parent.
    """
    root = node = Node("body")
    open_links, at = 0, 0
    opened = Counter()  # names of the elements around the current place

    def leave(to: Node) -> None:
        nonlocal node
        while node is not to:
            opened[node.name] -= 1
            node = node.parent

    def add(text: str) -> None:
        if text and not node.aside:
            text = html.unescape(text)
            node.parts.append(text)
            size = len("".join(text.split()))
            node.chars += size
            node.link_chars += size if open_links else 0

    while token := TOKEN.search(page, at):
        add(page[at:token.start()])
        at = token.end()
        end, name, attributes = token.group(1, 2, 3) if token[2] else token.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if name in RAW:
            if not end:
                close = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
                at = close.end() if close else len(page)
        elif name in INLINE and end and opened[name]:
            while node.name != name:
                leave(node.parent)
            if node.same:
                node.same -= 1
            else:
                leave(node.parent)
        elif name in INLINE and node.name == name:
            node.same += 1
        elif name in INLINE and attributes and ASIDE_WORDS.search(" ".join(m for k, m in _names(attributes) if k != "id")):
            node.parts.append(Node(name, node, True))
            node = node.parts[-1]
            opened[name] += 1
        elif name == "a":
            open_links = 0 if end else 1
            node.link_tags += not end
            node.tags += not end
        elif name in INLINE:
            continue
        elif name in VOID:
            node.parts.append(" ")
        elif end:
            if opened[name]:
                while node.name != name:
                    leave(node.parent)
                leave(node.parent)
            node.parts.append(" ")
        elif name not in ("html", "body"):
            above = node
            if node.name == "p" or node.name in ENDED_BY and name in ENDED_BY[node.name]:
                above = node.parent
            elif name in ENDED_BY:
                while above.parent and above.name not in ("ul", "ol", "dl", "table", "select") and \
                        not (above.name in ENDED_BY and name in ENDED_BY[above.name]):
                    above = above.parent
                above = above.parent if above.name in ENDED_BY and name in ENDED_BY[above.name] else node
            names = _names(attributes)
            words, others = " ".join(m for _, m in names), " ".join(m for kind, m in names if kind != "id")
            aside = _is_aside(name, words, above)
            unsure = aside and (name in TITLED or "section" in others.split()) and not _is_aside(name, others, above)
            new = Node(name, above, above.aside or aside and not unsure, words, unsure, above.apart or unsure)
            above.parts.append(new)
            leave(above)
            node, open_links = new, 0
            opened[name] += 1
    add(page[at:])
    return root


def _in_order(root: Node) -> list[Node]:
    """All nodes that can hold an article's text, parents before children."""
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        found.append(node)
        waiting += [p for p in reversed(node.parts) if isinstance(p, Node) and not p.aside]
    return found


def _article_around(node: Node) -> Node:
    """The whole article that the node is in or is: the outermost article element, else main, else one named so."""
    way = [node]
    while way[-1].parent:
        way.append(way[-1].parent)
    for holds in (lambda n: n.name == "article", lambda n: n.name == "main", lambda n: ARTICLE_WORDS.search(n.words)):
        if found := [n for n in way if holds(n)]:
            return found[-1]
    return node


def main_text(page: str | None) -> str:
    """The article's text, blocks joined by one space; empty if the page has none."""
    root = parse(page or "")
    nodes = _in_order(root)
    own = {id(n): (n.chars, n.link_chars) for n in nodes}
    adds = lambda n: n.parent and (n.parent.apart or not n.apart)  # what is unsure doesn't help to find the article
    for node in reversed(nodes):
        if adds(node):
            for count in ("chars", "link_chars", "tags", "link_tags"):
                setattr(node.parent, count, getattr(node.parent, count) + getattr(node, count))
    share = root.link_chars / max(1, root.chars)

    def density(chars: int, link_chars: int, tags: int, link_tags: int) -> float:
        if not chars:
            return 0.0
        base = math.log(chars / max(1, chars - link_chars) * link_chars + share * chars + math.e)
        return chars / tags * math.log(chars / max(1, link_chars) * tags / max(1, link_tags) + 1, max(base, 1.01))

    for node in nodes:
        node.density = density(node.chars, node.link_chars, node.tags, node.link_tags)
        node.density_sum += density(*own[id(node)], 1, 0)  # text of its own counts as a child
        if adds(node):
            node.parent.density_sum += node.density
    if root.chars:
        nodes = [n for n in nodes if not n.apart]
    best = max(nodes, key=lambda n: n.density_sum)
    threshold, above = best.density, best
    while above := above.parent:
        threshold = min(threshold, above.density)
    taken = {id(_article_around(best))}
    for node in nodes:  # parts beside the article that are as dense as the way to it
        if node.density >= threshold and node.chars and not any(isinstance(p, Node) for p in node.parts):
            taken.add(id(node))
    words, waiting = [], [(root, False)]
    while waiting:
        part, inside = waiting.pop()
        if isinstance(part, str):
            words.append(part)
        elif not part.aside:
            inside = inside or id(part) in taken
            if part.unsure and (not inside or part.link_chars * 2 > part.chars):
                continue
            waiting.append((" ", True))
            waiting += [(p, inside) for p in reversed(part.parts) if inside or isinstance(p, Node)]
            waiting.append((" ", True))
    return " ".join("".join(words).split())


def extract_main_text(page: Column) -> Column:
    """The main text of each page as a column; a null page has none, so it is empty."""
    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None)

    return texts(page)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    pages = read_table(spark, base_dir, "pages")
    return (pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
