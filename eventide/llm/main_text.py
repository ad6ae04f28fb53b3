"""The main text of web pages by composite text density.

A block's density is its characters per tag, lowered the more of them are
links.  Sums of the children's densities are highest where many dense
paragraphs stand side by side, which is the article.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
SILENT = {"script", "style", "noscript", "template", "iframe", "object", "svg", "head", "title"}
#: Elements that stand beside the article: menus, side matter, forms.
BESIDE = {"nav", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu"}
#: The same by words in class, id or role.
BESIDE_WORDS = frozenset("""
    ad ads advert adverts advertisement advertising banner promo sponsor sponsored
    nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar masthead
    footer header sidebar aside widget related share sharing social
    cookie cookies consent notice notices popup modal overlay newsletter subscribe
    comment comments disqus replies login signup search complementary contentinfo
    """.split())
#: Words that go with them in names of blocks inside an article, as in "share-buttons".
BLOCK_WORDS = frozenset("area bar block box buttons container content form group inner item items "
                        "links list post posts section slot unit widget wrap wrapper".split())
#: Elements whose text is taken whatever their names, if the article is around them.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "blockquote", "pre", "td", "dd", "dt"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that never hold others.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
#: Elements that stay inside a line of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn",
          "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span",
          "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "img", "wbr", "br"}
#: The elements that a new one of a kind ends, and those that keep it from doing so.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}),
        "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
        "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
                     r"""|<(/?)([a-z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.I | re.S)
_END = {tag: re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I) for tag in SILENT}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.I)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Node:
    __slots__ = ("tag", "parent", "beside", "named", "chars", "tags", "link_chars", "link_tags",
                 "total", "last")

    def __init__(self, tag: str, parent: int, beside: bool, named: bool = False):
        self.tag, self.parent, self.beside, self.named = tag, parent, beside, named
        self.chars = self.link_chars = self.link_tags = 0
        self.tags, self.total, self.last = 1, 0.0, 0


def _is_beside(tag: str, attributes: str, in_article: bool) -> bool:
    return tag not in ("main", "article") and bool(
        tag in BESIDE or tag == "header" and not in_article or _HIDDEN.search(attributes))


def _is_named_beside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ("main", "article"):
        return False
    names = " ".join("".join(found) for found in _NAMES.findall(attributes)).split()
    words = [{w.lower() for w in _NAME_WORDS.findall(name)} for name in names]
    if not in_article:
        return any(not BESIDE_WORDS.isdisjoint(w) for w in words)
    # there a name must speak of nothing else: "ad-slot" does, "ad-hoc" doesn't
    return tag not in PROSE and any(
        w <= BESIDE_WORDS | BLOCK_WORDS and not (BESIDE_WORDS - {"header"}).isdisjoint(w)
        for w in words)


def _parse(html: str) -> tuple[list[_Node], list[tuple[int, str]]]:
    """The page's blocks as a tree in page order, and each block's texts."""
    nodes, open_, texts = [_Node("html", -1, False)], [0], []
    line: list[str] = []
    links = at = articles = 0
    inside = Counter()  # open elements by tag
    unclosed = set()    # silent elements without a further end

    def flush() -> None:
        if line and (text := " ".join(unescape("".join(line)).split())):
            texts.append((open_[-1], text))
        line.clear()

    def close(depth: int) -> None:
        nonlocal articles
        flush()
        while len(open_) > depth:
            articles -= nodes[open_[-1]].tag in ("article", "main")
            inside[nodes[open_[-1]].tag] -= 1
            nodes[open_.pop()].last = len(nodes) - 1

    def add(text: str) -> None:
        if text:
            line.append(text)
            size = len(text) - text.count(" ")
            nodes[open_[-1]].chars += size
            nodes[open_[-1]].link_chars += size * (links > 0)

    while found := _MARKUP.search(html, at):
        add(html[at:found.start()])
        at = found.end()
        end, tag, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag in SILENT:
            if not end and tag != "head" and not (tag == "svg" and attributes.endswith("/")):
                stop = None if tag in unclosed else _END[tag].search(html, at)
                if stop:
                    at = stop.end()
                    continue
                unclosed.add(tag)
                if tag in ("script", "style"):
                    at = len(html)
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if end else 1
                nodes[open_[-1]].link_tags += not end
            elif tag == "br":
                line.append(" ")
            continue
        if end:
            depth = inside[tag] and next((d for d in range(len(open_) - 1, 0, -1) if nodes[open_[d]].tag == tag), 0)
            close(depth) if depth else flush()
            continue
        links = 0
        flush()
        ends, keeps = ENDS.get(tag, ({"p"}, set()))
        for depth in range(len(open_) - 1, 0, -1) if any(inside[t] for t in ends) else ():
            if nodes[open_[depth]].tag in ends:
                close(depth)
            if nodes[open_[depth - 1]].tag in keeps or tag not in ENDS:
                break
        if tag in ("html", "body"):
            continue
        above = open_[-1]
        nodes.append(_Node(tag, above, nodes[above].beside or _is_beside(tag, attributes, articles > 0),
                           _is_named_beside(tag, attributes, articles > 0)))
        if tag in VOID:
            nodes[-1].last = len(nodes) - 1
        else:
            open_.append(len(nodes) - 1)
            inside[tag] += 1
            articles += tag in ("article", "main")
    add(html[at:])
    close(0)
    return nodes, texts


def _leave_out_named(nodes: list[_Node]) -> None:
    """Mark blocks as side matter by their names, but not those around the article.

    A name may speak of what else is on the page, as "with-sidebar" does.  So
    it doesn't count on a block around the main element, around an article
    longer than all that stays without named blocks, or with most of the
    page's plain text when next to nothing stays without it.
    """
    if not any(n.named for n in nodes):
        return
    text = [n.chars - n.link_chars for n in nodes]  # outside links, of whole blocks
    stays = text.copy()  # the same without named blocks
    for i in range(len(nodes) - 1, 0, -1):
        if not nodes[i].beside:
            text[nodes[i].parent] += text[i]
            stays[nodes[i].parent] += 0 if nodes[i].named else stays[i]
    kept = stays[0]
    around = [i for i, n in enumerate(nodes) if n.tag == "main" and not n.beside]
    articles = [i for i, n in enumerate(nodes) if n.tag == "article" and not n.beside]
    longest = max(articles, key=lambda i: text[i], default=0)
    if not around and text[longest] > kept:
        around = [longest]
    for at in around:
        while at > 0:
            kept += stays[at] if nodes[at].named else 0
            nodes[at].named = False
            at = nodes[at].parent
    for i, node in enumerate(nodes[1:], 1):
        if node.named and not nodes[node.parent].beside \
                and 2 * text[i] > text[0] and text[i] > 10 * kept:
            kept += stays[i]
            node.named = False
        node.beside = node.beside or node.named or nodes[node.parent].beside


def _density(node: _Node, page: _Node) -> float:
    """Characters per tag, lowered by the share of links in characters and tags."""
    if not node.chars:
        return 0.0
    plain = node.chars / node.tags
    if not page.link_chars:
        return plain
    links, rest = max(node.link_chars, 1), max(node.chars - node.link_chars, 1)
    base = math.log(node.chars / rest * node.link_chars
                    + page.link_chars / page.chars * node.chars + math.e)
    free = node.chars / links * node.tags / max(node.link_tags, 1)
    return plain * max(0.0, math.log(max(free, 1.0)) / math.log(max(base, 1.1)))


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, one on each line.

    Menus, headers, footers, side matter, adverts, forms and comments go
    first.  Of the blocks at least as dense as the thinnest one between the
    densest block and the page's body, the one with the highest sum over its
    children is the article, or the article element around it.  Without such an
    element, equally dense blocks beside it belong to it too.  Empty for pages
    without text and null ones.
    """
    nodes, texts = _parse(html or "")
    _leave_out_named(nodes)
    for node in reversed(nodes[1:]):
        if not node.beside:
            above = nodes[node.parent]
            above.chars += node.chars
            above.tags += node.tags
            above.link_chars += node.link_chars
            above.link_tags += node.link_tags
    densities = [0.0 if n.beside else _density(n, nodes[0]) for n in nodes]
    for node, density in zip(nodes[1:], densities[1:]):
        nodes[node.parent].total += density
    at = max(range(len(nodes)), key=lambda i: (densities[i], -i))
    threshold = densities[at]
    while at > 0:
        at = nodes[at].parent
        threshold = min(threshold, densities[at])
    best = max((i for i in range(len(nodes)) if densities[i] >= threshold),
               key=lambda i: (max(nodes[i].total, densities[i] if nodes[i].last == i else 0), -i))
    around = best
    while around > 0:
        if nodes[around].tag in ("article", "main"):
            best = around
        around = nodes[around].parent
    first, last = best, nodes[best].last
    if nodes[best].tag not in ("article", "main"):
        first, last = _with_neighbours(nodes, densities, best, threshold)
    return "\n".join(text for i, text in texts if first <= i <= last and not nodes[i].beside)


def _with_neighbours(nodes: list[_Node], densities: list[float], best: int,
                     threshold: float) -> tuple[int, int]:
    """First and last block of the article: ``best`` and what goes on beside it.

    An article may be cut into sections.  Blocks beside ``best``, or beside one
    around it, belong to it if they are as dense as ``threshold`` and mostly
    not links; so do the headings right before and all that stands between.
    """
    inside, at = set(), best
    while at > 0:
        at = nodes[at].parent
        inside.add(at)
    first, last = best, nodes[best].last
    beside_best = [i for i, n in enumerate(nodes) if i and n.parent in inside and i not in inside
                   and not n.beside and n.chars]
    for i in beside_best:
        if densities[i] >= threshold and 2 * nodes[i].link_chars < nodes[i].chars:
            first, last = min(first, i), max(last, nodes[i].last)
    for i in reversed(beside_best):
        if i < first and nodes[i].last == first - 1 and nodes[i].tag in HEADINGS:
            first = i
    return first, last


def page_text(html: Column) -> Column:
    """The main text of a column of pages; see ``main_text``."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return extract(html)
