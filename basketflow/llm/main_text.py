"""Main text of web pages by composite text density.

Each element of a page gets a density: its characters per tag, scaled down by
the share of them that are links.  The sum of its children's densities is
highest at the element that holds the article's paragraphs.  An <article> or
<main> around it only adds what else belongs to the story, such as its title.
Parts that are never article text (menus, forms,
notices, comments and the like) are cut before, by tag and by name.  Names also
tell how a page is laid out ("has-sidebar", "comments-open"), so one that marks
most of the page's text cuts nothing.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A comment, a closing tag, an opening tag with its attributes, or another declaration.
_MARKUP = re.compile(
    r"<!--(?:.*?--!?>|.*\Z)"
    r"|</([a-zA-Z][^\s/>]*)[^>]*(?:>|\Z)"
    r"|<([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?:>|\Z)|[^>]*(?:>|\Z))"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S,
)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+)))?")
_NOT_SHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.I)

RAW_TEXT = frozenset("script style textarea title xmp iframe noembed noframes".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CUT = frozenset(
    "aside button canvas datalist dialog footer form head iframe menu nav noembed noframes noscript object script "
    "select style svg template textarea title xmp".split()
)
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr "
    "ul".split()
)
ARTICLE = frozenset(["article", "main"])
HOLDERS = frozenset("html article main div section td blockquote".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 header hgroup".split())
# Elements that end a block of text; others, such as icons, stand inside one.
EDGES = BLOCKS | {"aside", "dialog"}
LISTS = frozenset(["div", "section", "ul", "ol", "table"])
# Elements whose names say nothing about what they are: heading ids are often made of the heading's words.
UNNAMED = frozenset("h1 h2 h3 h4 h5 h6 main p".split())
# Open elements that a new one of the same kind ends, and what keeps them open.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = frozenset("ul ol menu dl table".split())
# Words in class, id, role or label of parts that are not the article.
CUT_NAMES = frozenset(
    "ad ads adv advert advertisement adverts advertising banner breadcrumb breadcrumbs comment commentlist comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice notices outbrain pagination popup promo promoted promotion recommended related replies respond share "
    "sharing sidebar signup social sponsor sponsored subscribe taboola toolbar widget widgets".split()
)
# Parts that may be longer than the article, and words that stand beside these in a name of the part itself.
# A name with any other word, such as "related-work" or "has-sidebar", says nothing.
ASIDES = frozenset(
    "ad ads adv advert advertisement adverts advertising comment commentlist comments consent cookie cookies disqus gdpr outbrain "
    "recommended related replies respond taboola".split()
)
PART_NAMES = CUT_NAMES | frozenset(
    "area article articles bar block body bottom box button buttons container content entry form global inner item "
    "items left link links list main outer page post posts primary right secondary section site slot stories thread "
    "top wrap wrapper".split()
)
# Words in the names of a site's header, which an article's header has not.
SITE_NAMES = frozenset("banner global masthead page site top".split())


class _Node:
    __slots__ = ("tag", "parent", "children", "parts", "chars", "tags", "link_chars", "link_tags", "density", "names")

    def __init__(self, tag: str, parent: _Node | None, names: frozenset[str] = frozenset()):
        self.tag, self.parent, self.names = tag, parent, names
        self.children: list[_Node] = []
        self.parts: list[str | _Node | None] = []  # None ends a block
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0
        if parent is not None:
            parent.children.append(self)
            parent.parts.append(self)


def _is_cut(tag: str, attributes: dict[str, str], names: frozenset[str], inside: _Node) -> bool:
    """True for parts that cannot hold the article, whatever their length."""
    if tag in CUT:
        return True
    if tag in ("html", "body", "main"):
        return False
    if tag == "header" and not _within(inside, ARTICLE):  # an article's own header holds its title
        named = " ".join(attributes.get(x, "") for x in ("class", "id", "role")).lower()
        return inside.parent is None or not SITE_NAMES.isdisjoint(_words(named))
    if "hidden" in attributes or attributes.get("aria-hidden", "").strip().lower() == "true":
        return True
    if _NOT_SHOWN.search(attributes.get("style", "")):
        return True
    own = {*attributes.get("class", "").lower().split(), *attributes.get("id", "").lower().split()}
    return tag != "article" and any(_words(x) & ASIDES for x in names & own)


def _attributes(text: str) -> dict[str, str]:
    found: dict[str, str] = {}
    for name, a, b, c in _ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), a or b or c)
    return found


def _words(name: str) -> set[str]:
    return set(re.findall("[a-z]+", name))


def _cut_names(attributes: dict[str, str]) -> frozenset[str]:
    """The element's names that are those of parts that are not the article."""
    names = " ".join(attributes.get(x, "") for x in ("class", "id", "role")).lower().split()
    names.append(attributes.get("aria-label", "").lower())
    return frozenset(x for x in names if _words(x) <= PART_NAMES and _words(x) & CUT_NAMES)


def _within(node: _Node | None, tags: frozenset[str]) -> _Node | None:
    while node is not None and node.tag not in tags:
        node = node.parent
    return node


def _close(node: _Node, tags: set[str] | frozenset[str], scopes: frozenset[str], opened: Counter[str]) -> _Node:
    """The element that is open after the nearest open one of ``tags`` has ended; ``opened`` counts open elements."""
    if not any(opened[tag] for tag in tags):
        return node
    at = node
    while at.parent is not None and at.tag not in scopes:
        if at.tag in tags:
            while node is not at.parent:
                opened[node.tag] -= 1
                node = node.parent
            return node
        at = at.parent
    return node


def parse(page: str) -> _Node:
    """The page's element tree without the parts that are cut."""
    root = at = _Node("html", None)
    opened: Counter[str] = Counter()
    cut: list[str] = []  # open elements from the outermost cut one on
    cut_open: Counter[str] = Counter()
    end = 0
    size = len(page)
    while end < size:
        found = _MARKUP.search(page, end)
        text = page[end : found.start() if found else size]
        if text and not cut:
            at.parts.append(html.unescape(text))
        if not found:
            break
        end = found.end()
        closing, opening = found[1], found[2]
        if closing:
            tag = closing.lower()
            if cut:
                while cut_open[tag]:
                    last = cut.pop()
                    cut_open[last] -= 1
                    if last == tag:
                        break
            elif tag == "br":
                at.parts.append(" ")
            elif tag not in ("html", "body"):
                at = _close(at, {tag}, frozenset(), opened)
        elif opening:
            tag, attributes = opening.lower(), found[3]
            if tag in RAW_TEXT:  # no markup inside, up to its own end tag
                stop = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>?", re.I).search(page, end)
                end = stop.end() if stop else size
            elif cut:
                if tag not in VOID:
                    cut.append(tag)
                    cut_open[tag] += 1
            elif tag in VOID:
                at.tags += 1
                at.parts.append(None if tag == "hr" else " " if tag == "br" else "")
            elif tag not in ("html", "body"):
                if tag in BLOCKS:
                    at = _close(at, {"p"}, SCOPES | ARTICLE | {"td", "th", "div", "section"}, opened)
                if tag in ENDED_BY:
                    at = _close(at, ENDED_BY[tag], SCOPES, opened)
                known = _attributes(attributes.rstrip(">/ ")) if attributes else {}
                named = known and tag not in UNNAMED
                names = _cut_names(known) if named else frozenset()
                if _is_cut(tag, known, names, at):
                    cut.append(tag)
                    cut_open[tag] += 1
                    at.parts.append(None if tag in EDGES else "")
                else:
                    at = _Node(tag, at, names)
                    opened[tag] += 1
    _cut_by_name(root)
    return root


def _cut_by_name(root: _Node) -> None:
    """Cut named parts, but none whose name marks most of the page's text outside links."""
    nodes = _in_order(root)
    if not any(node.names for node in nodes):
        return
    plain: dict[_Node, int] = {}
    for node in reversed(nodes):
        own = sum(len(x) - x.count(" ") for x in node.parts if isinstance(x, str))
        plain[node] = 0 if node.tag == "a" else own + sum(plain[x] for x in node.children)
    marked: Counter[str] = Counter()
    around: dict[_Node | None, frozenset[str]] = {None: frozenset()}
    for node in nodes:
        for name in node.names - around[node.parent]:
            marked[name] += plain[node]
        around[node] = around[node.parent] | node.names if node.names else around[node.parent]
    cut = {x for x in nodes if x.names and all(2 * marked[name] <= plain[root] for name in x.names)}
    for node in nodes:
        if not cut.isdisjoint(node.children):
            node.parts = [(None if x.tag in EDGES else "") if x in cut else x for x in node.parts]
            node.children = [x for x in node.children if x not in cut]


def _in_order(root: _Node) -> list[_Node]:
    nodes = [root]
    for node in nodes:
        nodes.extend(node.children)
    return nodes


def _measure(nodes: list[_Node]) -> None:
    """Characters, tags and densities of every element; ``nodes`` lists parents before children."""
    for node in reversed(nodes):
        own = sum(len(x) - x.count(" ") for x in node.parts if isinstance(x, str))
        node.chars += own
        node.tags += 1
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags
        if node.parent is not None:
            for name in ("chars", "tags", "link_chars", "link_tags"):
                setattr(node.parent, name, getattr(node.parent, name) + getattr(node, name))
    body = nodes[0]
    share = body.link_chars / max(body.chars, 1)
    for node in nodes:
        c, lc = node.chars, node.link_chars
        if c:
            base = math.log(c / max(c - lc, 1) * lc + share * c + math.e)
            tilt = c / max(lc, 1) * node.tags / max(node.link_tags, 1)
            node.density = c / node.tags * math.log(max(tilt, 1.0)) / base


def _plain(node: _Node) -> int:
    """Characters outside links."""
    return node.chars - node.link_chars


def _lists_links(node: _Node) -> bool:
    return node.tag in LISTS and node.link_tags > 1 and node.link_chars * 2 > node.chars


def _drop_articles(nodes: list[_Node], story: _Node) -> None:
    """Empty each <article> outside the story's element: these are other articles, or teasers of them."""
    inside = {*_in_order(story)}
    for node in reversed(nodes):
        if node.tag == "article" and node not in inside:
            above = node.parent
            while above is not None:
                for name in ("chars", "link_chars", "link_tags"):
                    setattr(above, name, getattr(above, name) - getattr(node, name))
                above = above.parent
            node.parts = []


def _path_threshold(node: _Node) -> float:
    """The lowest density between the story and the page's body: parts with links below it are not of the story."""
    lowest = node.density
    while node.parent is not None:
        node = node.parent
        lowest = min(lowest, node.density)
    return lowest


def _with_other_parts(article: _Node) -> _Node:
    """The element around a story in several long <article> parts of one <main>, without shorter ones."""
    around = article.parent
    if not _within(around, frozenset(["main"])):
        return article
    others = [x for x in around.children if x.tag == "article" and x is not article]
    if not any(2 * _plain(x) > _plain(article) for x in others):
        return article
    for other in others:
        if 2 * _plain(other) <= _plain(article):
            other.parts = []
    return around


def _choose(root: _Node) -> _Node:
    """The element whose subtree is the article."""
    nodes = _in_order(root)
    _measure(nodes)
    best = max(nodes, key=lambda n: sum(c.density for c in n.children) or n.density)
    # With few paragraphs the sum may be highest above them: go down to where most of the text is.
    while part := next((c for c in best.children if 2 * _plain(c) > _plain(best)), None):
        best = part
    best = _within(best, HOLDERS) or root
    article = _within(best, ARTICLE)
    if article is not None and article.tag == "article":
        return _with_other_parts(article)
    threshold = _path_threshold(best)
    _drop_articles(nodes, best)
    if article is not None:
        return article
    inside = {*_in_order(best)}
    if best is root:  # the site's menus stand before the story
        for part in best.children:
            if _lists_links(part):
                part.parts = []
            elif part.chars and part.tag not in HEADINGS:
                break
    # Headings and short paragraphs beside the densest part belong to it, lists of links do not.
    while best.parent is not None:
        above = best.parent
        links, rest = above.link_chars - best.link_chars, above.chars - best.chars
        if links * 2 > rest:
            break
        best = above
    for node in _in_order(best):
        sparse = node.tag in LISTS and node.link_tags > 1 and node.density < threshold
        if node not in inside and (sparse or _lists_links(node)):
            node.parts = []
    return best


def _text(root: _Node) -> str:
    """Blocks in page order, white space inside them made single spaces."""
    blocks: list[list[str]] = [[]]
    stack: list[str | _Node | None] = [root]
    while stack:
        part = stack.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        else:
            edge = None if part.tag in EDGES else " " if part.tag in ("td", "th", "option") else ""
            stack.append(edge)
            stack.extend(reversed(part.parts))
            stack.append(edge)
    texts = (" ".join("".join(block).split()) for block in blocks)
    return "\n\n".join(text for text in texts if text)


def main_text(page: str | None) -> str:
    """The article text of one page; empty if the page is null or has none."""
    return _text(_choose(parse(page))) if page else ""


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Columns ``page`` (the input row) and ``text``, the article text of its HTML.

    Null and empty pages give an empty text.  Markup that is cut off or never
    closed ends with the page.  Repeated rows are extracted alike; the input's
    own columns stay inside ``page``, whatever their names.
    """

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    return pages.select(F.struct("*").alias("page"), extract(F.col(html_col)).alias("text"))
