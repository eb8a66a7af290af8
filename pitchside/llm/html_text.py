"""The main text of web pages, by composite text density.

Every node of a page's tree gets a density: its characters per tag, lowered
where much of its text is link text compared with the page as a whole.  A
node's density sum adds those of its text and of the blocks right below it; bold
words and line breaks are part of their block.  The node with the largest sum is
the densest part of the text.  It is widened to the article or main element
around it, or else to the node that also holds its heading and loose text.

Outside that node, a part of the page counts if it is as dense as the thinnest
node on the path from the densest part to the body, if it is a further section
of the same kind, or if it is the top heading of a text that has none.

Menus, footers, adverts, comments and the like never count as text.  Names such
as ``sidebar`` or ``header`` are also given to what surrounds a whole page, so
such a part stays if it holds every article of the page, or most of its text
where there is no article.
"""

from __future__ import annotations

import html
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pitchside.llm.batches import slices

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*+)", re.S)
ATTRIBUTES = re.compile(r"""[^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+>""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
                  "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td "
                  "tfoot th thead tr ul".split())
# elements that never show text of an article
SILENT = frozenset("script style noscript template button select textarea iframe object svg canvas head title input "
                   "label".split())
# elements, classes, ids and roles of parts that are never text of the article
ASIDE = frozenset("nav footer aside menu dialog".split())
NOISE = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion breadcrumb breadcrumbs "
                  "comment comments respond replies cookie cookies consent notice newsletter subscribe signup share sharing "
                  "related recommended pagination pager complementary contentinfo site-header site-footer page-footer "
                  "main-nav main-menu site-navigation nav-menu comment-list comments-area comment-body comment-form "
                  "cookie-banner cookie-notice cookie-consent related-posts related-articles share-buttons social-share "
                  "social-links newsletter-signup search-form ad-banner ad-container ad-slot".split())
# names of places on a page, which may also surround its text
PLACES = frozenset("banner nav navbar navigation menu sidebar side-bar footer header masthead popup modal social widget "
                   "toolbar search login".split())
ARTICLES = frozenset(("article", "main"))
# blocks that lay out a page; all others are text of what surrounds them
LAYOUT = frozenset("html body div center table tbody tr td section article main".split())


class Node:
    __slots__ = ("tag", "kind", "parent", "parts", "aside", "marked", "item", "chars", "tags", "link_chars", "link_tags",
                 "density", "total")

    def __init__(self, tag: str, parent: Node | None, names: list[str], marked: frozenset | None):
        self.tag, self.kind, self.parent, self.marked, self.aside, self.parts = tag, names, parent, marked, False, []
        # the open paragraph or list item that a new block would end
        self.item = self if tag in ("p", "li") else None if tag in BLOCK or parent is None else parent.item
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def _names(attributes: str) -> list[str]:
    """The words of a tag's class, id and role."""
    return " ".join(filter(None, sum(NAMES.findall(attributes), ()))).lower().split() if attributes else []


def _marked(tag: str, names: list[str], inside_article: bool) -> frozenset | None:
    """``NOISE`` or ``PLACES``, as a node's tag or names say, or None."""
    if tag in ("body", "html"):
        return None
    if tag in ASIDE or not NOISE.isdisjoint(names):
        return NOISE
    return PLACES if tag == "form" or tag == "header" and not inside_article or not PLACES.isdisjoint(names) else None


def set_asides(nodes: list[Node]) -> None:
    """Decide which nodes are no part of the text, now that all they hold is known."""
    plain, articles, page = dict.fromkeys(nodes, 0), dict.fromkeys(nodes, 0), nodes[0]
    for node in reversed(nodes):
        if node.tag in SILENT or node.marked is NOISE:
            plain[node] = articles[node] = 0
            continue
        # text of links is left out, or a long menu would pass for most of a page
        plain[node] = 0 if node.tag == "a" else plain[node] + sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        articles[node] += node.tag in ARTICLES
        if node.parent is not None:
            plain[node.parent] += plain[node]
            articles[node.parent] += articles[node]
    for node in nodes:
        around = articles[node] == articles[page] if articles[page] else 2 * plain[node] > plain[page]
        node.aside = (node.tag in SILENT or node.marked is NOISE or node.marked is PLACES and not around
                      or node.parent is not None and node.parent.aside)


def parse(page: str) -> list[Node]:
    """The page's nodes in page order, the root first; text stands between child nodes in ``parts``."""
    root = node = Node("html", None, [], None)
    nodes, at, articles, quoted = [root], 0, 0, True
    while True:
        match = TOKEN.search(page, at)
        text = page[at:match.start() if match else len(page)]
        if text:
            node.parts.append(html.unescape(text))
        if not match:
            return nodes
        at, tag = match.end(), (match[2] or "").lower()
        if not tag:
            continue
        inside = ATTRIBUTES.match(page, at) if quoted else None
        # after an unclosed quote, a tag ends at the next bracket
        quoted = inside is not None
        end = inside.end() if inside else page.find(">", at) + 1
        if not end:
            return nodes
        attributes, at = page[at:end - 1], end
        if tag == "html":
            continue
        if match[1]:
            up = node
            while up is not None and up.tag != tag:
                # a stray end tag of a phrase does not close the block around it
                up = None if up.tag in BLOCK and tag not in BLOCK else up.parent
            if up is not None and up.parent is not None:
                articles -= up.tag in ARTICLES
                node = up.parent
            continue
        if tag in BLOCK:
            while node.item is not None and (node.item.tag == "p" or tag == "li"):
                node = node.item.parent
        names = _names(attributes)
        child = Node(tag, node, names, _marked(tag, names, articles > 0))
        node.parts.append(child)
        nodes.append(child)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not attributes.endswith("/"):
            node = child
            articles += tag in ARTICLES


def measure(nodes: list[Node]) -> None:
    """Set every node's density and density sum."""
    loose = {}
    for node in reversed(nodes):
        own = loose[node] = 0 if node.aside else sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        node.chars += own
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent is not None and not node.aside:
            up = node.parent
            up.chars, up.tags = up.chars + node.chars, up.tags + node.tags + (node.tag not in VOID)
            up.link_chars, up.link_tags = up.link_chars + node.link_chars, up.link_tags + node.link_tags
    page = nodes[0]
    share = page.link_chars / max(page.chars, 1)

    def density(chars: int, tags: int, link_chars: int, link_tags: int) -> float:
        plain = max(chars - link_chars, 1)
        base = math.log(chars * max(link_chars, 1) / plain + share * chars + math.e)
        ratio = chars / max(link_chars, 1) * max(tags, 1) / max(link_tags, 1)
        return chars / max(tags, 1) * max(math.log(max(ratio, 1.0)) / base, 0.0)

    for node in reversed(nodes):
        if node.chars:
            node.density = density(node.chars, node.tags, node.link_chars, node.link_tags)
        if loose[node] and node.tag != "a":
            node.total += density(loose[node], 1, 0, 0)
        up = node.parent
        # the parts that a page is laid out in do not add up to one text
        if up is not None and not (up.tag in ("html", "body") and node.tag in LAYOUT):
            up.total += node.density if node.tag in BLOCK else node.total


def _drop_link_lists(nodes: list[Node], top: Node) -> None:
    """Make blocks beside ``top`` asides that hold several links and hardly any other text."""
    around, up = set(), top
    while up is not None:
        around.add(up)
        up = up.parent
    inside = {top}
    for node in nodes[1:]:
        if node.parent in inside:
            inside.add(node)
        elif node.tag in BLOCK and node not in around and node.link_tags > 1 and node.link_chars > 0.9 * node.chars:
            node.aside = True


def _has_text(node: Node) -> bool:
    """Whether headings, paragraphs, lists or loose words stand right in a node."""
    return any(p.strip() if isinstance(p, str) else not p.aside and p.tag not in LAYOUT and p.chars > p.link_chars
               for p in node.parts)


def _titled(node: Node) -> bool:
    waiting = [node]
    while waiting:
        node = waiting.pop()
        if node.tag == "h1" and node.chars:
            return True
        waiting += [p for p in node.parts if isinstance(p, Node) and not p.aside]
    return False


def _widened(top: Node) -> Node:
    """The node that holds all of the text of which ``top`` is the densest part."""
    path = [top]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    for node in reversed(path):
        if node.tag in ARTICLES:
            return node
    for node, up in zip(path, path[1:]):
        if node.tag in LAYOUT and (up.tag in ("html", "body") or _titled(node) or not _has_text(up)):
            return node
    return path[-1]


def content(nodes: list[Node]) -> list[Node]:
    """The roots of the subtrees that hold the main text, in page order."""
    top = path = max((n for n in nodes if n.tag in BLOCK and not n.aside), key=lambda n: n.total)
    threshold = top.density
    while path.parent is not None and path.tag != "body":
        path = path.parent
        threshold = min(threshold, path.density)
    text, above = _widened(top), set()
    if text.tag not in ARTICLES:
        _drop_link_lists(nodes, top)
    if text.tag in ("html", "body"):
        for part in text.parts:
            if isinstance(part, Node) and part.tag in ("div", "center", "table") and part.density < threshold:
                part.aside = True
        return [text]
    up = text.parent
    while up is not None:
        above.add(up)
        up = up.parent
    titled = _titled(text)

    def belongs(node: Node) -> bool:
        alike = node.parent is text.parent and node.tag == text.tag and node.kind == text.kind
        return (node is text or node.density >= threshold or node.tag == "h1" and not titled
                or alike and (node.tag not in ("div", "td") or bool(node.kind)))

    kept, waiting = [], [nodes[0]]
    while waiting:
        node = waiting.pop()
        if node in above:
            waiting += reversed([p for p in node.parts if isinstance(p, Node) and not p.aside])
        elif belongs(node):
            kept.append(node)
    return kept


def blocks(roots: list[Node]) -> list[str]:
    """The text of each block under ``roots``, white space runs made one space."""
    out, current = [], []

    def close():
        line = " ".join("".join(current).split())
        current.clear()
        if line:
            out.append(line)

    waiting = list(reversed(roots))
    while waiting:
        part = waiting.pop()
        if part is None:
            close()
        elif isinstance(part, str):
            current.append(part)
        elif part.tag == "br":
            current.append(" ")
        elif not part.aside:
            if part.tag in BLOCK:
                close()
                waiting.append(None)
            waiting += reversed(part.parts)
    close()
    return out


def main_text(page: str | None) -> str:
    """A page's main text, one block a line; empty for null, empty and text-free pages."""
    nodes = parse(page or "")
    set_asides(nodes)
    measure(nodes)
    return "\n".join(blocks(content(nodes))) if nodes[0].chars else ""


def extract(pages: DataFrame, page: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the column ``page`` replaced by the main text as ``name``.

    Other columns are kept, but for one that is already called ``name``.
    """
    if name != page:
        pages = pages.drop(name)
    at = pages.columns.index(page)
    names = [name if i == at else c for i, c in enumerate(pages.columns)]

    def work(batches):
        for batch in slices(batches, at):
            columns = list(batch.columns)
            columns[at] = pa.array([main_text(p) for p in columns[at].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return pages.mapInArrow(work, ", ".join(
        f"`{n}` {f.dataType.simpleString()}" for n, f in zip(names, pages.schema)))
