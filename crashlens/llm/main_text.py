"""Main text of web pages by composite text density.

A node's density is its characters per tag, lowered by the share of them that are links.
Tags inside a line of text, such as bold print, belong to the text and do not count.  An
article's paragraphs all have high density, so the sum over a node's children peaks at the
element that holds them.  That subtree is the main text.  The lowest density on the
path from the body to it is the threshold: what stands beside the path and is at least as
dense, such as a headline outside the article's body, is main text too.  If the subtree lies
in an article, main or content element, all of that element is main text, whatever its density.

Elements marked as menus, adverts and the like are left out, and so are forms and the page's
header, however long they are.  Only if no article stands outside them can one of them be the
frame around the whole page: the one that holds the article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.wordhash import limit_batches

# Elements whose content is never main text.
SKIPPED = frozenset(
    "script style head noscript template iframe object svg math canvas nav footer aside button select "
    "textarea input dialog menu".split()
)
# Elements whose content runs to their own end tag, whatever it holds.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "html body address article aside blockquote br caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
# Words in class, id or role that mark menus, notices, adverts, reader comments and the like.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner sponsor sponsored promo nav navigation navbar menu breadcrumb "
    "breadcrumbs sidebar widget footer cookie cookies consent notice popup modal newsletter subscribe share sharing "
    "social related recommended comment comments disqus reply replies respond login signup search pagination pager "
    "complementary contentinfo dialog alert".split()
)
# Classes and ids of the element that holds an article where no tag says so.
CONTENT_NAMES = frozenset(
    "content main-content page-content entry-content post-content article-content article-body post-body story-body "
    "article post story entry main".split()
)
# Words that say nothing by themselves, as in site-footer or share-buttons.
PLAIN_WORDS = frozenset(
    "site page list item items box block wrapper wrap container section area inner outer bar links link buttons button "
    "posts stories articles form top bottom left right header title".split()
)
# Start tags that end an open element of the same list.
ENDS_OPEN = {name: frozenset({"p"}) for name in BLOCKS - {"br", "html", "body"}} | {
    "li": frozenset({"li", "p"}),
    "dt": frozenset({"dt", "dd", "p"}),
    "dd": frozenset({"dt", "dd", "p"}),
    "tr": frozenset({"tr", "td", "th", "p"}),
    "td": frozenset({"td", "th", "p"}),
    "th": frozenset({"td", "th", "p"}),
}
# An implied end never reaches beyond one of these.
FENCES = frozenset("article aside blockquote body div dl figure footer form header main nav ol section table ul".split())

# A quote only begins a value right after an equals sign.  Nothing here goes back over what it has read.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)(?:>|\Z)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
SPACE = re.compile(r"\s+")


class Node:
    __slots__ = ("name", "aside", "content", "parts", "chars", "links", "tags", "density", "total", "articles", "titled")

    def __init__(self, name: str, aside: bool = False, content: bool = False) -> None:
        self.name = name
        self.aside = aside  # marked as something other than main text
        self.content = content  # named as the holder of the main text
        self.parts: list[Node | str] = []  # children and texts, in page order


class Open:
    """Open elements, the innermost last."""

    def __init__(self) -> None:
        self.nodes: list[Node] = []
        self.blocks: list[int] = []  # places of those that are blocks
        self.count: Counter[str] = Counter()

    def push(self, node: Node) -> None:
        if node.name in BLOCKS:
            self.blocks.append(len(self.nodes))
        self.nodes.append(node)
        self.count[node.name] += 1

    def cut(self, place: int) -> None:
        """End the element at ``place`` and all inside it."""
        while len(self.nodes) > place:
            self.count[self.nodes.pop().name] -= 1
        while self.blocks and self.blocks[-1] >= place:
            self.blocks.pop()

    def end(self, name: str) -> None:
        """End the innermost element of this name, if there is one."""
        if self.count[name]:
            place = len(self.nodes) - 1
            while self.nodes[place].name != name:
                place -= 1
            self.cut(place)

    def make_way(self, name: str) -> None:
        """End what cannot stay open when an element of this name begins."""
        closes = ENDS_OPEN.get(name, frozenset())
        if any(self.count[x] for x in closes):
            for place in reversed(self.blocks):
                if self.nodes[place].name in closes:
                    self.cut(place)
                    return
                if self.nodes[place].name in FENCES:
                    return


def names_of(attributes: str) -> list[str]:
    """The element's classes, id and role."""
    return [x for match in ATTRIBUTE.finditer(attributes) for x in (match[2] or match[3] or match[4] or "").lower().split()]


def marked_aside(names: list[str]) -> bool:
    """Whether a whole class, id or role marks an aside: cookie-notice does, has-sidebar does not."""
    words = [{x for x in re.split(r"[^a-z]+", name) if x} for name in names]
    return any(x & ASIDE_WORDS and x <= ASIDE_WORDS | PLAIN_WORDS for x in words)


def parse(page: str) -> Node:
    """The page's tree without skipped elements; tags may be unclosed or badly nested."""
    root = Node("body")
    kept, skipped = Open(), Open()  # skipped: those inside a skipped element
    at, last = 0, page.rfind(">")
    while at < len(page):
        match = TOKEN.search(page, at)
        if match and match[2] and match.start() > last:
            match = None  # text such as "a <b" at the end
        if not skipped.nodes:
            piece = page[at : match.start() if match else len(page)]
            if piece:
                (kept.nodes[-1] if kept.nodes else root).parts.append(html.unescape(piece))
        if match is None:
            break
        at = match.end()
        if match[2] is None:
            continue
        name, closing = match[2].lower(), match[1] == "/"
        if closing:
            if skipped.nodes and not skipped.count[name] and kept.count[name]:
                skipped.cut(0)  # the skipped element was never closed
            (skipped if skipped.nodes else kept).end(name)
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
            raw, at = page[at : end.start() if end else len(page)], end.end() if end else len(page)
            if not skipped.nodes and name not in SKIPPED and name != "title":
                (kept.nodes[-1] if kept.nodes else root).parts.append(html.unescape(raw))
            continue
        if skipped.nodes or name in SKIPPED:
            if name == "body":
                skipped.cut(0)
            elif name not in VOID and not match[3].endswith("/"):
                skipped.push(Node(name))
            continue
        if name in ("html", "body"):
            continue
        kept.make_way(name)
        names = names_of(match[3])
        page_header = name == "header" and not (kept.count["article"] or kept.count["main"] or kept.count["section"])
        node = Node(name, name == "form" or page_header or marked_aside(names), not CONTENT_NAMES.isdisjoint(names))
        (kept.nodes[-1] if kept.nodes else root).parts.append(node)
        if name not in VOID:
            kept.push(node)
    return root


def in_order(root: Node) -> list[Node]:
    """All nodes, parents before children."""
    nodes = [root]
    for node in nodes:
        nodes.extend(x for x in node.parts if isinstance(x, Node))
    return nodes


def measure(root: Node) -> list[Node]:
    """Set characters, link characters, tags, density and the sum of the children's densities."""
    nodes = in_order(root)
    for node in reversed(nodes):
        children = [x for x in node.parts if isinstance(x, Node)]
        node.chars = sum(len(x.strip()) for x in node.parts if isinstance(x, str)) + sum(x.chars for x in children)
        node.links = node.chars if node.name == "a" else sum(x.links for x in children)
        node.tags = sum((x.name in BLOCKS) + x.tags for x in children)
        node.total = sum(x.density if x.name in BLOCKS else x.total for x in children)
        plain = node.chars - node.links
        density = node.chars / (1 + node.tags)
        # Links weigh the density down, the more so the larger their share.
        node.density = density * math.log(1 + plain) / math.log(math.e + node.chars + node.links)
    return nodes


def count_articles(nodes: list[Node], open_frames: bool = False) -> int:
    """Outermost articles with text outside marked elements, after opening the frames around one if asked to."""
    for node in reversed(nodes):
        inner = [x for x in node.parts if isinstance(x, Node) and not x.aside]
        node.articles = sum(x.articles for x in inner)
        node.titled = node.name == "h1" or any(x.titled for x in inner)
        # Several articles side by side are teasers.
        if open_frames and node.aside and (node.articles == 1 or node.name == "form" and node.titled):
            node.aside = False
        if not node.aside and node.chars and (node.name in ("article", "main") or node.content and not open_frames):
            node.articles = 1
    return nodes[0].articles


def without_asides(root: Node) -> list[Node]:
    """Measure the page without its marked elements, but for a frame around its only article."""
    nodes = measure(root)
    if not count_articles(nodes):
        count_articles(nodes, open_frames=True)
    for node in nodes:
        node.parts = [x for x in node.parts if isinstance(x, str) or not x.aside]
    return measure(root)


def units(parts: list[Node | str]) -> list[Node]:
    """The blocks among the parts, and each run of text and inline elements between them as one."""
    found: list[Node] = []
    for part in parts:
        if isinstance(part, Node) and part.name in BLOCKS:
            found.append(part)
        else:
            if not found or found[-1].name:
                found.append(Node(""))
            found[-1].parts.append(part)
    for run in found:
        if not run.name:
            measure(run)
    return found


def text_blocks(node: Node) -> list[str]:
    """The subtree's texts in page order, one string per block, white space folded."""
    blocks = [[]]
    todo: list[Node | str | None] = [node]
    while todo:
        part = todo.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        else:
            inner = list(reversed(part.parts))
            todo += [None, *inner, None] if part.name in BLOCKS else inner
    folded = (SPACE.sub(" ", "".join(x)).strip() for x in blocks)
    return [x for x in folded if x]


def main_text(page: str | None) -> str:
    """Main text of one page, blocks joined by line breaks; empty if there is none."""
    root = parse(page or "")
    nodes = without_asides(root)
    parent = {id(x): node for node in nodes for x in node.parts if isinstance(x, Node)}
    best = max((x for x in nodes if x.name in BLOCKS), key=lambda x: x.total)
    path = [best]
    while id(path[-1]) in parent:
        path.append(parent[id(path[-1])])
    threshold = min(x.density for x in path)
    # All of the article is main text; without one, all of the main element or of the nearest one named as content.
    whole = [i for i, x in reversed([*enumerate(path)]) if x.content and x.name in BLOCKS]
    whole += [i for name in ("main", "article") for i, x in enumerate(path) if x.name == name]
    path = path[whole[-1] if whole else 0 :]
    before, after = [], []
    for node, below in zip(reversed(path[1:]), reversed(path[:-1]), strict=True):
        at = next(i for i, x in enumerate(node.parts) if x is below)
        beside = [[x for x in units(side) if x.density >= threshold] for side in (node.parts[:at], node.parts[at + 1 :])]
        before += beside[0]
        after = beside[1] + after
    return "\n".join(x for node in [*before, path[0], *after] for x in text_blocks(node))


def extract(df: DataFrame, page: str = "html", out: str = "text") -> DataFrame:
    """Add ``out``, the main text of each page.

    All rows and columns stay; a column already named ``out`` is replaced.  A null or empty
    page, or one without main text, gives an empty text.
    """
    limit_batches(df.sparkSession)

    @F.arrow_udf("string")
    def texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([main_text(x.as_py()) for x in column], pa.string())

    return df.withColumn(out, texts(F.col(page)))
