"""Main text of web pages by wrapper induction.

Pages of one host come from one template. A few pages of each host are parsed
to trees and aligned by simple tree matching. Aligned nodes whose text stays
the same belong to the template; where it varies there is a slot. Each page is
then read through its host's wrapper: all its blocks without the template's
texts in their places, and without elements that by name hold something else,
such as menus or comments. Time and memory grow with a page's length, however
deeply its elements are nested or broken.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import saved

# Comments, elements without readable text, declarations and tags. What the page's end cuts off counts as closed there,
# so that no part of a page is read more than once.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>"
                   r"|<(script|style|noscript|template|svg|textarea|iframe)(?![\w-])[^>]*>.*?(?:</\1\s*>|\Z)"
                   r"|<(?:[!?]|/(?![a-z]))[^>]*(?:>|\Z)"
                   r"|<(/?)([a-z][a-z0-9-]*)((?:[^>=]+|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*)(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements that begin a new block of text.
BLOCKS = set("html head body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td "
             "th caption blockquote pre figure figcaption header footer nav aside form fieldset address details summary "
             "menu dialog title hr".split())
# Blocks that name what follows them. Many pages may share one, as recipes share "Ingredients".
HEADINGS = set("h1 h2 h3 h4 h5 h6 dt th caption".split())
# What an element closes when it begins: an open element of the same kind whose end tag was left out.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}}
# Elements, and names in class, id or role, that hold something other than the article.
OTHER_TAGS = set("head title nav footer aside form menu dialog fieldset".split())
CONTROLS = {"button", "select"}
ADVERTS = set("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion ad-slot ad-banner "
              "ad-container ad-unit".split())
OTHER_NAMES = ADVERTS | set(
    "banner nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead comment comments reply replies disqus "
    "cookie cookies consent notice alert popup modal newsletter subscribe signup related share sharing "
    "social widget toolbar pagination pager search login complementary contentinfo "
    "site-nav main-nav main-menu nav-menu site-footer page-footer "
    "comment-list comments-area comments-section comment-form related-posts related-articles cookie-banner "
    "cookie-notice cookie-consent social-share share-buttons newsletter-signup search-form".split())


class Node:
    """A block element: its tag, a hash of its path of tags from the root, and its texts and blocks in order.

    ``mark`` is its path and what names it as something other than the article, if anything does.
    """

    __slots__ = ("children", "mark", "other", "path", "shape", "tag")

    def __init__(self, tag: str, path: str, mark: str, other: bool):
        self.tag, self.path, self.mark, self.other, self.children, self.shape = tag, path, mark, other, [], 0

    def blocks(self) -> list[Node]:
        return [c for c in self.children if isinstance(c, Node)]

    def texts(self) -> list[str]:
        return [c for c in self.children if isinstance(c, str)]

    def place(self, text: str) -> str:
        """A text of this node together with where it stands."""
        return f"{self.path} {text}"


def _names(attributes: str) -> set[str]:
    return {w for found in NAMES.findall(attributes) for w in "".join(found).lower().split()}


def parse(page: str, kept: frozenset[str] = frozenset()) -> list[Node]:
    """A page's block elements in page order, the root first. Inline elements, comments, scripts and styles are left out.

    Elements with a mark in ``kept`` belong to the article whatever they are called.
    """
    nodes = [Node("", "", "", False)]
    stack, n_open, at, text = nodes[:], Counter(), 0, []
    muted, inner, blocks_inside = "", 0, 0  # an open control or inline advert, and what is open inside it

    def flush() -> None:
        if joined := " ".join(html.unescape("".join(text)).split()):
            stack[-1].children.append(joined)
        text.clear()

    def close() -> None:
        n_open[stack.pop().tag] -= 1

    for token in TOKEN.finditer(page):
        if not muted:
            text.append(page[at:token.start()])
        at, ends, tag = token.end(), token[2], (token[3] or "").lower()
        if muted:
            if tag == muted:
                inner += -1 if ends else 1
            elif tag in BLOCKS and tag != "hr":
                blocks_inside += -1 if ends else 1
            if inner and blocks_inside >= 0:
                continue
            muted = ""  # closed, or left open in a block that ends here
            if not blocks_inside < 0:
                continue
        if tag == "br":
            text.append(" ")
        if tag not in BLOCKS:
            if tag and not ends and (tag in CONTROLS or tag in ("a", "span", "ins") and ADVERTS & _names(token[4])):
                muted, inner, blocks_inside = tag, 1, 0
            continue
        flush()
        if ends:
            if n_open[tag]:
                while stack[-1].tag != tag:
                    close()
                close()
            continue
        if stack[-1].tag == "p":
            close()
        closes = CLOSES.get(tag, ())
        while stack[-1].tag in closes:
            close()
        if tag == "hr":
            continue
        names = OTHER_NAMES & _names(token[4])
        if tag in OTHER_TAGS or tag == "header" and not n_open["article"] and not n_open["main"]:
            names.add(tag)
        path = xxhash.xxh3_64_hexdigest(f"{stack[-1].path}/{tag}")
        # A page as a whole is never something else, whatever its body is called.
        mark = " ".join([path, *sorted(names)]) if names and tag not in ("html", "body") else ""
        node = Node(tag, path, mark, tag not in ("html", "body") and (stack[-1].other or bool(mark) and mark not in kept))
        stack[-1].children.append(node)
        stack.append(node)
        nodes.append(node)
        n_open[tag] += 1
    if not muted:
        text.append(page[at:])
    flush()
    return nodes


class Alignment:
    """Simple tree matching: the largest set of node pairs that keeps tags, parents and order.

    Subtrees of the same tags have one shape, and two shapes are compared once.
    """

    def __init__(self, trees: list[list[Node]]):
        self.shapes: dict[tuple, int] = {}
        self.sizes, self.parts, self.shared = [], [], {}
        for nodes in trees:
            for node in reversed(nodes):  # children before their parents
                parts = (node.tag, *(c.shape for c in node.blocks()))
                node.shape = self.shapes.setdefault(parts, len(self.shapes))
                if node.shape == len(self.sizes):
                    self.sizes.append(1 + sum(self.sizes[c] for c in parts[1:]))
                    self.parts.append(parts)

    def _size(self, x: int, y: int) -> int | None:
        """The number of pairs between two shapes; None if it is not known yet."""
        if x == y:
            return self.sizes[x]
        return 0 if self.parts[x][0] != self.parts[y][0] else self.shared.get((x, y))

    def _children(self, x: int, y: int) -> tuple[int, int, np.ndarray, np.ndarray]:
        """How many first and last children have equal shapes, and the shapes of those between, which are to be matched."""
        a, b = np.array(self.parts[x][1:], dtype=int), np.array(self.parts[y][1:], dtype=int)
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        first = int(differ[0]) if len(differ) else n
        a, b, n = a[first:], b[first:], n - first
        differ = np.flatnonzero(a[::-1][:n] != b[::-1][:n])
        last = int(differ[0]) if len(differ) else n
        return first, last, a[:len(a) - last], b[:len(b) - last]

    def _compare(self, x: int, y: int) -> None:
        """Find the number of pairs between two shapes, those of their parts first."""
        open_pairs = [(x, y)]
        while open_pairs:
            x, y = open_pairs[-1]
            if self._size(x, y) is None:
                first, last, a, b = self._children(x, y)
                unknown = [(i, j) for i in set(a.tolist()) for j in set(b.tolist()) if self._size(i, j) is None]
                if unknown:
                    open_pairs += unknown
                    continue
                same = self.parts[x][1:first + 1] + self.parts[x][len(self.parts[x]) - last:]
                self.shared[x, y] = 1 + sum(self.sizes[c] for c in same) + self._match(a, b)[0]
            open_pairs.pop()

    def _match(self, a: np.ndarray, b: np.ndarray) -> tuple[int, list[tuple[int, int]]]:
        """The best matching of two rows of shapes: its number of node pairs, and the places matched."""
        if not len(a) or not len(b):
            return 0, []
        (kinds_a, of_a), (kinds_b, of_b) = (np.unique(z, return_inverse=True) for z in (a, b))
        sizes = np.array([[self._size(i, j) for j in kinds_b.tolist()] for i in kinds_a.tolist()])
        best, without_a, without_b = np.zeros(len(b) + 1, dtype=np.int64), [], []
        for k in of_a:
            above, best = best, best.copy()
            best[1:] = np.maximum(above[1:], above[:-1] + sizes[k][of_b])
            np.maximum.accumulate(best, out=best)
            without_a.append(np.packbits(best[1:] == above[1:]))
            without_b.append(np.packbits(best[1:] == best[:-1]))
        i, j, places = len(a) - 1, len(b) - 1, []
        while i >= 0 and j >= 0:
            bit = 128 >> j % 8
            if without_a[i][j // 8] & bit:
                i -= 1
            elif without_b[i][j // 8] & bit:
                j -= 1
            else:
                places.append((i, j))
                i, j = i - 1, j - 1
        return int(best[-1]), places

    def pairs(self, a: Node, b: Node) -> Iterator[tuple[Node, Node]]:
        """The aligned nodes of two trees."""
        found = [(a, b)]
        while found:
            a, b = found.pop()
            yield a, b
            left, right = a.blocks(), b.blocks()
            first, last, x, y = self._children(a.shape, b.shape)
            for i in set(x.tolist()):
                for j in set(y.tolist()):
                    self._compare(i, j)
            found += zip(left[:first], right[:first])
            found += zip(left[len(left) - last:], right[len(right) - last:])
            found += [(left[first + i], right[first + j]) for i, j in self._match(x, y)[1]]


def _main_marks(trees: list[list[Node]], fixed: set[str]) -> frozenset[str]:
    """The marks of elements that hold most of the varying text, so that their names mislead."""
    held = Counter()
    for nodes in trees:
        sizes = {}
        for node in reversed(nodes):
            own = sum(len(t) for t in node.texts() if node.place(t) not in fixed)
            sizes[id(node)] = own + sum(sizes[id(c)] for c in node.blocks() if c.tag != "head")
            if node.mark:
                held[node.mark] += sizes[id(node)]
        held[""] += sizes[id(nodes[0])]
    return frozenset(m for m, size in held.items() if m and 2 * size > held[""])


def induce(pages: list[str], constant: float = 0.8) -> tuple[list[str], list[str]]:
    """The wrapper of a host's pages: the template's own texts with their places, and the marks to overlook."""
    trees, seen = [], set()
    for nodes in map(parse, pages):
        texts = {t for node in nodes for t in node.texts()}
        # A page that mostly repeats others tells nothing about the template.
        if not trees or 2 * sum(map(len, texts & seen)) < sum(map(len, texts)):
            trees.append(nodes)
        seen |= texts
    model, alignment, same = max(trees, key=len), Alignment(trees), Counter()
    for nodes in trees:
        same.update({b.place(t) for a, b in alignment.pairs(model[0], nodes[0]) for t in set(a.texts()) & set(b.texts())})
    fixed = {t for t, n in same.items() if len(trees) >= 4 and n >= constant * len(trees)}
    return sorted(fixed), sorted(_main_marks(trees, fixed))


def main_text(page: str | None, fixed: set[str], kept: frozenset[str] = frozenset()) -> str:
    """The blocks of the page's article, one per line.

    A heading that the template repeats stays if text of the page's own stands beside it.
    """
    def has_own_text(node: Node) -> bool:
        return any(n.place(t) not in fixed for n in (node, *node.blocks()) if not n.other for t in n.texts())

    root = parse(page or "", kept)[0]
    found, walk, own = [], [(root, iter(root.children))], {}
    while walk:
        node, children = walk[-1]
        for child in children:
            if isinstance(child, Node):
                if not child.other:
                    walk.append((child, iter(child.children)))
                    break
            elif node.place(child) not in fixed:
                found.append(child)
            elif node.tag in HEADINGS:
                parent = walk[-2][0]
                if id(parent) not in own:
                    own[id(parent)] = has_own_text(parent)
                if own[id(parent)]:
                    found.append(child)
        else:
            walk.pop()
    return "\n".join(found)


def extract_main_text(pages: DataFrame, pages_per_host: int = 20, max_broadcast_hosts: int = 50_000) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html).

    text has one line per block of the article, white space within a block
    turned into single spaces and character references decoded. It is empty for
    a null or empty page and where nothing but template is left. Wrappers are
    learnt from about ``pages_per_host`` different pages of each host; pages
    without a host share one. Rows that repeat each give a row, an empty table
    gives an empty result, and other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    # Copies of a page count once, so that enough different ones are drawn.
    different = rows.where("html is not null").select("host", F.xxhash64("html").alias("page")).distinct()
    shares = different.groupBy("host").count().select(
        "host", (F.lit(pages_per_host) / F.col("count")).alias("share"))
    small = shares.count() <= max_broadcast_hosts
    drawn = rows.join(F.broadcast(shares) if small else shares, "host").where(
        (F.xxhash64("html").bitwiseAND(0xFFFFF) / 0x100000) < F.col("share"))

    def wrapper(key: tuple, sample: pd.DataFrame) -> pd.DataFrame:
        fixed, kept = induce(sorted(set(sample["html"]))[:4 * pages_per_host])
        return pd.DataFrame({"host": [key[0]], "fixed": [fixed], "kept": [kept]})

    wrappers = saved(drawn.select("host", "html").distinct().groupBy("host")
                     .applyInPandas(wrapper, "host string, fixed array<string>, kept array<string>"), "page-wrappers")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page, set(() if fixed is None else fixed),
                               frozenset(() if kept is None else kept))
                     for page, fixed, kept in zip(batch["html"], batch["fixed"], batch["kept"])]
            yield batch[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    return (rows.join(F.broadcast(wrappers) if small else wrappers, "host", "left")
            .select(F.col("page_id").cast("string"), "url", "html", "fixed", "kept")
            .mapInPandas(read, "page_id string, url string, text string, n_chars long")
            .withColumn("page_id", F.col("page_id").cast(pages.schema["page_id"].dataType)))
