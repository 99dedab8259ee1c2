"""Main text of web pages by tag-path ratios.

Every piece of text hangs on a path of tags from the page's root. Text length and punctuation
are summed per path: an article's paragraphs share a path with much text in each node, a
menu's entries share one with little. Both ratios are smoothed in page order, multiplied,
and compared with their spread over the page. The nearest element around all chosen paths is
the article, with all its blocks, such as headings and short paragraphs. Where pages mark no
article, lists of links are left out of it.

Elements that state by tag, class, id or role that they are no article text (menus, adverts,
comments and so on) are left out beforehand, unless most of the page's text is in them.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements that part blocks of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements without content.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW_TAGS = frozenset("iframe noembed noframes noscript script style template textarea title".split())
#: Elements that never hold article text.
OTHER_TAGS = frozenset("aside button canvas dialog footer form head menu nav object select svg".split())
#: Words in class, id or role of elements that hold no article text.
OTHER_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs byline comment comments consent contentinfo cookie cookies copyright"
    " discussion disqus footer form gdpr legal login masthead menu modal nav navbar navigation newsletter notice notices pager pagination"
    " popup promo promotion recommended related replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe"
    " subscription tags toolbar topbar widget widgets".split()
)
#: Those of them that name readers' comments, which can be longer than the article and be marked as articles themselves.
COMMENT_WORDS = frozenset("comment comments discussion disqus replies reply respond".split())
#: An open element ends when one of these starts before its container ends.
IMPLIED_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_CONTAINERS = frozenset("ul ol menu dl table".split())

#: A path is chosen if its smoothed ratio exceeds the spread of all ratios times this.
THRESHOLD = 0.5

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[a-zA-Z/!?][^>]*(?:>|\Z)", re.S)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Names that tell a state or topic of an element, not what it is.
_STATES = re.compile(r"(?<!\S)(?:has|no|with|without|category|tag)[-_]\S+|(?<!\S)\S+-(?:open|closed)(?!\S)", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?。，、！？؟،।]")


class Node(NamedTuple):
    """A block's text, its path, how much of it is link text in how many links, and the number of the element around it."""

    path: int
    text: str
    linked: int
    links: int
    parent: int


class Open(NamedTuple):
    """An open element: its tag and number, whether it holds no article text, its path, and where the block elements around it stand."""

    tag: str
    number: int
    other: bool
    path: int
    block: int
    outer: int


class Paths:
    """Paths of block elements as a tree, in which each is known by its number. The page's root is 0; a path's number is higher than its parent's."""

    def __init__(self) -> None:
        self.parent, self.depth = [0], [0]
        #: The outermost article on the way to a path, 0 if there is none.
        self.article = [0]
        self._numbers: dict[tuple[int, str], int] = {}

    def below(self, path: int, tag: str) -> int:
        number = self._numbers.setdefault((path, tag), len(self.parent))
        if number == len(self.parent):
            self.parent.append(path)
            self.depth.append(self.depth[path] + 1)
            self.article.append(self.article[path] or (number if tag == "article" else 0))
        return number

    def common(self, paths: list[int]) -> int:
        """The deepest path that leads to all of the given ones."""
        below = [0] * len(self.parent)
        for path in paths:
            below[path] += 1
        for path in range(len(below) - 1, 0, -1):
            if below[path] == len(paths):
                return path
            below[self.parent[path]] += below[path]
        return 0

    def within(self, top: int) -> list[bool]:
        """For each path, whether ``top`` leads to it."""
        inside = [top == 0]
        for path in range(1, len(self.parent)):
            inside.append(path == top or inside[self.parent[path]])
        return inside


def _other(tag: str, attributes: str, inside_article: bool, inside_marked: bool) -> tuple[bool, bool]:
    """Whether an element says that it holds no article text, and whether it does so for certain."""
    if tag in OTHER_TAGS or tag == "header" and not inside_article:
        return True, True
    if tag in ("html", "body", "main") or "=" not in attributes:
        return False, False
    names = _STATES.sub(" ", " ".join("".join(m) for m in _NAMES.findall(attributes)))
    words = {w.lower() for w in _WORD.findall(names)}
    comments = not words.isdisjoint(COMMENT_WORDS)
    # An article's own parts may be named like menus or notices; only comments are told from it by name.
    return comments or tag != "article" and not inside_marked and not words.isdisjoint(OTHER_WORDS), comments


def text_nodes(html: str, kept: frozenset[int] = frozenset()) -> tuple[list[Node], Paths]:
    """The blocks of text of a page in page order, without those in elements that hold no article text, and their paths.

    An element's names are not believed if it holds most of the text in the page's articles, or
    of all text where none is marked. Such elements are found first and then given in ``kept``, by number.
    The work grows with the page, however deep its elements are nested.
    """
    nodes: list[Node] = []
    paths = Paths()
    stack: list[Open] = []
    # Where the open elements of each tag stand in the stack.
    places: dict[str, list[int]] = defaultdict(list)
    # Text outside comments so far, in all and in articles: now, and where elements began whose names may mislead.
    seen, begun, held = (0, 0), {}, {}
    certain: set[int] = set()
    parts: list[str] = []
    linked = links = at = skipped = opened = 0

    def last(tags: Iterable[str]) -> int:
        """Where the innermost open element with one of the tags stands, -1 if none is open."""
        return max((places[t][-1] for t in tags if places[t]), default=-1)

    def flush() -> None:
        nonlocal linked, links
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                outer = stack[-1].outer if stack else -1
                nodes.append(Node(stack[-1].path if stack else 0, text, linked, links, stack[outer].number if outer >= 0 else 0))
            parts.clear()
        linked = links = 0

    def close(depth: int) -> None:
        nonlocal skipped
        for element in reversed(stack[depth:]):
            places[element.tag].pop()
            skipped -= element.other
            certain.discard(element.number)
            if element.number in begun:
                held[element.number] = tuple(now - before for now, before in zip(seen, begun.pop(element.number), strict=True))
        del stack[depth:]

    while at < len(html):
        tag = _TAG.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        in_link = any(e.tag == "a" for e in stack[-4:])
        if not certain and (size := len(text.strip())) and not in_link:
            seen = seen[0] + size, seen[1] + size * bool(places["article"])
        if text and not skipped:
            parts.append(text)
            if in_link:
                linked += len(text)
        if not tag:
            break
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if name in BLOCK_TAGS:
            flush()
        elif name == "br":
            parts.append(" ") if not skipped else None
        if tag[1]:
            if places[name]:
                close(places[name][-1])
            continue
        if name in RAW_TAGS:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in VOID_TAGS or tag[3].endswith("/") and name not in BLOCK_TAGS:
            continue
        if name in IMPLIED_ENDS:
            ended = last(IMPLIED_ENDS[name])
            if ended > last(_CONTAINERS):
                close(ended)
        elif name in BLOCK_TAGS and stack and stack[-1].block >= 0 and stack[stack[-1].block].tag == "p":
            close(stack[-1].block)
        inside_marked = bool(places["article"])
        other, sure = _other(name, tag[3], inside_marked or bool(places["main"]), inside_marked)
        opened += 1
        other = other and opened not in kept
        if other and sure:
            certain.add(opened)
        elif other:
            begun[opened] = seen
        links += name == "a"
        path, block, outer = (stack[-1].path, stack[-1].block, stack[-1].outer) if stack else (0, -1, -1)
        if name in BLOCK_TAGS:
            path, block, outer = paths.below(path, name), len(stack), block
        places[name].append(len(stack))
        stack.append(Open(name, opened, other, path, block, outer))
        skipped += other
    flush()
    close(0)
    which = int(seen[1] > 0)
    most = frozenset(number for number, amount in held.items() if 2 * amount[which] > seen[which])
    return text_nodes(html, kept | most) if most else (nodes, paths)


def path_ratios(nodes: list[Node], paths: Paths) -> np.ndarray:
    """For each node, text length and punctuation per node of its path, smoothed in page order and multiplied."""
    count = Counter(n.path for n in nodes)
    length, marks = Counter(), Counter()
    for n in nodes:
        length[n.path] += len(n.text) if paths.article[n.path] else max(0, len(n.text) - n.linked)
        marks[n.path] += len(_PUNCTUATION.findall(n.text))
    kernel = np.exp(-0.5 * np.arange(-2, 3) ** 2)
    weight = np.convolve(np.ones(len(nodes)), kernel, "full")[2:-2]
    ratios = np.ones(len(nodes))
    for total in (length, marks):
        ratio = np.array([total[n.path] / count[n.path] for n in nodes], dtype=float)
        ratios *= np.convolve(ratio, kernel, "full")[2:-2] / weight
    return np.sqrt(ratios)


def main_text(html: str) -> str:
    """The article of a page, one line per block; empty if the page has none."""
    nodes, paths = text_nodes(html)
    if not nodes:
        return ""
    marked = paths.article
    ratios = path_ratios(nodes, paths)
    chosen = [nodes[i] for i in np.flatnonzero(ratios >= THRESHOLD * ratios.std()) if marked[nodes[i].path] or 2 * nodes[i].linked <= len(nodes[i].text)]
    if not chosen:
        return ""
    in_articles = [n for n in chosen if marked[n.path]]
    if 2 * sum(len(n.text) for n in in_articles) >= sum(len(n.text) for n in chosen):
        chosen = in_articles
    article = paths.common([paths.parent[n.path] for n in chosen])
    inside = paths.within(marked[article] or article)
    text, linked = Counter(), Counter()
    for n in nodes:
        text[n.parent] += len(n.text)
        linked[n.parent] += n.linked

    def link_list(n: Node) -> bool:
        return not marked[n.path] and 2 * n.linked > len(n.text) and (n.links > 1 or 2 * linked[n.parent] > text[n.parent])

    return "\n".join(n.text for n in nodes if inside[n.path] and not link_list(n))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, its article, and ``n_chars``, the number of characters.

    Null pages count as empty and have an empty text. Columns named ``text`` or ``n_chars``
    are replaced; all others stay.
    """
    kept = pages.drop("text", "n_chars")
    names = [f.name for f in kept.schema.fields if f.name != "html"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch["html"]]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(texts, pa.string())], names=[*names, "text"])

    schema = kept.drop("html").withColumn("text", F.lit("")).schema
    return kept.mapInArrow(run, schema).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract_main_text(spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html"))
