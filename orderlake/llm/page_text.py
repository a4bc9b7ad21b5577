"""Main text of web pages from a tree-structured graphical model over their elements.

Every element is main text or not.  Its amount of text and its share of links speak
for either.  How far a child follows its parent depends on the child's tag and class
names: a paragraph mostly does, a form or a comment within an article does not.  One
pass of sum-product messages up the tree and one down give each element's exact
probability, in linear time.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.labelled_pages import LABELLED_PAGES

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>"
    r"|<[!?][^>]*>"
    r"|</?[a-z!?][^>]*\Z"
    r"|(?P<text>[^<]+|<)",
    re.I | re.S)
_SPACES = re.compile(r"[\x20\x09-\x0D]+")
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*[\"']?([^\"'>]*)", re.I)

VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark q s samp select "
    "small span strike strong sub sup td th time tt u var wbr".split())
# A new element of the key closes an open one of the listed tags, up to the nearest container.
SIBLING_TAGS = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"},
                "dd": {"dt", "dd"}, "option": {"option"}}
CONTAINER_TAGS = frozenset("ul ol dl table select body article main section div".split())

# What an element's class names say about it.
HINTS = {kind: re.compile(rf"(?<![a-z])(?:{names})(?![a-z])", re.I) for kind, names in {
    "clutter": r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?\w*|consent|gdpr|popup|modal|overlay|newsletter|subscri\w+|sign-?up|login|"
               r"share|sharing|social|follow|related|recommend\w*|trending|popular|most-?read|more-from|side-?bar|widget|rail|notice|alert",
    "comments": r"comment\w*|repl(?:y|ies)|responses?|discussion|disqus|respond|feedback|guest-?book",
    "menu": r"nav\w*|menu\w*|top-?bar|tool-?bar|breadcrumbs?|tabs?|pag(?:er|ination)|tags|logo|skip-?link|links",
    "footer": r"footer|foot|bottom|copyright|legal|imprint|colophon",
    "header": r"header|masthead|heading",
    "main": r"article\w*|content|entry\w*|main|post\w*|story\w*|text|prose|body",
}.items()}
TEXT_STEPS = (1, 25, 60)


@dataclass
class Page:
    """The elements of a page in document order; parents come before children."""

    parents: list[int] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    attributes: list[str] = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)
    pieces: list[tuple[int, str]] = field(default_factory=list)
    """(element, text) in page order; (-1, "") ends a block."""

    def open(self, tag: str, attributes: str, parent: int) -> int:
        self.parents.append(parent)
        self.tags.append(tag)
        self.attributes.append(attributes)
        self.sizes.append(0)
        return len(self.parents) - 1


def parse_page(source: str) -> Page:
    """Read a page's elements and texts; missing end tags are supplied and stray ones ignored."""
    page = Page()
    stack = [page.open("html", "", -1)]

    # Depths at which each tag is open, so that no end tag searches the stack.
    depths = defaultdict(list, {"html": [0]})

    def close(tags: set[str], within: frozenset[str] = frozenset()) -> None:
        depth = max((depths[tag][-1] for tag in tags if depths[tag]), default=0)
        if depth and all(not depths[tag] or depths[tag][-1] <= depth for tag in within):
            for element in reversed(stack[depth:]):
                depths[page.tags[element]].pop()
            del stack[depth:]

    for token in _TOKEN.finditer(source):
        text = token["text"]
        if text is not None:
            text = html.unescape(text) if "&" in text else text
            page.pieces.append((stack[-1], text))
            page.sizes[stack[-1]] += len(text.strip())
            continue
        if token["tag"] is None:
            continue
        tag = token["tag"].lower()
        if tag not in INLINE_TAGS:
            page.pieces.append((-1, ""))
        elif tag in ("br", "td", "th"):
            page.pieces.append((stack[-1], " "))
        if token["end"]:
            close({tag})
        elif tag not in VOID_TAGS:
            if tag in SIBLING_TAGS:
                close(SIBLING_TAGS[tag], CONTAINER_TAGS)
            elif tag not in INLINE_TAGS:
                close({"p"}, CONTAINER_TAGS)
            depths[tag].append(len(stack))
            stack.append(page.open(tag, token["attributes"], stack[-1]))
    return page


def child_kind(tag: str, attributes: str) -> str:
    """What decides how far an element follows its parent: its class names if they say something, or else its tag."""
    names = " ".join(_NAMES.findall(attributes)) if attributes else ""
    return next((kind for kind, pattern in HINTS.items() if names and pattern.search(names)), tag)


def text_features(page: Page) -> list[tuple[str, str]]:
    """For each element, steps of its own amount of text and of the share of links in all that it holds."""
    text = list(page.sizes)
    links = [size if tag == "a" else 0 for tag, size in zip(page.tags, page.sizes)]
    for i in range(len(text) - 1, 0, -1):
        if page.tags[i] == "a":
            links[i] = text[i]
        text[page.parents[i]] += text[i]
        links[page.parents[i]] += links[i]
    return [(f"text {sum(size >= step for step in TEXT_STEPS)}", f"links {(2 * linked > held) + (5 * linked > held)}" if held else "empty")
            for size, held, linked in zip(page.sizes, text, links)]


@dataclass
class PageModel:
    """Log-odds of each text feature, and how often a child of each kind is main text under a parent that is not (0) or is (1)."""

    features: dict[str, float]
    main_child: dict[str, tuple[float, float]]
    other_kind: tuple[float, float]

    @classmethod
    def train(cls, sources: list[str], smoothing: float = 0.5, pooling: float = 0.1) -> PageModel:
        counts, totals = (Counter(), Counter()), [0, 0]
        children = defaultdict(lambda: [[0, 0], [0, 0]])
        for source in sources:
            page, labels = parse_page(source), []
            for i, (parent, found) in enumerate(zip(page.parents, text_features(page))):
                mark = re.search(r'data-main="([01])"', page.attributes[i])
                labels.append(int(mark[1]) if mark else labels[parent] if parent >= 0 else 0)
                totals[labels[i]] += 1
                counts[labels[i]].update(found)
                if parent >= 0:
                    children[child_kind(page.tags[i], page.attributes[i])][labels[parent]][labels[i]] += 1
        share = lambda feature, label: (counts[label][feature] + smoothing) / (totals[label] + 2 * smoothing)
        features = {f: math.log(share(f, 1) / share(f, 0)) for f in {*counts[0], *counts[1]}}
        # A kind that was never seen under such a parent behaves like all kinds together, which count as ``pooling`` sightings.
        pooled = [[sum(kind[parent][label] for kind in children.values()) + smoothing for label in (0, 1)] for parent in (0, 1)]
        overall = tuple(yes / (no + yes) for no, yes in pooled)
        main_child = {
            kind: tuple((yes + pooling * mean) / (no + yes + pooling) for (no, yes), mean in zip(seen, overall)) for kind, seen in children.items()}
        return cls(features, main_child, overall)

    def potentials(self, page: Page) -> tuple[list[float], list[tuple[float, float]]]:
        """Each element's own log-odds, and its chances to be main text under either kind of parent."""
        own = [sum(self.features.get(f, 0.0) for f in found) for found in text_features(page)]
        return own, [self.main_child.get(child_kind(*element), self.other_kind) for element in zip(page.tags, page.attributes)]

    def main_log_odds(self, page: Page) -> list[float]:
        """Log-odds that each element is main text, given the whole page."""
        own, follows = self.potentials(page)
        own[0] += math.log(self.other_kind[0] / (1 - self.other_kind[0]))

        def through(odds: float, main: tuple[float, float], other: tuple[float, float]) -> float:
            odds = math.exp(max(-50.0, min(50.0, odds)))
            return math.log((main[0] * odds + main[1]) / (other[0] * odds + other[1]))

        upward = [0.0] * len(own)
        for i in range(len(own) - 1, 0, -1):
            from_other, from_main = follows[i]
            upward[i] = through(own[i], (from_main, 1 - from_main), (from_other, 1 - from_other))
            own[page.parents[i]] += upward[i]
        for i in range(1, len(own)):
            from_other, from_main = follows[i]
            parent = own[page.parents[i]] - upward[i]
            own[i] += through(parent, (from_main, from_other), (1 - from_main, 1 - from_other))
        return own


def main_text(source: str, model: PageModel) -> str:
    """The blocks of main text in page order, one a line, their white space as single spaces."""
    page = parse_page(source)
    odds = model.main_log_odds(page)
    blocks, block = [], []
    for element, text in [*page.pieces, (-1, "")]:
        if element < 0:
            if block and (joined := _SPACES.sub(" ", "".join(block)).strip(" ")):
                blocks.append(joined)
            block = []
        elif odds[element] > 0:
            block.append(text)
    return "\n".join(blocks)


def extract_text(pages: DataFrame, labelled: list[str] = LABELLED_PAGES) -> DataFrame:
    """``page_id, url, text, n_chars`` of every whole page; NULL and text-free pages give an empty text."""
    model = PageModel.train(labelled)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [main_text(source or "", model) for source in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(text) for text in texts], pa.int64())],
                    names=["page_id", "url", "text", "n_chars"])

    pages = pages.select("page_id", "url", "html")
    schema = T.StructType([pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType()),
                           T.StructField("n_chars", T.LongType())])
    return pages.mapInArrow(rows, schema)
