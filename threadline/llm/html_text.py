"""Main text of web pages from flat text blocks and a small decision tree.

A page becomes a flat list of text blocks. Each block is described by its word count and link
density, those of the blocks before and after it, and by where it stands: inside an article or
inside an element that a page names as something else (navigation, advert, comments ...).
A decision tree, trained on the labelled blocks below, keeps or drops it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
SILENT = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "select", "textarea",
          "button", "object", "canvas", "datalist"}
#: Elements that hold menus, page heads and feet, side matter and forms.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog"}
ARTICLE = {"article", "main"}
#: Elements inside a line of text; any other element starts a new block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that may stand in a page's head; any other one ends it.
HEAD = {"title", "meta", "link", "script", "style", "base", "noscript", "template"}
#: Elements whose end tag closes them even around a block that is still open, which then goes on without them.
FORMATTING = {"a", "b", "big", "code", "em", "font", "i", "s", "small", "strike", "strong", "tt", "u"}
CELLS = {"td", "th"}
#: What the start of an element closes, and the elements that shield what is open around them.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu", "table", *CELLS}),
    "dt": ({"dt", "dd"}, {"dl", "table", *CELLS}),
    "dd": ({"dt", "dd"}, {"dl", "table", *CELLS}),
    "td": (CELLS, {"table"}),
    "th": (CELLS, {"table"}),
    "tr": ({"tr"}, {"table"}),
    **{part: ({"thead", "tbody", "tfoot", "tr"}, {"table"}) for part in ("thead", "tbody", "tfoot")},
}
P_SHIELD = {"table", "caption", "object", "template", "button", *CELLS}
#: Words in a class, id or role that mean adverts, notices or the like.
NOISE_WORD = re.compile(r"ads?|adverts?|advertisements?|advertising|sponsor(ed)?|promo(tion)?s?|banner|cookies?|consent|notice|popup|modal"
                        r"|newsletter|subscribe", re.I)
#: Words that mean a place beside the article, or the layout that holds both if the name has a layout word too.
PLACE_WORD = re.compile(r"nav|navbar|navigation|menu|breadcrumbs?|sidebar|widget|share|sharing|social|footer|masthead|login|search"
                        r"|complementary|contentinfo", re.I)
LAYOUT_WORD = re.compile(r"wrap|wrapper|container|content|layout|page|main|inner|outer", re.I)
#: Words of lists of comments or of other articles, whose entries may be articles in the markup.
LIST_WORD = re.compile(r"related|recommended|comments?|replies|respond|disqus", re.I)
#: First words of names that only say what a page has or lacks, such as ``has-sidebar``; ``comments-open`` is alike.
STATE_WORD = re.compile(r"has|with|no|without|is", re.I)
ARTICLE_NAME = re.compile(r"(?<![a-z])(article|post-?(body|content)|entry-?content|story|main-?content)(?![a-z])", re.I)


def named_role(name: str) -> str:
    """What one class, id or role says of its element: ``aside`` for lists of comments or of other articles,
    ``named`` for adverts, notices and side matter, which an article inside overrules, or nothing."""
    words = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)
    if not words or STATE_WORD.fullmatch(words[0]) or words[-1].lower() in ("open", "closed"):
        return ""
    if any(map(LIST_WORD.fullmatch, words)):
        return "aside"
    if any(map(NOISE_WORD.fullmatch, words)):
        return "named"
    return "named" if any(map(PLACE_WORD.fullmatch, words)) and not any(map(LAYOUT_WORD.fullmatch, words)) else ""


@dataclass
class Block:
    """A run of text without a block element inside it."""

    text: str
    words: int
    link_density: float
    article: bool
    aside: bool


class _Blocks(HTMLParser):
    """Collects blocks. Elements that HTML closes without an end tag are closed where it does so."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, str]] = []
        #: Places in ``open`` of each element's tag, so that nothing is searched for.
        self.places: dict[str, list[int]] = defaultdict(list)
        self.block_places: list[int] = []
        self.depth = {"silent": 0, "aside": 0, "article": 0, "link": 0, "named": 0}
        #: For each open article element, how many elements around it are only named as something else.
        self.around: list[int] = []
        self.parts: list[str] = []
        self.linked = 0

    def _flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            words = len(text.split(" "))
            self.blocks.append(Block(text, words, min(1.0, self.linked / words),
                                     self.depth["article"] > 0,
                                     self.depth["aside"] > 0 or self.depth["named"] > 0))
        self.parts, self.linked = [], 0

    def _role(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        if tag in SILENT:
            return "silent"
        if tag in ASIDE or tag == "header" and not self.depth["article"]:
            return "aside"
        if tag == "a":
            return "link"
        if tag in ("html", "body"):
            return ""
        roles = set(map(named_role, names.split()))
        if tag in ARTICLE:
            return "aside" if "aside" in roles else "article"
        for role in ("aside", "named"):
            if role in roles:
                return role
        return "article" if names and ARTICLE_NAME.search(names) else ""

    def _last(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element with one of the tags, or -1."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=-1)

    def _close_implied(self, tag: str) -> None:
        if tag not in HEAD and self.places["head"]:
            self._close_to(self.places["head"][-1])
        if tag == "a" and self.places["a"]:
            self.handle_endtag("a")
        if tag in INLINE:
            return
        for closed, shield in (CLOSES.get(tag, ((), ())), (("p",), P_SHIELD)):
            while (place := self._last(closed)) > self._last(shield):
                self._close_to(place)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._flush()
        elif tag == "br":
            self.parts.append(" ")
        self._close_implied(tag)
        if tag in VOID:
            return
        role = self._role(tag, attrs)
        if role:
            if role != "link":
                self._flush()
            self.depth[role] += 1
        self.places[tag].append(len(self.open))
        if tag not in INLINE:
            self.block_places.append(len(self.open))
        self.open.append((tag, role))
        if tag in ARTICLE and role == "article":
            self.around.append(self.depth["named"])
            self.depth["named"] = 0

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._flush()
        place = self._last((tag,))
        if place < 0 or tag not in {"table", "tr", "thead", "tbody", "tfoot", *CELLS} and place < self._last(CELLS):
            return
        if tag not in INLINE or not self.block_places or place > self.block_places[-1]:
            self._close_to(place)
        elif tag in FORMATTING:
            self._leave(*self.open[place])
            self.places[tag].pop()
            self.open[place] = ("", "")

    def _leave(self, tag: str, role: str) -> None:
        if role:
            if role != "link":
                self._flush()
            self.depth[role] -= 1
        if tag in ARTICLE and role == "article":
            self.depth["named"] = self.around.pop()

    def _close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            tag, role = self.open[-1]
            self._leave(tag, role)
            self.open.pop()
            if tag:
                self.places[tag].pop()
                if tag not in INLINE:
                    self.block_places.pop()

    def handle_data(self, data: str) -> None:
        if not self.depth["silent"]:
            self.parts.append(data)
            if self.depth["link"]:
                self.linked += len(data.split())

    def blocks_of(self, html: str) -> list[Block]:
        self.feed(html)
        self.close()
        self._flush()
        return self.blocks


def text_blocks(html: str) -> list[Block]:
    """The flat text blocks of a page in page order; markup that is cut off or never closed is tolerated."""
    return _Blocks().blocks_of(html)


def features(blocks: list[Block]) -> np.ndarray:
    """Per block: words and link density of the block, its predecessor and its successor; article; aside."""
    if not blocks:
        return np.zeros((0, 8))
    own = np.array([(b.words, b.link_density) for b in blocks], dtype=float)
    none = np.zeros((1, 2))
    return np.c_[own, np.r_[none, own[:-1]], np.r_[own[1:], none],
                 [b.article for b in blocks], [b.aside for b in blocks]]


#: Labelled blocks: words, link density; the same of the block before and after; in an article;
#: in an element named as something else; and 1 if the block belongs to the main text.
LABELLED_BLOCKS = (
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 1, 0), (2, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0), (1, 1.0, 1, 1.0, 9, 0.0, 0, 1, 0),
    (8, 0.0, 1, 1.0, 12, 0.0, 0, 1, 0), (24, 0.0, 2, 1.0, 9, 0.0, 0, 1, 0), (60, 0.0, 8, 0.0, 30, 0.0, 0, 1, 0),
    (40, 0.1, 55, 0.0, 35, 0.0, 1, 1, 0), (12, 0.0, 80, 0.0, 70, 0.0, 1, 1, 0), (3, 1.0, 60, 0.0, 3, 1.0, 1, 1, 0),
    (9, 0.0, 120, 0.0, 0, 0.0, 0, 1, 0), (14, 0.1, 90, 0.0, 0, 0.0, 0, 1, 0), (90, 0.0, 4, 0.0, 2, 1.0, 0, 1, 0),
    (45, 0.0, 1, 1.0, 80, 0.0, 0, 1, 0), (30, 0.0, 9, 0.0, 70, 0.0, 0, 1, 0), (70, 0.1, 60, 0.0, 50, 0.0, 0, 1, 0),
    (120, 0.0, 80, 0.0, 90, 0.0, 0, 1, 0), (25, 0.0, 60, 0.0, 45, 0.0, 0, 1, 0), (35, 0.0, 12, 0.0, 9, 0.0, 0, 1, 0),
    (80, 0.0, 70, 0.0, 8, 0.0, 0, 1, 0), (50, 0.2, 5, 0.0, 4, 0.0, 0, 1, 0), (28, 0.0, 40, 0.0, 0, 0.0, 0, 1, 0),
    (16, 0.0, 9, 0.0, 60, 0.0, 0, 1, 0), (65, 0.0, 2, 1.0, 40, 0.0, 0, 1, 0), (40, 0.0, 90, 0.0, 60, 0.0, 0, 1, 0),
    (7, 0.0, 8, 0.0, 60, 0.0, 1, 0, 1), (12, 0.0, 24, 0.0, 45, 0.0, 1, 0, 1), (1, 0.0, 70, 0.0, 2, 0.0, 1, 0, 1),
    (2, 0.0, 1, 0.0, 90, 0.0, 1, 0, 1), (80, 0.0, 12, 0.0, 75, 0.0, 1, 0, 1), (45, 0.1, 80, 0.0, 9, 0.0, 1, 0, 1),
    (150, 0.05, 60, 0.0, 40, 0.0, 1, 0, 1), (30, 0.4, 70, 0.0, 50, 0.0, 1, 0, 1), (5, 1.0, 60, 0.0, 80, 0.0, 1, 0, 1),
    (1, 0.0, 0, 0.0, 0, 0.0, 1, 0, 1), (3, 0.0, 9, 0.0, 9, 0.0, 1, 0, 1), (4, 0.5, 60, 0.0, 9, 0.0, 1, 0, 1),
    (4, 0.0, 4, 0.0, 0, 0.0, 1, 0, 1), (9, 0.0, 3, 0.0, 5, 0.0, 1, 0, 1), (12, 0.0, 60, 0.0, 4, 0.0, 1, 0, 1),
    (3, 0.0, 12, 0.0, 3, 0.0, 1, 0, 1), (6, 0.0, 9, 0.0, 7, 0.0, 1, 0, 1), (10, 0.0, 5, 0.0, 0, 0.0, 1, 0, 1),
    (8, 0.0, 24, 0.0, 6, 0.0, 1, 0, 1), (5, 0.0, 3, 1.0, 4, 0.0, 1, 0, 1), (7, 0.2, 8, 1.0, 3, 1.0, 1, 0, 1),
    (11, 0.0, 6, 0.0, 2, 0.0, 1, 0, 1), (4, 0.0, 90, 0.0, 5, 0.0, 1, 0, 1), (13, 0.0, 4, 0.0, 6, 0.0, 1, 0, 1),
    (2, 0.0, 5, 0.0, 4, 1.0, 1, 0, 1), (8, 0.7, 9, 0.0, 12, 0.0, 1, 0, 1), (6, 1.0, 4, 0.0, 5, 0.0, 1, 0, 1),
    (60, 0.0, 5, 0.0, 80, 0.0, 0, 0, 1), (90, 0.05, 60, 0.0, 70, 0.0, 0, 0, 1), (35, 0.0, 90, 0.0, 40, 0.0, 0, 0, 1),
    (7, 0.0, 2, 1.0, 60, 0.0, 0, 0, 1), (6, 0.0, 70, 0.0, 80, 0.0, 0, 0, 1), (14, 0.0, 60, 0.0, 35, 0.0, 0, 0, 1),
    (45, 0.1, 8, 0.0, 3, 0.0, 0, 0, 1), (28, 0.0, 3, 0.0, 4, 0.0, 0, 0, 1), (22, 0.1, 45, 0.0, 5, 0.0, 0, 0, 1),
    (1, 1.0, 2, 1.0, 1, 1.0, 0, 0, 0), (3, 1.0, 0, 0.0, 2, 1.0, 0, 0, 0), (6, 0.9, 60, 0.0, 5, 1.0, 0, 0, 0),
    (25, 0.8, 5, 1.0, 4, 1.0, 0, 0, 0), (40, 0.7, 60, 0.0, 3, 1.0, 0, 0, 0), (12, 0.6, 70, 0.0, 60, 0.0, 0, 0, 0),
    (4, 0.0, 3, 1.0, 2, 1.0, 0, 0, 0), (6, 0.0, 5, 0.0, 3, 0.0, 0, 0, 0), (9, 0.0, 80, 0.0, 0, 0.0, 0, 0, 0),
    (5, 0.0, 60, 0.0, 2, 1.0, 0, 0, 0), (8, 0.2, 6, 0.0, 5, 0.0, 0, 0, 0),
    (11, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (4, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (2, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1),
    (20, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (3, 0.0, 0, 0.0, 14, 0.0, 0, 0, 1), (14, 0.0, 3, 0.0, 0, 0.0, 0, 0, 1),
)


@dataclass
class Node:
    """A leaf (``keep`` only) or a test: rows with ``feature`` up to ``limit`` go to ``low``."""

    keep: bool
    feature: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.feature < 0:
            return np.full(len(x), self.keep)
        return np.where(x[:, self.feature] <= self.limit, self.low.predict(x), self.high.predict(x))


def train_tree(x: np.ndarray, y: np.ndarray, depth: int = 6) -> Node:
    """A binary decision tree by least Gini impurity; thresholds lie midway between seen values."""
    keep = bool(y.mean() >= .5)
    best = (len(y) * 2 * y.mean() * (1 - y.mean()) - 1e-9, -1, 0.0)
    if depth:
        for feature in range(x.shape[1]):
            values = np.unique(x[:, feature])
            for limit in (values[1:] + values[:-1]) / 2:
                low = x[:, feature] <= limit
                impurity = sum(len(s) * 2 * s.mean() * (1 - s.mean()) for s in (y[low], y[~low]))
                if impurity < best[0]:
                    best = (impurity, feature, float(limit))
    if best[1] < 0:
        return Node(keep)
    low = x[:, best[1]] <= best[2]
    return Node(keep, best[1], best[2], train_tree(x[low], y[low], depth - 1), train_tree(x[~low], y[~low], depth - 1))


@cache
def block_classifier() -> Node:
    """The tree trained on :data:`LABELLED_BLOCKS`."""
    table = np.array(LABELLED_BLOCKS, dtype=float)
    return train_tree(table[:, :-1], table[:, -1])


def main_text(html: str | None) -> str:
    """The kept blocks in page order, two line breaks between them; empty for a null or empty page."""
    blocks = text_blocks(html) if html else []
    if not blocks:
        return ""
    keep = block_classifier().predict(features(blocks))
    return "\n\n".join(block.text for block, kept in zip(blocks, keep) if kept)


def extract_main_text(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """Columns ``keep`` with ``text`` and ``n_chars`` (code points), one row per input row, repeated ones too.

    Null and empty pages have an empty text. Pages may have any other columns; ``keep`` must not name
    ``text`` or ``n_chars``.
    """
    narrow = pages.select(*keep, F.col(html).alias("_html"))
    schema = narrow.drop("_html").withColumns({"text": F.lit(""), "n_chars": F.lit(0).cast("long")}).schema

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page) for page in batch["_html"]]
            yield batch.drop(columns="_html").assign(text=texts, n_chars=[len(t) for t in texts])

    return narrow.mapInPandas(extracted, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"), ["page_id", "url"])
