"""Finds training documents that hold items of a benchmark.

The items are indexed for BM25, and every passage of every document is a query. Scores are shares of
the score an item gives itself, so one threshold fits all items. An item longer than a passage is indexed
as overlapping parts that fit into one, each with its own full score. Posting lists are cut into
blocks with their largest share, and a document-at-a-time search skips items, and then blocks, whose
bound stays under the threshold (block-max WAND). All items above it are checked: enough of the
five-word runs of both the question and the answer must occur in the document. One changed word breaks
five runs, so a text may instead be found near the passages with few words changed.

A benchmark with more than ``ITEMS_AT_ONCE`` items or parts of items is searched in parts, one pass over the documents each,
with term statistics taken over all items.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ITEMS_AT_ONCE = 20_000
PASSAGE_WORDS = 64
#: BM25's damping of repeated terms and of long items.
K1, B = 1.2, 0.75
POSTINGS_PER_BLOCK = 64
#: Ranges of items for which a term's largest share is kept, to bound many passages at once.
ITEM_RANGES = 64
RUN_WORDS = 5


_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters, digits and underscores, so that punctuation around a word doesn't hide it."""
    return _WORD.findall((text or "").lower())


def runs(words: list[str], width: int = RUN_WORDS) -> set[tuple[str, ...]]:
    """Distinct runs of ``width`` words; all words as one run if there are fewer."""
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def parts_of(words: list[str]) -> list[list[str]]:
    """The words of an item that fits into a passage, else half-overlapping parts of half a passage.

    Wherever a document holds such a part, one of its half-overlapping passages holds all of it.
    """
    size = PASSAGE_WORDS // 2
    if len(words) <= PASSAGE_WORDS:
        return [words]
    return [words[i:i + size] for i in [*range(0, len(words) - size, size // 2), len(words) - size]]


@dataclass
class Postings:
    """One term's items in order, each with the share of the item's own score that the term gives."""

    items: list[int]
    shares: list[float]
    most: float
    block_most: list[float]
    block_last: list[int]


class BenchmarkIndex:
    """BM25 inverted index of benchmark items with block maxima."""

    def __init__(self, items: list[tuple[object, list[str]]], holding: dict[str, int], total: int, mean: float) -> None:
        self.ids = [item_id for item_id, _ in items]
        found: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for number, (_, words) in enumerate(items):
            damping = K1 * (1 - B + B * len(words) / mean)
            weights = {term: log(1 + (total - holding[term] + .5) / (holding[term] + .5)) * n * (K1 + 1) / (n + damping)
                       for term, n in Counter(words).items()}
            whole = sum(weights.values())
            for term, weight in weights.items():
                found[term].append((number, weight / whole))
        self.terms = {term: self._postings(entries) for term, entries in found.items()}
        self.numbers = {term: number for number, term in enumerate(self.terms)}
        #: The largest share each term has in each range of items.
        self.range_most = np.zeros((len(self.terms), ITEM_RANGES), np.float32)
        for number, postings in enumerate(self.terms.values()):
            ranges = np.array(postings.items) * ITEM_RANGES // len(items)
            np.maximum.at(self.range_most[number], ranges, np.array(postings.shares, np.float32))

    @staticmethod
    def _postings(entries: list[tuple[int, float]]) -> Postings:
        items, shares = map(list, zip(*entries))
        starts = range(0, len(items), POSTINGS_PER_BLOCK)
        return Postings(items, shares, max(shares), [max(shares[i:i + POSTINGS_PER_BLOCK]) for i in starts],
                        [items[min(i + POSTINGS_PER_BLOCK, len(items)) - 1] for i in starts])

    def search(self, terms: set[str], threshold: float) -> list[tuple[int, float]]:
        """All items whose share of the distinct ``terms`` reaches the threshold."""
        cursors = [[p.items[0], 0, p] for term in terms if (p := self.terms.get(term))]
        found = []
        while cursors:
            cursors.sort(key=lambda cursor: cursor[0])
            bound, pivot = 0.0, -1
            for n, (_, _, postings) in enumerate(cursors):
                bound += postings.most
                if bound >= threshold:
                    pivot = n
                    break
            if pivot < 0:
                break
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            bound, until = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else len(self.ids)
            for _, _, postings in cursors[:pivot + 1]:
                block = bisect_left(postings.block_last, item)
                if block < len(postings.block_last):
                    bound += postings.block_most[block]
                    until = min(until, postings.block_last[block] + 1)
            if bound < threshold:
                target = max(until, item + 1)
            elif cursors[0][0] == item:
                score = sum(p.shares[at] for current, at, p in cursors[:pivot + 1] if current == item)
                if score >= threshold:
                    found.append((item, score))
                target = item + 1
            else:
                target = item
            for cursor in cursors[:pivot + 1]:
                if cursor[0] < target:
                    postings = cursor[2]
                    cursor[1] = bisect_left(postings.items, target, cursor[1])
                    cursor[0] = postings.items[cursor[1]] if cursor[1] < len(postings.items) else -1
            cursors = [cursor for cursor in cursors if cursor[0] >= 0]
        return found


def _passage_hits(index: BenchmarkIndex, words: list[str], threshold: float) -> dict[int, dict[int, float]]:
    """Per item id of the index, the half-overlapping passages of a document that reach the threshold, with their best share.

    Bounds of all passages come first, from the distinct terms of their halves and the largest
    shares in each range of items. Only passages that can reach the threshold are searched.
    """
    half = PASSAGE_WORDS // 2
    numbers = np.fromiter(map(index.numbers.get, words, repeat(-1)), np.int64, len(words))
    known = np.flatnonzero(numbers >= 0)
    if not len(known):
        return {}
    distinct = np.unique(known // half * len(index.numbers) + numbers[known])
    halves, terms = np.divmod(distinct, len(index.numbers))
    starts = np.flatnonzero(np.r_[True, halves[1:] != halves[:-1]])
    bounds = np.zeros((len(words) // half + 2, ITEM_RANGES), np.float32)
    bounds[halves[starts]] = np.add.reduceat(index.range_most[terms], starts)
    best: dict[int, dict[int, float]] = defaultdict(dict)
    for i in np.flatnonzero((bounds[:-1] + bounds[1:]).max(1) >= threshold - 1e-5):
        for item, score in index.search(set(words[i * half:(i + 2) * half]), threshold):
            passages = best[index.ids[item]]
            passages[int(i)] = max(score, passages.get(int(i), 0.0))
    return best


@dataclass
class Item:
    """The words of a benchmark item; ``one_text`` if its answer was only split off its text."""

    item_id: object
    question: list[str]
    answer: list[str]
    one_text: bool

    @property
    def words(self) -> list[str]:
        return self.question + self.answer


def held_items(index: BenchmarkIndex, items: list[Item], words: list[str], threshold: float,
               overlap: float) -> Iterator[tuple[object, float, float, float]]:
    """Id, score, and overlap of question and answer of the items a document holds; the index has their numbers as ids."""
    hits = _passage_hits(index, words, threshold)
    held = runs(words) if hits else set()
    for number, passages in hits.items():
        item = items[number]
        shares = [_share(part, held, words, passages, overlap) for part in (item.question, item.answer)]
        if min(shares) >= overlap or item.one_text and _share(item.words, held, words, passages, overlap) >= overlap:
            yield item.item_id, max(passages.values()), *shares


def find_contamination(docs: DataFrame, items: DataFrame, threshold: float = 0.45, overlap: float = 0.75,
                       text: str = "text") -> DataFrame:
    """Each document and item where the document holds the item.

    ``items`` has ``item_id``, ``question`` and ``answer``, and may have ``one_text``, true where the answer
    was only split off the item's text. The result has ``doc_id``, ``item_id``, ``score`` (best share of the
    own BM25 score of the item, or of a part of a long one, in a passage), ``question_overlap`` and
    ``answer_overlap`` (shares of five-word runs found in the document, or of words left
    unchanged near the passages). Both are at least ``overlap``, or that of the whole text is if it is one.
    A part without words counts as found; items without words, and null or empty texts, match nothing, nor do rows without an id.
    """
    one_text = F.coalesce("one_text", F.lit(False)) if "one_text" in items.columns else F.lit(False)
    known = [Item(row.item_id, words_of(row.question), words_of(row.answer), row.one_text)
             for row in items.select("item_id", "question", "answer", one_text.alias("one_text")).toLocalIterator()]
    known = [item for item in known if item.words]
    schema = docs.select("doc_id").schema.add(items.schema["item_id"]).add("score", "double").add(
        "question_overlap", "double").add("answer_overlap", "double")
    narrow = docs.where("doc_id is not null").select("doc_id", F.coalesce(text, F.lit("")).alias("text"))

    def searched(index: BenchmarkIndex, chosen: list[Item]) -> DataFrame:
        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(doc_id, *found) for doc_id, content in zip(batch["doc_id"], batch["text"])
                        for found in held_items(index, chosen, words_of(content), threshold, overlap)]
                yield pd.DataFrame(rows, columns=schema.names)

        return narrow.mapInPandas(search, schema)

    return reduce(DataFrame.unionByName, [searched(*piece) for piece in indexes_of(known)])


def indexes_of(items: list[Item]) -> list[tuple[BenchmarkIndex, list[Item]]]:
    """Indexes of at most about ``ITEMS_AT_ONCE`` parts with their items; an item's parts stay together."""
    holding = Counter(term for item in items for term in set(item.words))
    pieces, sizes, length = [[]], [0], 0
    for item in items:
        parts = parts_of(item.words)
        if sizes[-1] and sizes[-1] + len(parts) > ITEMS_AT_ONCE:
            pieces.append([])
            sizes.append(0)
        pieces[-1].append(item)
        sizes[-1] += len(parts)
        length += sum(map(len, parts))
    mean = length / max(1, sum(sizes))
    return [(BenchmarkIndex([(number, part) for number, item in enumerate(piece) for part in parts_of(item.words)],
                            holding, len(items), mean), piece) for piece in pieces]


def _share(part: list[str], held: set[tuple[str, ...]], words: list[str], passages: Iterable[int],
           enough: float) -> float:
    """How many of a part's runs the document holds; a run shorter than the others is looked for by itself.

    If that isn't enough, the share of its words left unchanged near the passages counts.
    """
    if not part:
        return 1.0
    wanted = runs(part)
    share = len(wanted & (held if len(part) >= RUN_WORDS else runs(words, len(part)))) / len(wanted)
    if share >= enough:
        return share
    for near in _surroundings(passages, words, len(part)):
        if (Counter(part) & Counter(near)).total() >= enough * len(part):
            share = max(share, _unchanged(part, near))
    return share


def _surroundings(passages: Iterable[int], words: list[str], length: int) -> Iterator[list[str]]:
    """The stretches around passages that can hold a text of ``length`` words that starts or ends in one; each word
    is in one stretch only."""
    half = PASSAGE_WORDS // 2
    margin = half + length
    start = end = 0
    for i in sorted(passages):
        low, high = max(0, i * half - margin), (i + 2) * half + margin
        if low > end:
            yield words[start:end]
            start = low
        end = high
    yield words[start:end]


def _unchanged(part: list[str], near: list[str]) -> float:
    """The share of a part's words that stay when the most similar stretch of ``near`` is edited into it word by word.

    A row of distances is computed at once: the cheapest way along the row is a running minimum.
    """
    numbers = {word: n for n, word in enumerate(set(part))}
    others = np.fromiter((numbers.get(word, -1) for word in near), np.int64, len(near))
    along = np.arange(len(near) + 1)
    row = np.zeros(len(near) + 1, np.int64)
    for i, word in enumerate(part, 1):
        new = np.r_[i, np.minimum(row[1:] + 1, row[:-1] + (others != numbers[word]))]
        row = np.minimum.accumulate(new - along) + along
    return 1 - int(row.min()) / len(part)


def with_answers(items: DataFrame, text: str = "text") -> DataFrame:
    """Items given as one text: the last sentence is the answer, what stands before it the question."""
    last = r"(?s)^(.*[.?!])\s+(\S.*)$"
    split = F.col(text).rlike(last)
    return items.select("item_id", F.when(split, F.regexp_extract(text, last, 1)).otherwise(F.col(text)).alias("question"),
                        F.when(split, F.regexp_extract(text, last, 2)).otherwise(F.lit("")).alias("answer"),
                        F.lit(True).alias("one_text"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                              with_answers(spark.read.parquet(f"{folder}/benchmark.parquet")))
