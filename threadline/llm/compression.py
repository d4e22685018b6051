"""Text classification by compression with one zstandard dictionary per class.

A class dictionary is raw content: the character segments that are much more
frequent in the class's training texts than in the others'. Texts are cut into
windows and every window is compressed once with each dictionary. Windows are
compressed in zstandard's fast mode with literals left as they are, so each
dictionary match shortens the output by its own length, and the class whose
dictionary gives the smallest output is the one whose segments the text uses.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ends every dictionary and every window. It always matches, so that no window is stored
#: uncompressed and a single further match already shows in the size.
_TAIL = bytes(range(128, 224))


@dataclass(frozen=True)
class Segments:
    """How dictionary segments are chosen: their lengths in bytes, whether they start words (shorter
    words are then taken whole), how many a class gets at most, and how many times more frequent than
    elsewhere they must be.

    ``evidence`` guards against chance: with it, a rarer segment must be the more typical of its class, and
    the more so the more segments there are. ``gap`` spaces stand between words, in texts too; with more of them
    short words are long enough to match."""

    shortest: int = 5
    longest: int = 5
    at_word_start: bool = False
    count: int = 1000
    ratio: float = 4.0
    evidence: float = 0.0
    gap: int = 1


def _segments(text: str, how: Segments) -> set[bytes]:
    found: set[bytes] = set()
    if how.at_word_start:
        for word in set(text.encode().split()):
            spaced = b" " * how.gap + word + b" " * how.gap
            found.update(spaced[:n] for n in range(min(how.shortest, len(spaced)), min(how.longest, len(spaced)) + 1))
    else:
        data = normal(text, how.gap)
        for n in range(how.shortest, how.longest + 1):
            found.update(data[i:i + n] for i in range(len(data) - n + 1))
    return found


def normal(text: str, gap: int = 1) -> bytes:
    """The text as UTF-8 with each run of ASCII white space as ``gap`` spaces, framed by as many."""
    space = b" " * gap
    return space + space.join(text.encode().split()) + space


def dictionaries(texts: list[str], labels: list, how: Segments) -> dict[object, bytes]:
    """One dictionary content per label; the most telling segments come last, where offsets are short."""
    holding: dict[object, Counter] = {label: Counter() for label in sorted(set(labels))}
    total = Counter(labels)
    for text, label in zip(texts, labels):
        holding[label].update(_segments(text, how))
    everywhere: Counter = Counter()
    for counts in holding.values():
        everywhere.update(counts)
    built = {}
    for label, counts in holding.items():
        rated = []
        others = len(labels) - total[label]
        for segment, n in counts.items():
            if n >= 3:
                inside = (n + .5) / (total[label] + 1)
                outside = (everywhere[segment] - n + .5) / (others + 1)
                evidence = n * math.log(inside / outside)
                if inside > how.ratio * outside and evidence >= how.evidence * math.log(len(counts)):
                    rated.append((evidence, segment))
        rated.sort(reverse=True)
        chosen = _without_parts([s for _, s in rated], how) if how.at_word_start else [s for _, s in rated[:how.count]]
        built[label] = (b"\0" if how.at_word_start else b"").join(reversed(chosen)) + _TAIL
    return built


def _without_parts(ranked: list[bytes], how: Segments) -> list[bytes]:
    chosen: list[bytes] = []
    for segment in ranked:
        if len(chosen) == how.count:
            break
        if not any(segment in other or other in segment for other in chosen):
            chosen.append(segment)
    return chosen


@dataclass
class Compressors:
    """Compresses windows with each class dictionary; can be sent to tasks before first use."""

    contents: dict[object, bytes]
    match: int
    window: int
    gap: int = 1
    _ready: list = field(default_factory=list, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_ready": []}

    def _compressors(self) -> list:
        if not self._ready:
            settings = zstandard.ZstdCompressionParameters(
                strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=self.match, window_log=17,
                hash_log=14, chain_log=14, search_log=1, write_content_size=0, write_dict_id=0)
            for content in self.contents.values():
                dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                dictionary.precompute_compress(compression_params=settings)
                self._ready.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings))
        return self._ready

    def sizes(self, text: str) -> np.ndarray:
        """Compressed bytes per window (rows) and class (columns); the whole text is covered."""
        data = normal(text, self.gap)
        step = self.window
        return np.array([[len(c.compress(data[i:i + step] + _TAIL)) for c in self._compressors()]
                         for i in range(0, len(data), step)], dtype=np.float64)


def differences(coder: Compressors, text: str) -> np.ndarray:
    """Features of a two-class text: how much smaller the second class's dictionary makes it.

    The largest and summed gain of a window, the summed gain of windows that clearly gain
    (each damped by a logarithm, sign kept), the gain per byte and the log of the length.
    """
    sizes = coder.sizes(text)
    gain = sizes[:, 0] - sizes[:, 1]
    length = float(len(text.encode())) + 1
    damped = [math.copysign(math.log1p(abs(x)), x) for x in (gain.max(), gain.sum(), gain[gain > 2].sum())]
    return np.array([*damped, gain.sum() / length, math.log(length)])


@dataclass
class Calibration:
    """Logistic regression from compression features to a probability."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        x = np.c_[np.ones(len(features)), (features - self.mean) / self.scale]
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def calibrate(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> Calibration:
    """Fits the regression by Newton steps; the ridge keeps separable data finite."""
    mean, scale = features.mean(0), features.std(0) + 1e-9
    x = np.c_[np.ones(len(features)), (features - mean) / scale]
    weights = np.zeros(x.shape[1])
    penalty = ridge * np.diag([1e-3, *[1.0] * features.shape[1]])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty
        weights = weights + np.clip(np.linalg.solve(hessian, x.T @ (labels - p) - penalty @ weights), -5, 5)
    return Calibration(mean, scale, weights)


@dataclass
class BinaryModel:
    """A trained two-class model: dictionaries, their coder settings and the calibration.

    ``constant`` answers for models whose training rows hold one class only or none.
    """

    coder: Compressors | None
    calibration: Calibration | None
    constant: float = 0.5

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of label 1 for each whole text, clipped to [0, 1]."""
        if self.coder is None or not texts:
            return np.full(len(texts), self.constant)
        return self.calibration(np.array([differences(self.coder, text) for text in texts]))


def train_binary(texts: list[str], labels: list[int], how: Segments, match: int, window: int) -> BinaryModel:
    """Trains on one half and calibrates on the other, both ways; the dictionaries used later hold all texts.

    Calibrating on texts that the dictionaries have seen would overrate every match.
    """
    y = np.array(labels, dtype=np.float64)
    if len(set(labels)) < 2:
        return BinaryModel(None, None, float(y.mean()) if len(y) else 0.5)
    half = np.arange(len(y)) % 2
    if any(len(set(y[half == k])) < 2 for k in (0, 1)):
        half = np.zeros(len(y), dtype=int)
    features = np.zeros((len(y), 5))
    for k in sorted(set(half)):
        rest = np.flatnonzero(half != k) if half.any() else np.arange(len(y))
        coder = Compressors(dictionaries([texts[i] for i in rest], [labels[i] for i in rest], how), match, window, how.gap)
        for i in np.flatnonzero(half == k):
            features[i] = differences(coder, texts[i])
    return BinaryModel(Compressors(dictionaries(texts, labels, how), match, window, how.gap), calibrate(features, y))


def bounded_sample(labelled: DataFrame, id_col: str, bound: int) -> pd.DataFrame:
    """At most ``bound`` rows, always the same ones: those whose hashed ids are smallest.

    The largest hash wanted is found from the ids alone, so that only texts of the sample are
    shuffled and brought to the driver.
    """
    place = F.xxhash64(id_col)
    last = labelled.select(place.alias("place")).orderBy("place").limit(bound).agg(F.max("place")).first()[0]
    return labelled.where(place <= F.lit(last)).orderBy(place, F.col(id_col)).limit(bound).toPandas()


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
