"""Hashes of words and word windows, and a bounded filter on hashed keys.

Words are maximal runs of bytes other than space and the ASCII control characters 9 to 13.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    known = _powers[base]
    if len(known) < n:
        factors = np.full(2 * n, base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return known[:n]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash for each run of ``width`` consecutive words; none if there are fewer words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power(_BASE, len(hashes)), out=sums[1:])
    return mix((sums[width:] - sums[:n]) * _power(_INVERSE, n))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


class KeyFilter:
    """A bitmap of hashed keys: says of a key that it is surely absent, or maybe present.

    It always takes ``1 << bits`` bits, 8 MB by default. More keys only make it let more
    keys through, so it must stand before an exact step.
    """

    def __init__(self, words: np.ndarray, bits: int) -> None:
        self.words, self.bits = words, bits

    @classmethod
    def of(cls, keys: DataFrame, key: str, bits: int = 26) -> KeyFilter:
        """Gathers the bitmap from 64-bit keys; the driver gets at most ``1 << (bits - 6)`` rows."""
        place = F.shiftrightunsigned(F.col(key), 64 - bits)
        rows = (keys.select(F.shiftright(place, 6).alias("word"), place.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
                .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("mask")).toArrow())
        words = np.zeros(1 << (bits - 6), np.uint64)
        words[rows["word"].to_numpy()] = rows["mask"].to_numpy().view(np.uint64)
        return cls(words, bits)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """For each unsigned 64-bit key, whether it may be among the gathered ones."""
        place = keys >> np.uint64(64 - self.bits)
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1

    def test(self, key: str) -> Column:
        """:meth:`holds` as a column of a DataFrame; only the key is sent to Python."""
        @F.pandas_udf("boolean")
        def maybe(keys: pd.Series) -> pd.Series:
            return pd.Series(self.holds(keys.to_numpy(np.int64).view(np.uint64)))

        return maybe(F.col(key))
