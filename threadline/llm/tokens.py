"""Token ids of texts, looked up word by word.

The tokenizer never joins text across white space, so a text's ids are those of its
white-space-separated chunks in turn. Chunks repeat, and a table of those already seen
is several times faster than tokenizing every text.
"""

from __future__ import annotations

import re
from itertools import chain, filterfalse

import numpy as np
from tokenizers import Tokenizer

from threadline.llm.kept import kept

#: One run of Latin letters and one of ASCII punctuation: at most two words to the tokenizer.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-/:-@\[-`{-~]*)")


class WordTokens:
    """Little-endian 32-bit ids of whole texts, for tokenizers that mark word ends with ``</w>``."""

    def __init__(self, definition: str, remembered: int = 600_000) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self.remembered = remembered
        self.chunks: dict[str, bytes] = {"": b""}
        self.words: dict[str, bytes] = {"": b""}

    def _encode(self, chunks: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    def _learn_words(self, words: list[str]) -> None:
        """Tokenizes all words in one call and cuts the ids where a word ends."""
        joined = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0]
        ids = np.array(joined.ids, dtype="<u4")
        ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
        if len(ends) != len(words):
            self.words.update(zip(words, self._encode(words)))
            return
        raw, start = ids.tobytes(), 0
        for word, end in zip(words, ends.tolist()):
            self.words[word] = raw[start:end]
            start = end

    def _learn(self, chunks: set[str]) -> None:
        plain, other = [], []
        for chunk in chunks:
            parts = _PLAIN.fullmatch(chunk)
            if parts:
                plain.append((chunk, parts[1].lower(), parts[2]))
            else:
                other.append(chunk)
        new = list({word for _, *words in plain for word in words} - self.words.keys())
        if new:
            self._learn_words(new)
        words = self.words
        self.chunks.update((chunk, words[letters] + words[signs]) for chunk, letters, signs in plain)
        if other:
            self.chunks.update(zip(other, self._encode(other)))

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes, four per id."""
        if len(self.chunks) > self.remembered:
            self.chunks = {"": b""}
        if len(self.words) > self.remembered // 2:
            self.words = {"": b""}
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = set(filterfalse(self.chunks.__contains__, chain.from_iterable(split)))
        if new:
            self._learn(new)
        known = self.chunks.__getitem__
        return [b"".join(map(known, chunks)) for chunks in split]


def word_tokens(definition: str) -> WordTokens:
    """The table of a tokenizer definition, kept for later tasks of the same Python process."""
    return kept(WordTokens, definition)
