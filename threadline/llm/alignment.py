"""Lines up the tokens of two tokenizers over the same texts, and counts which tokens meet.

Text is cut at blanks that follow a word. Both tokenizers end a token there, so each distinct piece is
tokenized once for many texts. Within a piece, the byte offsets where tokens of both end cut them into
groups. A group of one token each, whose ids an identity map pairs by their bytes, is only counted in a
vector as long as the vocabulary. All others give pairs of ids, which are counted by a shuffle. The
counts of the most frequent pairs then go to every task as a small table of a fixed size; the rest
are joined.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from threadline.llm.kept import kept, release
from threadline.llm.order import stored

#: Characters of text handled at once; bounds a task's memory. A longer text is handled alone.
_SLICE_CHARS = 2_000_000
#: Aligned texts whose links are counted or looked up at once.
_SLICE_TEXTS = 1000
#: Pairs whose counts every task gets.
FREQUENT = 1 << 16
#: A blank between a character that is no white space and anything else. What follows doesn't change the
#: tokens before it.
_CUT = re.compile(r"(?<=\S) (?!\Z)")


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary; special tokens are their own text."""
    letters = sorted(ByteLevel.alphabet())
    plain = [c for c in letters if ord(c) < 256]
    shifted = sorted(set(range(256)) - {ord(c) for c in plain})
    value = {c: ord(c) for c in plain} | dict(zip((c for c in letters if ord(c) >= 256), shifted))
    tokens = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        tokens[i] = bytes(value[c] for c in token) if all(c in value for c in token) else token.encode()
    return tokens


def piece_tokens(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of every id of a vocabulary of pieces."""
    return [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i)
            else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())]


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of several ranges, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of ``values``."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


def _written(size: int, separator: str) -> np.ndarray:
    """Each number below ``size`` and the separator as ASCII bytes in a row, padded with zeros."""
    width = len(str(size)) + 1
    return np.array([f"{i}{separator}".encode() for i in range(size)], f"S{width}").view(np.uint8).reshape(size, width)


class Aligner:
    """Two tokenizers over the same text: a byte-level one given as JSON and a model of pieces."""

    def __init__(self, definition: str, model: bytes) -> None:
        self.first = Tokenizer.from_str(definition)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        a, b = self.tokens = byte_level_tokens(self.first), piece_tokens(self.second)
        self.a_bytes, self.b_bytes = (np.array([len(t) for t in tokens]) for tokens in self.tokens)
        self.b_size = len(b)
        same = {token: i for i, token in reversed(list(enumerate(b)))}
        #: For each id of the first tokenizer, that of the second with the same bytes, or -1.
        self.identity = np.array([same.get(token, -1) for token in a])
        self.cuts = not any("▁" in self.second.id_to_piece(i).lstrip("▁") for i in range(self.b_size))
        width = max(len(str(len(a))), len(str(len(b)))) + 1
        self.signs = np.concatenate([np.pad(t, ((0, 0), (0, width - t.shape[1]))) for t in (
            _written(len(a), ","), _written(len(a), "|"), _written(len(b), ","), _written(len(b), ";"))])
        self.sign_bytes = (self.signs > 0).sum(1)

    def _encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], list[bool]]:
        a = [np.array(e.ids, np.int64) for e in
             self.first.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
        b = [np.array(ids, np.int64) for ids in self.second.encode(texts, num_threads=1)]
        first, second = self.tokens
        return a, b, [b"".join(map(first.__getitem__, x.tolist())) == (" " + t).encode()
                      == b"".join(map(second.__getitem__, y.tolist())) for t, x, y in zip(texts, a, b)]

    def pieces(self, pieces: list[str]) -> tuple[pd.DataFrame, dict[str, np.ndarray]]:
        """How the tokens of each distinct piece line up, and the links of all: see :meth:`texts`.

        Ordinary pieces are tokenized as one text, since a blank before each separates them anyway.
        """
        odd = np.array([not self.cuts or not p or p[-1].isspace() or "▁" in p for p in pieces], bool)
        order = np.concatenate([np.flatnonzero(~odd), np.flatnonzero(odd)])
        usual = int((~odd).sum())
        alone = [pieces[i] for i in order[usual:]]
        a, b, good = self._encode(([" ".join(pieces[i] for i in order[:usual])] if usual else []) + alone)
        if usual and not good[0]:
            usual, alone = 0, [pieces[i] for i in order]
            a, b, good = self._encode(alone)
        fits = np.array([True] * usual + good[usual > 0:])
        a, b = ([ids if ok else ids[:0] for ids, ok in zip(x, good)] for x in (a, b))
        sizes = np.array([len(pieces[i].encode()) + 1 for i in order]) * fits
        frame, links = self._grouped(np.concatenate(a), np.concatenate(b), sizes)
        return frame.assign(fits=fits).set_index(order).sort_index(), links

    def _grouped(self, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> tuple[pd.DataFrame, dict[str, np.ndarray]]:
        piece_ends = np.cumsum(sizes)
        a_ends, b_ends = np.cumsum(self.a_bytes[a]), np.cumsum(self.b_bytes[b])
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
        a_last, b_last = shared[a_group] == a_ends, shared[b_group] == b_ends
        # A group's tokens of the first tokenizer are written before those of the second.
        b_before = np.searchsorted(b_group, a_group)
        a_before = np.searchsorted(a_group, b_group, side="right")
        signs = np.empty(len(a) + len(b), np.int64)
        signs[np.arange(len(a)) + b_before] = a + len(self.a_bytes) * a_last
        signs[np.arange(len(b)) + a_before] = b + 2 * len(self.a_bytes) + self.b_size * b_last
        written = self.signs[signs]
        written = written[written > 0].tobytes()
        sign_ends = np.cumsum(self.sign_bytes[signs])

        # Each stretch between neighbouring ends lies in one token of each: a link.
        ends = np.union1d(a_ends, b_ends)
        a_at, b_at = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        single = (np.bincount(a_group, minlength=len(shared)) == 1) & (np.bincount(b_group, minlength=len(shared)) == 1)
        plain = single[a_group[a_at]] & (self.identity[a[a_at]] == b[b_at])
        pairs = a[a_at] * self.b_size + b[b_at]

        def upto(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            last = np.searchsorted(ends, piece_ends, side="right")
            return np.concatenate([[0], last[:-1]]), np.diff(last, prepend=0)

        frame, links = {}, {}
        for name, at in (("n_a", a_ends), ("n_b", b_ends), ("n_groups", shared), ("n_links", ends)):
            frame[name] = upto(at)[1]
        written_to = np.concatenate([[0], sign_ends])[np.cumsum(frame["n_a"] + frame["n_b"])]
        frame["written"] = [written[s:e] for s, e in zip([0, *written_to[:-1].tolist()], written_to.tolist())]
        for name, ids, at in (("plain", a[a_at[plain]], ends[plain]), ("pairs", pairs[~plain], ends[~plain])):
            frame[f"{name}_start"], frame[f"n_{name}"] = upto(at)
            links[name] = ids
        return pd.DataFrame(frame), links

    def texts(self, texts: list[str]) -> pd.DataFrame:
        """One row per text: ``n_a, n_b, n_groups, n_links``, the SHA-256 of the groups, and the links.

        ``plain`` holds the first ids of links that the identity map covers, ``pairs`` the number
        ``first id * second vocabulary + second id`` of the others, both sorted and as little-endian bytes.
        A text whose tokens don't spell it has none.
        """
        split = [_CUT.split(t) if self.cuts else [t] for t in texts]
        known: dict[str, int] = {}
        numbers = [[known.setdefault(p, len(known)) for p in pieces] for pieces in split]
        table, links = self.pieces(list(known))
        counts = np.array([len(n) for n in numbers])
        at = np.concatenate(numbers)
        good = _sums(~table["fits"].to_numpy()[at], counts) == 0
        counts, at = counts * good, at[np.repeat(good, counts)]
        frame = {name: _sums(table[name].to_numpy()[at], counts) for name in ("n_a", "n_b", "n_groups", "n_links")}
        written = table["written"].tolist()
        frame["groups_sha256"] = [
            hashlib.sha256(b"".join(map(written.__getitem__, own))[:-1]).hexdigest() if ok else ""
            for own, ok in zip(numbers, good.tolist())]
        for name, dtype in (("plain", self.plain_type), ("pairs", self.pair_type)):
            lengths = table[f"n_{name}"].to_numpy()[at]
            ids = links[name][_ragged(table[f"{name}_start"].to_numpy()[at], lengths)]
            each = _sums(lengths, counts)
            ids = ids[np.lexsort((ids, np.repeat(np.arange(len(texts)), each)))].astype(dtype)
            ends = np.cumsum(each)
            frame[name] = [ids[s:e].tobytes() for s, e in zip((ends - each).tolist(), ends.tolist())]
        return pd.DataFrame(frame)

    @property
    def plain_type(self) -> np.dtype:
        """Of ids in ``plain``."""
        return np.min_scalar_type(len(self.a_bytes)).newbyteorder("<")

    @property
    def pair_type(self) -> np.dtype:
        """Of numbers in ``pairs``."""
        return np.min_scalar_type(len(self.a_bytes) * self.b_size).newbyteorder("<")


def aligner(definition: str, model: bytes) -> Aligner:
    """The aligner of two definitions, kept for later tasks of the same Python process."""
    return kept(Aligner, definition, model)


def aligned_texts(docs: DataFrame, tokenizer: str, pieces: str) -> DataFrame:
    """How the tokens of each document's ``text`` line up: ``doc_id``, the number ``row`` and the columns of
    :meth:`Aligner.texts`. The paths are those of files that the calling process can read."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    with open(pieces, "rb") as file:
        model = file.read()

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = aligner(definition, model)
        for batch in batches:
            for _, part in batch.groupby(batch["text"].str.len().cumsum() // _SLICE_CHARS, sort=False):
                found = table.texts(part["text"].tolist())
                yield pd.concat([part[["doc_id", "row"]].reset_index(drop=True), found], axis=1)

    return docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                       F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        align, "doc_id long, row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,"
               " plain binary, pairs binary")


def _slices(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    for first in range(0, len(batch), _SLICE_TEXTS):
        yield batch.iloc[first:first + _SLICE_TEXTS]


def pair_counts(texts: DataFrame, table: Aligner) -> DataFrame:
    """How many links of all ``texts`` hold each ``pair``, as ``n``, and whether no other pair of its second
    id has more, as ``best``. Links of the identity map are added up in a vector per task."""
    identity, b_size = table.identity, table.b_size
    plain_type, pair_type = table.plain_type, table.pair_type

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release()
        vector = np.zeros(len(identity), np.int64)
        for batch in batches:
            for part in _slices(batch):
                vector += np.bincount(np.frombuffer(b"".join(part["plain"]), plain_type), minlength=len(vector))
            pairs, n = np.unique(np.frombuffer(b"".join(batch["pairs"]), pair_type), return_counts=True)
            yield pd.DataFrame({"pair": pairs.astype(np.int64), "n": n})
        used = np.flatnonzero(vector)
        yield pd.DataFrame({"pair": used * b_size + identity[used], "n": vector[used]})

    counts = stored(texts.select("plain", "pairs").mapInPandas(count, "pair long, n long")
                    .groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    second = F.col("pair") % b_size
    highest = counts.groupBy(second.alias("second")).agg(F.max("n").alias("highest"))
    return stored(counts.withColumn("second", second).join(highest, "second")
                  .select("pair", "n", (F.col("n") == F.col("highest")).alias("best")), "pair-ranks")


def align_documents(docs: DataFrame, tokenizer: str, pieces: str, frequent: int = FREQUENT) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are.

    ``docs`` holds ``doc_id`` and ``text``; other columns are ignored. Two token occurrences are linked if
    their bytes overlap. Per document: the tokens ``n_a`` and ``n_b``, ``n_groups`` between common ends,
    ``n_links``, ``n_best`` links whose pair of ids is the most frequent one of its second id (ties
    included), ``count_sum`` of the links' counts in all documents, and ``groups_sha256``. Null and empty
    texts, and those that a tokenizer doesn't give back unchanged, have zeros. Each of several rows with the
    same id counts and has a row. The counts of the ``frequent`` most frequent pairs go to every task.
    """
    texts = stored(aligned_texts(docs, tokenizer, pieces), "aligned-texts")
    with open(tokenizer, encoding="utf-8") as file, open(pieces, "rb") as model:
        table = aligner(file.read(), model.read())
    counts = pair_counts(texts, table)
    identity, plain_type, pair_type = table.identity, table.plain_type, table.pair_type
    own = np.flatnonzero(identity >= 0)
    same = docs.sparkSession.createDataFrame(pd.DataFrame({"pair": own * table.b_size + identity[own]}))
    plain = counts.join(F.broadcast(same), "pair").toPandas()
    plain_n, plain_best = np.zeros(len(identity), np.int64), np.zeros(len(identity), np.int64)
    plain_n[plain["pair"] // table.b_size], plain_best[plain["pair"] // table.b_size] = plain["n"], plain["best"]
    top = counts.orderBy(F.desc("n"), "pair").limit(frequent).toPandas().sort_values("pair")
    keys, n, best = np.append(top["pair"], -1), np.append(top["n"], 0), np.append(top["best"].astype(int), 0)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release()
        for batch in chain.from_iterable(map(_slices, batches)):
            ids = np.frombuffer(b"".join(batch["plain"]), plain_type)
            pairs = np.frombuffer(b"".join(batch["pairs"]), pair_type).astype(np.int64)
            n_plain = (batch["plain"].str.len() // plain_type.itemsize).to_numpy(np.int64)
            n_pairs = (batch["pairs"].str.len() // pair_type.itemsize).to_numpy(np.int64)
            at = np.searchsorted(keys[:-1], pairs)
            at[keys[at] != pairs] = len(keys) - 1
            rare = at == len(keys) - 1
            ends = np.cumsum(_sums(rare, n_pairs))
            starts, left = np.concatenate([[0], ends[:-1]]), pairs[rare]
            yield batch.drop(columns=["plain", "pairs"]).assign(
                n_best=_sums(plain_best[ids], n_plain) + _sums(best[at], n_pairs),
                count_sum=_sums(plain_n[ids], n_plain) + _sums(n[at], n_pairs),
                rare=[left[s:e] for s, e in zip(starts.tolist(), ends.tolist())])

    columns = "doc_id long, row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    known = stored(texts.mapInPandas(look_up, f"{columns}, n_best long, count_sum long, rare array<long>"),
                   "aligned-documents")
    rest = (known.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("times"))
            .join(counts, "pair").groupBy("row")
            .agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"),
                 F.sum(F.col("times") * F.col("n")).alias("more")))
    return known.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents under a byte-level tokenizer and one of pieces."""
    files = os.environ["TOKENIZER_DIR"]
    return align_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                           os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model"))
