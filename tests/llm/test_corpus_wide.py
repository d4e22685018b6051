"""Mixing, token alignment and the dataset manifest against plain versions, on rows made up for these tests."""

import hashlib
import os
import zlib
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadline.llm import alignment, kept, manifest, mixing

DOCS = "doc_id long, source string, lang string, n_chars long, text string, position int, size string"


def _docs(spark, rows):
    """Documents with two extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, 1, "x") for row in rows], DOCS)


def test_words_are_runs_between_ascii_space(spark):
    texts = [None, "", " ", "a", " a\tb\x0bc\r\n", "a\x85b c d", "\x1ca"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(mixing.word_count(F.col("text"))).collect()
    assert [r[0] for r in rows] == [0, 0, 0, 1, 3, 2, 1]


def test_targets_stop_at_twice_the_size(spark):
    sizes = {None: 50, "B": 100, "a": 10_000, "b": 400, "c": 0}
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(frame).collect()}
    weights = dict(zip(["B", "a", "b", "c", None], [3, 1, 2, 3, 1]))
    left, want, open_sources = 1.5 * sum(sizes.values()), {}, set(sizes)
    while True:
        part = {s: left * weights[s] / sum(weights[o] for o in open_sources) for s in open_sources}
        over = {s for s in part if part[s] > 2 * sizes[s]}
        if not over:
            break
        want |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        open_sources -= over
    want |= part
    assert got == pytest.approx(want) and sum(got.values()) == pytest.approx(1.5 * sum(sizes.values()))


def test_mixture_comes_near_its_targets(spark):
    rows = [(i, ["a", "b", None, "B"][min(i % 7, 3)], None, 0, "w " * (i * i % 91)) for i in range(2000)]
    rows += [(5000, "a", None, 0, "long " * 2_000), (5001, "a", None, 0, None), (1, "a", None, 0, "again"), (None, "b", None, 0, "x y")]
    docs = _docs(spark, rows)
    got = mixing.mix_documents(docs).toPandas()
    assert len(got) == len(rows) and got["copies"].between(0, 2).all()
    got["taken"] = got["size"] * got["copies"]
    by_source = got.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "size": "max"})
    assert len(by_source) == 4
    off = (by_source["taken"] - by_source["target"]).abs()
    assert (off <= 0.5 * by_source["size"]).all() and (off["B"] <= 0.01 * by_source["target"]["B"])
    again = mixing.mix_documents(docs.repartition(5)).toPandas()
    key = ["doc_id", "size", "copies"]
    assert Counter(map(tuple, got[key].fillna(-1).to_numpy())) == Counter(map(tuple, again[key].fillna(-1).to_numpy()))
    assert mixing.mix_documents(docs.where("false")).count() == 0


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(hashes):
    """The root of a list of leaves, and for each leaf the siblings before and after it on the way up."""
    places, ways = list(range(len(hashes))), [[] for _ in hashes]
    while len(hashes) > 1:
        runs = [hashes[i:i + 8] for i in range(0, len(hashes), 8)]
        for leaf, place in enumerate(places):
            run, slot = runs[place // 8], place % 8
            ways[leaf].append(("".join(run[:slot]), "".join(run[slot + 1:])))
            places[leaf] = place // 8
        hashes = [_hash("".join(run)) for run in runs]
    return hashes[0], ways


def test_manifest_equals_a_plain_one(spark):
    rows = [(i, "s", ["en", "de", None, "é"][min(i % 9, 3)], i, f"Text é {i}") for i in range(150)]
    rows += [(1000, None, "lone", None, None), (1001, "s", "en", 0, ""), (1002, "s", "nine", 3, "Long " * 50_000)]
    got = manifest.dataset_manifest(_docs(spark, rows), F.lower("text")).withColumn(
        "folded", manifest.folded(F.col("claimed"), F.col("path"))).collect()
    got = {r.doc_id: r for r in got}
    trees = {}
    for row in rows:
        leaf = _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
        trees.setdefault(row[2], []).append((row[0], leaf))
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    roots = {lang: _tree([leaf for _, leaf in trees[lang]]) for lang in names}
    root, upper = _tree([roots[lang][0] for lang in names])
    for lang, above in zip(names, upper):
        for (doc_id, leaf), way in zip(trees[lang], roots[lang][1]):
            row = got.pop(doc_id)
            assert (row.leaf, row.subroot, row.root) == (leaf, roots[lang][0], root)
            assert [(s.left, s.right) for s in row.path] == way + above
            assert (row.folded == root) == (doc_id in (1000, 1001))
    assert not got


def test_manifest_of_odd_tables(spark):
    docs = _docs(spark, [(7, "s", "en", 1, "x"), (7, "s", "en", 1, "x"), (None, None, None, None, None)])
    rows = manifest.dataset_manifest(docs).collect()
    assert len(rows) == 3 and len({r.root for r in rows}) == 1
    shuffled = manifest.dataset_manifest(docs.repartition(3)).collect()
    assert {r.root for r in shuffled} == {r.root for r in rows}
    assert manifest.dataset_manifest(docs.where("false")).count() == 0
    single = manifest.dataset_manifest(docs.limit(1)).first()
    assert single.leaf == single.subroot == single.root and single.path == []


TEXTS = [None, "", " ", "a  b", "trail ", "a▁b", "\n x\r\n\ty  ", "<|endoftext|> </s> <unk>", "日本語 Ünïcödé 😀 ½",
         "x\x00y\x1c z", "a \n \n  b's don't", " lead", "a b ▁", "word" * 3000, "a b", "a b", "x    ",
         "x  y　 z  w", "Donaudampfschifffahrt und the same words " * 2000]


def _aligned(texts, tokenizer, pieces):
    """Every text's numbers, from links found token by token."""
    first, second = alignment.byte_level_tokens(tokenizer), alignment.piece_tokens(pieces)
    links, rows = [], []
    for text in texts:
        text = text or ""
        a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
        spelled = [b"".join(tokens[i] for i in ids) for tokens, ids in ((first, a), (second, b))]
        own, groups, row = [], [], (0, 0, 0)
        if text and spelled == [(" " + text).encode()] * 2:
            i = j = a_end = b_end = 0
            group = ([], [])
            while i < len(a) or j < len(b):
                before = a_end, b_end
                if before[0] <= before[1]:
                    group[0].append(a[i])
                    a_end, i = a_end + len(first[a[i]]), i + 1
                if before[1] <= before[0]:
                    group[1].append(b[j])
                    b_end, j = b_end + len(second[b[j]]), j + 1
                own.append((group[0][-1], group[1][-1]))
                if a_end == b_end:
                    groups.append("|".join(",".join(map(str, ids)) for ids in group))
                    group = ([], [])
            row = (len(a), len(b), len(groups))
        links.append(own)
        rows.append((*row, _hash(";".join(groups)) if groups else ""))
    counts, highest = Counter(link for own in links for link in own), {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    return [(*row[:3], len(own), sum(counts[x] == highest[x[1]] for x in own), sum(counts[x] for x in own), row[3])
            for row, own in zip(rows, links)]


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 3])
def test_alignment_equals_a_plain_one(spark, frequent):
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    tokenizer = Tokenizer.from_file(files[0])
    tokenizer.encode_special_tokens = True
    want = _aligned(TEXTS, tokenizer, sentencepiece.SentencePieceProcessor(model_file=files[1]))
    docs = _docs(spark, [(i, None, None, None, t) for i, t in enumerate(TEXTS)])
    got = {r[0]: tuple(r)[1:] for r in alignment.align_documents(docs, *files, frequent).collect()}
    assert [got[i] for i in range(len(TEXTS))] == want
    assert alignment.align_documents(docs.where("false"), *files).count() == 0


def test_altered_documents_are_found(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in manifest.verified_documents(spark, folder).collect():
        altered = zlib.crc32(str(row.doc_id).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in texts[row.doc_id] or "")
        assert row.verified != altered


def test_a_released_table_leaves_the_process():
    def resident():
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    later = []

    def build():
        table = [b"%d" % (i % 10) * 3000 for i in range(50_000)]
        later.append(b"%d" % len(table) * 600)  # lies behind the table, so the heap can't just shrink
        return table

    kept.kept(build)
    full = resident()
    kept.release()
    assert resident() < full - 100_000_000
