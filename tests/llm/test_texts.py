"""Classifiers, page text and packing on small tables made up for these tests."""

import os
import time
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadline.llm import classifiers, html_text, packing
from threadline.llm.compression import fold

DOCS = "doc_id long, text string, lang string, score string"


def _folder(name="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_language_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{_folder()}/documents.parquet").select("doc_id", "lang")
    found = classifiers.document_languages(spark, _folder()).join(docs, "doc_id").where("held_out").toPandas()
    assert (found["lang_pred"] == found["lang"]).mean() > 0.95
    assert found["score"].between(0, 1).all()


def test_toxicity_and_quality_of_held_out_documents(spark):
    labels = spark.read.parquet(f"{_folder('sf0.1')}/labels.parquet")
    for job, label in ((classifiers.document_toxicity, "toxic"), (classifiers.document_quality, "quality")):
        found = job(spark, _folder("sf0.1")).join(labels, "doc_id").where("held_out").toPandas()
        rank, positive = found["score"].rank(), found[label] == 1
        n = positive.sum()
        auc = (rank[positive].sum() - n * (n + 1) / 2) / (n * (len(found) - n))
        assert auc > 0.93
        assert (found["predicted"] == found[label]).mean() > 0.95


def test_short_toxic_words_are_learned(spark):
    # Made-up abuse in made-up sentences.
    rng = np.random.default_rng(2)
    rows = []
    for i in range(600):
        words = [f"w{n}" for n in rng.integers(0, 300, rng.integers(1, 200))]
        if i % 5 == 0:
            words.insert(len(words) // 2, "zrk" if i % 2 else "xumm")
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    model = classifiers.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    scores = model.score(["she is xumm", "you zrk", "she is here", "", "word " * 100 + "xumm", "word " * 100_000])
    assert (scores >= .5).tolist() == [True, True, False, False, True, False]


def test_classifiers_define_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, "x"), (2, "", "en", "x"), (3, "12 34", "en", "x"), (3, "12 34", "en", "x")], DOCS)
    model = classifiers.fit_languages(docs.where("false"))
    assert {r.lang_pred for r in classifiers.identify_languages(docs, model, ["doc_id"]).collect()} == {"und"}
    untrained = classifiers.fit_toxicity(docs.withColumn("toxic", F.lit(None).cast("int")))
    assert [r.score for r in classifiers.score_texts(docs, untrained, ["doc_id"]).collect()] == [0.5] * 4
    assert classifiers.score_texts(docs.where("false"), untrained, ["doc_id"]).count() == 0


def test_training_stretches_reach_from_start_to_end(spark):
    texts = ["short", "a" * 20_000, "start" + "x" * 99_990 + "ended"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in rows.select(classifiers._spread(F.col("text"))).collect()]
    assert got[:2] == texts[:2]
    assert len(got[2]) == 20_000 and got[2].startswith("start") and got[2].endswith("ended")


def test_fold_is_the_crc_of_the_id_as_text(spark):
    got = spark.range(20).select("id", fold("id", 3).alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.id).encode()) % 3 for r in got)


PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<nav><a href="/">Home</a> <a href="/b">Blog</a></nav><div class="ad">Buy now and save a lot of money today</div>
<article><h1>Head &amp; tail</h1><p>First  part<br>goes&nbsp;on &lt;here&gt;.<p>Short.
<div class="comments"><p>I disagree with all of this.</p></div></article>
<footer>&copy; me</footer></body></html>"""


def test_page_text_keeps_only_the_article():
    assert html_text.main_text(PAGE) == "Head & tail\n\nFirst part goes on <here>.\n\nShort."


def test_page_text_inside_layout_names():
    first, second = "word " * 60 + "first.", "word " * 45 + "second."
    body = f"<p>{first}</p><p>{second}</p>"
    advert = f"<div class='widget'><p>{'buy ' * 30}</p></div>"
    want = f"{first}\n\n{second}"
    for name in ("content-sidebar-wrap", "has-sidebar", "elementor-widget-wrap"):
        assert html_text.main_text(f"<div class='{name}'>{body}</div>") == want
        assert html_text.main_text(f"<div class='{name}'><article>{body}{advert}</article></div>") == want
    for tag in ("article", "main"):
        page = f"<div class='widget'><{tag}>{body}{advert}</{tag}><p>{'buy ' * 30}</p></div>"
        assert html_text.main_text(page) == want
        assert html_text.main_text(f"<{tag}>{body}</{tag}><div class='related'><article>{body}</article></div>") == want


def test_page_text_with_missing_and_crossed_end_tags():
    def text(inner):
        return html_text.main_text(f"<article>{inner}</article>")

    assert text("<p class='ad'>Buy now<p>Kept text.") == "Kept text."
    assert text("<ul><li class='ad'>Buy<li>One<li>Two</ul>") == "One\n\nTwo"
    assert text("<table><tr><td class='promo'>Buy<td>Cell<tr><td>Next</table><p>End") == "Cell\n\nNext\n\nEnd"
    assert text("<dl><dt>Term<dd class='ad'>Buy<dt>Other</dl>") == "Term\n\nOther"
    assert text("<p>Read <span class='ad'><span>Buy</span> cheap stuff</span> on.</p>") == "Read\n\non."
    assert text("<p>One <b>two</p><p>three</b> four</p>") == "One two\n\nthree four"


def test_page_text_without_elements_named_in_several_words():
    first, second = "word " * 60 + "first.", "word " * 45 + "second."
    want = f"{first}\n\n{second}"
    for name in ("comment-list", "comments-area", "disqus_thread", "cookie-notice", "ad-slot", "related-posts", "adSlot"):
        other = f"<div class='{name}'><p>{'other ' * 40}</p></div>"
        assert html_text.main_text(f"<article><p>{first}</p>{other}<p>{second}</p></article>") == want, name
        assert html_text.main_text(f"<p>{first}</p><p>{second}</p>{other}") == want, name
    assert html_text.main_text(f"<article class='post comments-open'><p>{first}</p></article>") == first


def test_page_text_of_short_and_long_pages():
    short = "This page has one text of no more than eleven words."
    assert html_text.main_text(f"<html><body><p>{short}</p></body></html>") == short
    items = 100_000
    started = time.monotonic()
    for start in ("<li>x", "<b>x", "<div>x", "<b>x<div></div>"):
        assert html_text.main_text(f"<article><ul>{start * items}</article>").count("x") == items
    assert time.monotonic() - started < 60


def test_page_text_of_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "<article><p>cut o"), (4, "<script>never closed"), (4, "<script>never closed")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    got = [(r.page_id, r.text, r.n_chars) for r in html_text.extract_main_text(pages, ["page_id"]).collect()]
    assert sorted(got) == [(1, "", 0), (2, "", 0), (3, "cut o", 5), (4, "", 0), (4, "", 0)]


def test_packing_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "it's <|endoftext|> 12 don't--stop", "Ünï ÇA ß Σ x\x1cy", "word " * 700, "tail"] * 3
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], DOCS)
    got = packing.pack_documents(docs, path, size=256).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        own = got[got["doc_id"] == i].sort_values("start")
        assert own["length"].sum() == len(ids) and (own["doc_tokens"] == len(ids)).all()
        for row in own.itertuples():
            assert row.ids_crc32 == zlib.crc32(ids[row.start:row.start + row.length].tobytes())
    placed = got.sort_values(["sequence_id", "offset"])
    assert (placed["offset"] == placed.groupby("sequence_id")["length"].cumsum() - placed["length"]).all()
    assert got.groupby("sequence_id")["length"].sum().max() <= 256
    assert packing.pack_documents(docs.where("false"), path).count() == 0


def test_plan_pads_little():
    counts = np.random.default_rng(1).integers(0, 50, 2049)
    counts[0] = 0
    ranges = packing.plan(counts)
    sequences = (counts * np.arange(2049)).sum() / 2048
    longest = ranges[ranges["length"] == 2048]
    assert len(longest) == 1
    assert ranges["sequence"].max() + 1 <= sequences * 1.02
