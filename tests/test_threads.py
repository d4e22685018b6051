"""The searchable archive: decoding, threads and search of a stored index, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import re

from compare import data_dir
from pyspark.sql import functions as F

from threadline.functions.text import decode_references, without_tags
from threadline.operators.posts import ingest_posts
from threadline.sources.tables import search_queries

REFERENCES = {
    "&lt;b&gt; &quot;x&apos;s&quot; &amp; y": "<b> \"x's\" & y",
    "&amp;lt; &#38;lt; &#x26;amp;": "&lt; &lt; &amp;",
    "&#65;&#x1F600;&#x000e9;&#xA;": "A\U0001F600é\n",
    "&nbsp; &lt &; & &#; &#x; &LT; a&b;c": "&nbsp; &lt &; & &#; &#x; &LT; a&b;c",
    "&#xD800; &#1114112; &#99999999999999999999;": "&#xD800; &#1114112; &#99999999999999999999;",
    "no reference": "no reference", "": "", None: None, "&": "&", "&amp;": "&",
}


def test_references_are_decoded_once(spark):
    rows = spark.createDataFrame([(t,) for t in REFERENCES], "text string")
    assert {r[0]: r[1] for r in rows.select("text", decode_references(F.col("text"))).collect()} == REFERENCES


def test_tags_become_blanks(spark):
    texts = spark.createDataFrame([("a<b>c</b\n>d < e <f <g>h> <i",)], "text string")
    assert texts.select(without_tags(F.col("text"))).first()[0] == "a c d  h> <i"


def _line(n, **attributes):
    text = " ".join(f'{k}="{v}"' for k, v in attributes.items())
    return ("Posts.xml", n, f"  <row {text} />", 1)
