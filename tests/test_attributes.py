"""Attribute parsing of dump lines and the strict number and date parsers."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from compare import data_dir
from threadline.functions.attributes import (
    ATTRIBUTE_PATTERN,
    attribute_map,
    attribute_names,
    attribute_values,
    parse_creation_date,
    strict_bigint,
    strict_int,
    trimmed_bigint,
    trimmed_int,
)
from threadline.plans import posts


def _random_lines(n: int, seed: int = 7) -> list[str]:
    """Made-up strings dense in the characters that decide attribute matches."""
    rng = random.Random(seed)
    alphabet = 'ab_Z09.:-=" <>/'
    pieces = ['Id="1"', 'a="x y"', '9b="q"', 'x.9y="v"', '="', 'k=v', '-c="3"']
    lines = []
    for _ in range(n):
        parts = [rng.choice(pieces) if rng.random() < 0.4
                 else "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8)))
                 for _ in range(rng.randint(0, 8))]
        lines.append("".join(parts))
    return lines


def test_attribute_scan_equals_plain_pattern(spark):
    lines = _random_lines(2000) + [
        '  <row Id="5" PostTypeId="2" Body="a &lt;b&gt; &quot;" />',
        '<row Id="7" Id="8" Score=" 3 " />',   # repeated name, padded number
        '<row Id="9" Title="unterminated',      # cut-off line
        '<row 12Id="1" a-b:c.d="2" _x="" />',   # digits before a name
        "",
    ]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i INT, line STRING")
    got = {r.i: (list(r.names), list(r.vals)) for r in df.select(
        "i", attribute_names(F.col("line")).alias("names"),
        attribute_values(F.col("line")).alias("vals")).collect()}
    for i, line in enumerate(lines):
        found = re.findall(ATTRIBUTE_PATTERN, line)
        assert got[i] == ([n for n, _ in found], [v for _, v in found]), line


def test_attribute_map_keeps_first_value_and_text_verbatim(spark):
    df = spark.createDataFrame([('<row Id="7" Id="8" Body=" a &amp; b " />',)], "line STRING")
    names, vals = attribute_names(F.col("line")), attribute_values(F.col("line"))
    (m,) = df.select(attribute_map(names, vals).alias("m")).first()
    assert m == {"Id": "7", "Body": " a &amp; b "}


def test_strict_and_trimmed_numbers(spark):
    texts = ["12", "-3", "0", " 4", "4 ", "+5", "1.0", "", "x", "9223372036854775807",
             "9223372036854775808", "2147483648", "-2147483648", None, "٣"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    rows = df.select("t", strict_bigint(F.col("t")).alias("sb"), strict_int(F.col("t")).alias("si"),
                     trimmed_bigint(F.col("t")).alias("tb"),
                     trimmed_int(F.col("t")).alias("ti")).collect()
    got = {r.t: (r.sb, r.si, r.tb, r.ti) for r in rows}
    assert got["12"] == (12, 12, 12, 12)
    assert got["-3"] == (-3, -3, -3, -3)
    assert got[" 4"] == (None, None, 4, 4)
    assert got["4 "] == (None, None, 4, 4)
    assert got["+5"] == (None, None, None, None)
    assert got["1.0"] == (None, None, None, None)
    assert got[""] == (None, None, None, None)
    assert got["9223372036854775807"] == (9223372036854775807, None, 9223372036854775807, None)
    assert got["9223372036854775808"] == (None, None, None, None)
    assert got["2147483648"] == (2147483648, None, 2147483648, None)
    assert got["-2147483648"] == (-2147483648, -2147483648, -2147483648, -2147483648)
    assert got[None] == (None, None, None, None)
    assert got["٣"] == (None, None, None, None)


def test_creation_dates(spark):
    texts = ["2010-07-19T19:12:12.337", "2010-07-19T19:12:12", "2010-02-30T00:00:00",
             "2010-07-19 19:12:12", "2010-07-19T19:12:12.3", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = {r.t: r.d for r in df.select("t", parse_creation_date(F.col("t")).alias("d")).collect()}
    assert got["2010-07-19T19:12:12.337"] == dt.datetime(2010, 7, 19, 19, 12, 12, 337000)
    assert got["2010-07-19T19:12:12"] == dt.datetime(2010, 7, 19, 19, 12, 12)
    for bad in ["2010-02-30T00:00:00", "2010-07-19 19:12:12", "2010-07-19T19:12:12.3", "", None]:
        assert got[bad] is None


def test_parse_post_attributes_matches_brute_force(spark):
    folder = data_dir("odd")
    got = {(r.file, r.line_no, r.load_no): dict(r.attrs)
           for r in posts.parse_post_attributes(spark, folder).collect()}
    lines = spark.read.parquet(f"{folder}/post_lines.parquet").collect()
    want = {}
    for r in lines:
        found = re.findall(ATTRIBUTE_PATTERN, r.line)
        names = [n for n, _ in found]
        if "Id" not in names and "PostTypeId" not in names:
            continue
        first = {}
        for n, v in found:
            first.setdefault(n, v)
        want[(r.file, r.line_no, r.load_no)] = first
    assert got == want
