"""Expressions for the ``Name="value"`` attributes of post dump lines.

A dump line looks like ``  <row Id="7" PostTypeId="2" Score="3" ... />``. The
attribute set is open, values are XML-escaped text that never holds a raw
double quote, and lines can be cut off, repeat a name or carry malformed
numbers. Everything here is a plain Spark column expression, so parsing runs
inside whole-stage code generation with no Python on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A complete attribute: a name (a letter or underscore, then letters, digits,
# "_", ".", ":" or "-"), an equals sign and a double-quoted value. A value cut
# off by a truncated line has no closing quote and so is not an attribute.
ATTRIBUTE_PATTERN = r'([A-Za-z_][A-Za-z0-9_.:-]*)="([^"]*)"'

# An optional minus sign and decimal digits, nothing else.
_INTEGER_TEXT = r"\A-?[0-9]+\z"

# CreationDate as written in dumps: yyyy-MM-ddTHH:mm:ss with an optional
# three-digit fraction.
_DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?\z"


# The same matches, found in linear time: each attempt starts only where a run
# of name characters starts, and a leading run of digits, ".", ":" or "-"
# is skipped without backtracking, so the name is the run from its first
# letter or underscore, exactly as ATTRIBUTE_PATTERN finds it. Trying every
# letter inside every word of a long body would cost quadratic time.
_SCAN_PATTERN = r'(?<![A-Za-z0-9_.:-])[0-9.:-]*+([A-Za-z_][A-Za-z0-9_.:-]*+)="([^"]*)"'


def attribute_names(line: Column) -> Column:
    """Names of the complete attributes of ``line``, in line order."""
    return F.regexp_extract_all(line, F.lit(_SCAN_PATTERN), 1)


def attribute_values(line: Column) -> Column:
    """Values of the complete attributes of ``line``, in line order."""
    return F.regexp_extract_all(line, F.lit(_SCAN_PATTERN), 2)


def attribute(names: Column, values: Column, name: str) -> Column:
    """Value of the first attribute called ``name``, from parallel name and
    value arrays; NULL when the line has none."""
    return F.get(values, F.array_position(names, name) - 1)


def attribute_map(names: Column, values: Column) -> Column:
    """``MAP<STRING,STRING>`` of the attributes in parallel name and value
    arrays (use columns, so each line is scanned once). Values are kept
    verbatim; when a name occurs twice, the first value wins."""
    pairs = F.arrays_zip(names.alias("key"), values.alias("value"))
    first = F.filter(pairs, lambda p, i: F.array_position(names, p["key"]) == i + 1)
    return F.map_from_entries(first)


def _integer_text(text: Column) -> Column:
    """``text`` when it is an optional minus and digits, else NULL; refers to
    ``text`` once, so a costly argument is evaluated once."""
    return F.nullif(F.regexp_extract(text, _INTEGER_TEXT, 0), F.lit(""))


def strict_bigint(text: Column) -> Column:
    """``text`` as BIGINT when it is exactly an optional minus and digits that
    fit; NULL otherwise (spaces are not allowed)."""
    return _integer_text(text).try_cast("bigint")


def strict_int(text: Column) -> Column:
    """``text`` as INT when it is exactly an optional minus and digits that
    fit; NULL otherwise (spaces are not allowed)."""
    return _integer_text(text).try_cast("int")


def trimmed_bigint(text: Column) -> Column:
    """``text`` as BIGINT when, after trimming spaces, it is an optional minus
    and digits that fit; NULL otherwise."""
    return strict_bigint(F.trim(text))


def trimmed_int(text: Column) -> Column:
    """``text`` as INT when, after trimming spaces, it is an optional minus and
    digits that fit; NULL otherwise."""
    return strict_int(F.trim(text))


def parse_creation_date(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.SSS]`` as TIMESTAMP_NTZ; NULL for anything else,
    including impossible dates. No time zone is involved."""
    return F.when(text.rlike(_DATE_TEXT), text.try_cast("timestamp_ntz"))
