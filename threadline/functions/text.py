"""Expressions for turning text into index terms.

Tokens split on space, tab, line feed, carriage return and form feed only. A
vertical tab or a no-break space is part of a token, which is why the class is
spelled out instead of using ``\\s``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: runs of space, tab, LF, CR and FF (Java regex syntax).
TOKEN_SEPARATORS = r"[ \t\n\r\f]+"

# Characters kept in an index term; everything else is deleted, not split on.
_NOT_TERM_CHARACTER = r"[^a-z0-9]"


def split_tokens(text: Column) -> Column:
    """Array of the non-empty whitespace-separated pieces of ``text``, in order.
    A NULL text gives NULL, which ``explode`` turns into no rows."""
    return F.filter(F.split(text, TOKEN_SEPARATORS), lambda t: t != "")


def clean_term(token: Column) -> Column:
    """Deletes every character outside ``a-z0-9``: ``map-reduce`` becomes
    ``mapreduce``, ``don't`` becomes ``dont`` and ``café`` becomes ``caf``."""
    return F.regexp_replace(token, _NOT_TERM_CHARACTER, "")


def shard_of(term: Column) -> Column:
    """Index shard of a term: its first character."""
    return F.substring(term, 1, 1)


def has_whitespace(text: Column) -> Column:
    """True when ``text`` holds any white-space character of Unicode."""
    return text.rlike(r"(?U)\s")


# The named character references of XML.
_NAMED = {"lt": "<", "gt": ">", "amp": "&", "quot": '"', "apos": "'"}


def _numbered_character(name: Column) -> Column:
    """The character that ``#65`` or ``#x41`` names; NULL for any other text and for numbers without one."""
    hexadecimal = F.regexp_extract(name, r"\A#[xX]0*([0-9a-fA-F]{1,6})\z", 1)
    decimal = F.conv(F.regexp_extract(name, r"\A#0*([0-9]{1,7})\z", 1), 10, 16)
    digits = F.lpad(F.when(hexadecimal != "", F.upper(hexadecimal)).otherwise(decimal), 8, "0")
    exists = (digits <= "0010FFFF") & ~digits.between("0000D800", "0000DFFF")
    return F.when(exists, F.decode(F.unhex(digits), "UTF-32"))


def decode_references(text: Column) -> Column:
    """Replaces ``&lt; &gt; &amp; &quot; &apos;`` and references by number by their characters, in one pass.

    ``&amp;lt;`` becomes ``&lt;`` and no more. Everything else stays as it is.
    """
    named = F.create_map(*[F.lit(part) for pair in _NAMED.items() for part in pair])

    def decoded(piece: Column, place: Column) -> Column:
        name = F.substring_index(piece, ";", 1)
        character = F.when((place > 0) & (F.length(name) < F.length(piece)),
                           F.coalesce(F.try_element_at(named, name), F.when(name.startswith("#"), _numbered_character(name))))
        rest = F.substr(piece, F.length(name) + 2)
        return F.when(place == 0, piece).otherwise(F.coalesce(F.concat(character, rest), F.concat(F.lit("&"), piece)))

    return F.when(F.contains(text, F.lit("&")), F.array_join(F.transform(F.split(text, "&"), decoded), "")).otherwise(text)


def without_tags(text: Column) -> Column:
    """``text`` with a blank for each ``<`` through the next ``>``."""
    return F.regexp_replace(text, "<[^>]*>", " ")
