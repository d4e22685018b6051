"""Column expressions shared by the operators: attribute parsing, number and
date validation, tokenizing and term cleaning."""

from threadline.functions.attributes import (
    ATTRIBUTE_PATTERN,
    attribute,
    attribute_map,
    attribute_names,
    attribute_values,
    parse_creation_date,
    strict_bigint,
    strict_int,
    trimmed_bigint,
    trimmed_int,
)
from threadline.functions.text import (
    TOKEN_SEPARATORS,
    clean_term,
    has_whitespace,
    shard_of,
    split_tokens,
)

__all__ = [
    "ATTRIBUTE_PATTERN",
    "TOKEN_SEPARATORS",
    "attribute",
    "attribute_map",
    "attribute_names",
    "attribute_values",
    "clean_term",
    "has_whitespace",
    "parse_creation_date",
    "shard_of",
    "split_tokens",
    "strict_bigint",
    "strict_int",
    "trimmed_bigint",
    "trimmed_int",
]
