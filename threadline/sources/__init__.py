"""Readers and writers: the archive's Parquet tables and plain text files."""

from threadline.sources.tables import (
    corpus_lines,
    post_cells,
    post_lines,
    read_table,
    search_queries,
    stop_words,
)

__all__ = [
    "corpus_lines",
    "post_cells",
    "post_lines",
    "read_table",
    "search_queries",
    "stop_words",
]
