"""Incremental jobs: typed posts, answers per user, the column-family table,
the inverted index and search, kept current as files land."""
