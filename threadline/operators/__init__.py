"""DataFrame operators: post analytics, the column-family table, the
inverted index, search and one-pass sketches."""
