"""threadline: Q&A post archives and text collections as Spark DataFrame jobs.

The library has three areas, each a set of composable ``DataFrame -> DataFrame``
functions built from Spark's own expressions:

* post analytics over raw post dump lines (``operators.posts``),
* a column-family post table stored on Parquet (``operators.cells``),
* a sharded inverted index with ranked keyword search (``operators.index``,
  ``operators.search``).

``plans`` wires those operators into runnable jobs that read a folder of
Parquet tables, ``sources`` holds the readers and writers, ``streaming`` the
incremental versions of the jobs, and ``functions`` the column expressions
shared by all of them.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
