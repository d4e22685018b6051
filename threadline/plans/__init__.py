"""Runnable jobs: each reads a folder of the archive's Parquet tables (or
text files) and returns its result as a DataFrame."""
