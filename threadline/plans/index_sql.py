"""Expected-result SQL (DuckDB dialect) for the corpus indexing jobs, over the
``corpus_lines`` and ``stop_words`` views."""

from __future__ import annotations

TERMS_CTE = r"""WITH tokens AS (
  SELECT doc, token FROM (
    SELECT doc, UNNEST(regexp_split_to_array(lower(line), '[ \t\n\r\f]+')) AS token
    FROM corpus_lines)
  WHERE token <> ''
), terms AS (
  SELECT doc, regexp_replace(token, '[^a-z0-9]', '', 'g') AS term FROM tokens
  WHERE token NOT IN (SELECT word FROM stop_words)
), postings AS (
  SELECT substr(term, 1, 1) AS shard, term, doc, count(*)::BIGINT AS tf
  FROM terms WHERE term <> '' GROUP BY term, doc
)"""

TOKENIZE_CORPUS = TERMS_CTE + "\nSELECT doc, token FROM tokens"

NORMALIZED_TERMS = TERMS_CTE + "\nSELECT doc, term FROM terms WHERE term <> ''"

BUILD_INVERTED_INDEX = TERMS_CTE + "\nSELECT shard, term, doc, tf FROM postings"

RELOAD_INDEX_TEXT = TERMS_CTE + r"""
SELECT shard, term, doc, tf FROM postings WHERE NOT regexp_matches(doc, '\s')"""

RELOAD_TERM_COUNTS = TERMS_CTE + r"""
SELECT term, doc, tf FROM postings WHERE NOT regexp_matches(doc, '\s')"""

EXPORT_TERM_COUNTS = TERMS_CTE + r"""
SELECT term || chr(9) || doc || ':' || tf::VARCHAR AS line FROM postings
WHERE NOT regexp_matches(doc, '\s')"""

INDEX_SHARD_STATS = TERMS_CTE + """
SELECT shard, count(DISTINCT term)::BIGINT AS terms, count(*)::BIGINT AS postings,
       sum(tf)::BIGINT AS total_tf
FROM postings GROUP BY shard"""

TERM_STATISTICS = TERMS_CTE + """
SELECT term, count(*)::BIGINT AS doc_freq, sum(tf)::BIGINT AS total_tf FROM postings GROUP BY term"""

TOP_TERMS = TERMS_CTE + """
SELECT (row_number() OVER (ORDER BY total_tf DESC, term))::INTEGER AS rank, term, total_tf, doc_freq
FROM (SELECT term, sum(tf)::BIGINT AS total_tf, count(*)::BIGINT AS doc_freq FROM postings GROUP BY term)
ORDER BY rank LIMIT 100"""

DOCUMENT_SIZES = TERMS_CTE + """
SELECT doc, sum(tf)::BIGINT AS terms, count(*)::BIGINT AS distinct_terms FROM postings GROUP BY doc"""

INDEX_TEXT_LINES = TERMS_CTE + r"""
SELECT shard, term,
       term || chr(9) || string_agg(doc || ':' || tf::VARCHAR || ' ', '' ORDER BY tf DESC, doc) AS line
FROM postings WHERE NOT regexp_matches(doc, '\s') GROUP BY shard, term"""
