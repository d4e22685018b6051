"""Expected-result SQL (DuckDB dialect) for the search jobs, over the
``search_queries``, ``corpus_lines`` and ``stop_words`` views."""

from __future__ import annotations

from threadline.plans.index_sql import TERMS_CTE

SEARCH_CTE = TERMS_CTE + r""", resolved AS (
  SELECT query_id, arg_max(query, (asked_at, query IS NOT NULL, coalesce(query, ''))) AS query,
         max(asked_at) AS asked_at
  FROM search_queries GROUP BY query_id
), pieces AS (
  SELECT query_id, p.piece, p.pos FROM (
    SELECT query_id,
           list_filter(regexp_split_to_array(query, '[ \t\n\r\f]+'), lambda x: x <> '') AS parts
    FROM resolved WHERE query IS NOT NULL),
  LATERAL (SELECT UNNEST(parts) AS piece, UNNEST(range(1, len(parts) + 1)) AS pos) p
), qterms AS (
  SELECT query_id, pos::INTEGER AS position, piece AS term FROM pieces
), matches AS (
  SELECT q.query_id, q.position, q.term, i.doc, i.tf FROM qterms q JOIN postings i ON i.term = q.term
), scores AS (
  SELECT query_id, doc, sum(tf)::BIGINT AS score FROM matches GROUP BY 1, 2
), hits AS (
  SELECT query_id, rank, doc, score FROM (
    SELECT *, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc))::INTEGER AS rank
    FROM scores WHERE score > 0) WHERE rank <= 10
), missing AS (
  SELECT query_id, position, term FROM qterms
  WHERE term NOT IN (SELECT term FROM postings)
)"""

RESOLVED_QUERIES = SEARCH_CTE + "\nSELECT query_id, query, asked_at FROM resolved"

QUERY_TERMS = SEARCH_CTE + "\nSELECT query_id, position, term FROM qterms"

MATCH_POSTINGS = SEARCH_CTE + "\nSELECT * FROM matches"

MISSING_TERMS = SEARCH_CTE + "\nSELECT * FROM missing"

SCORE_DOCUMENTS = SEARCH_CTE + "\nSELECT * FROM scores"

SEARCH_TOP10 = SEARCH_CTE + "\nSELECT * FROM hits"

SEARCH_STORED_INDEX = SEARCH_TOP10

ZERO_HIT_QUERIES = SEARCH_CTE + """
SELECT r.query_id, r.query,
       (SELECT count(*) FROM qterms q WHERE q.query_id = r.query_id)::INTEGER AS n_terms
FROM resolved r WHERE r.query_id NOT IN (SELECT query_id FROM hits)"""

FREQUENT_MISSING_TERMS = SEARCH_CTE + """
SELECT term, count(*)::BIGINT AS occurrences, count(DISTINCT query_id)::BIGINT AS queries
FROM missing GROUP BY term"""

LOOKUP_TERMS = TERMS_CTE + """
SELECT term, doc, tf FROM postings WHERE term IN ('der', 'que', 'tion', 'the', 'Ka', 'café')"""

SEARCH_NORMALIZED = TERMS_CTE + r""", resolved AS (
  SELECT query_id, arg_max(query, (asked_at, query IS NOT NULL, coalesce(query, ''))) AS query
  FROM search_queries GROUP BY query_id
), qtokens AS (
  SELECT query_id, UNNEST(regexp_split_to_array(lower(query), '[ \t\n\r\f]+')) AS token
  FROM resolved WHERE query IS NOT NULL
), qterms AS (
  SELECT query_id, regexp_replace(token, '[^a-z0-9]', '', 'g') AS term FROM qtokens
  WHERE token <> '' AND token NOT IN (SELECT word FROM stop_words)
), scores AS (
  SELECT q.query_id, i.doc, sum(i.tf)::BIGINT AS score
  FROM qterms q JOIN postings i ON i.term = q.term WHERE q.term <> '' GROUP BY 1, 2
)
SELECT query_id, rank, doc, score FROM (
  SELECT *, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc))::INTEGER AS rank
  FROM scores WHERE score > 0) WHERE rank <= 10"""
