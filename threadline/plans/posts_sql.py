"""Expected-result SQL (DuckDB dialect) for the post dump jobs.

Each constant states what one job returns, computed from the ``post_lines``
view by a second engine; the tests compare the Spark jobs with it. The SQL
shares common table expressions: ``ided`` holds the post lines with their
parsed attribute lists, ``attrs`` one row per first-occurring attribute, and
``posts`` the typed merged posts.
"""

from __future__ import annotations

_PATTERN = '([A-Za-z_][A-Za-z0-9_.:-]*)="([^"]*)"'


def _num(value: str, sql_type: str) -> str:
    """A trimmed optional-minus-and-digits value cast to ``sql_type``."""
    return (f"CASE WHEN regexp_full_match(trim({value}), '-?[0-9]+') "
            f"THEN TRY_CAST(trim({value}) AS {sql_type}) END")


def _attr(name: str) -> str:
    return f"max(value) FILTER (WHERE name = '{name}')"


PARSED_LINES = f"""
parsed AS (
  SELECT file, line_no, load_no, line,
         regexp_extract_all(line, '{_PATTERN}', 1) AS names,
         regexp_extract_all(line, '{_PATTERN}', 2) AS vals
  FROM post_lines
), keyed AS (
  SELECT *, CASE WHEN list_position(names, 'Id') > 0
                 THEN vals[list_position(names, 'Id')] END AS id_text
  FROM parsed
), ided AS (
  SELECT *, TRY_CAST(id_text AS BIGINT) AS id FROM keyed
  WHERE regexp_full_match(id_text, '-?[0-9]+') AND TRY_CAST(id_text AS BIGINT) IS NOT NULL
), attrs AS (
  SELECT id, id_text AS row_key, file, line_no, load_no, names[i] AS name, vals[i] AS value
  FROM (SELECT *, UNNEST(range(1, len(names) + 1)) AS i FROM ided)
  WHERE list_position(names, names[i]) = i
)"""

POSTS_CTE = f"""WITH {PARSED_LINES}, latest AS (
  SELECT id, name, value FROM (
    SELECT id, name, value, row_number() OVER (
      PARTITION BY id, name ORDER BY load_no DESC, file DESC, line_no DESC) AS rn
    FROM attrs) WHERE rn = 1
), posts AS (
  SELECT id,
    {_num(_attr('PostTypeId'), 'INTEGER')} AS post_type_id,
    {_num(_attr('ParentId'), 'BIGINT')} AS parent_id,
    {_num(_attr('AcceptedAnswerId'), 'BIGINT')} AS accepted_answer_id,
    {_num(_attr('Score'), 'INTEGER')} AS score,
    {_num(_attr('AnswerCount'), 'INTEGER')} AS answer_count,
    {_num(_attr('OwnerUserId'), 'BIGINT')} AS owner_user_id,
    CASE WHEN regexp_full_match({_attr('CreationDate')},
                                '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{3}})?')
         THEN TRY_CAST(replace({_attr('CreationDate')}, 'T', ' ') AS TIMESTAMP) END AS creation_date,
    {_attr('Title')} AS title,
    {_attr('Tags')} AS tags,
    {_attr('Body')} AS body
  FROM latest GROUP BY id
), answers AS (
  SELECT id, parent_id, score, owner_user_id FROM posts WHERE post_type_id = 2
), accepted AS (
  SELECT DISTINCT accepted_answer_id AS id FROM posts
  WHERE post_type_id = 1 AND accepted_answer_id IS NOT NULL
)"""

INGEST_POST_DUMP = POSTS_CTE + "\nSELECT * FROM posts"

POSTS_OF_TYPE = POSTS_CTE + """
SELECT id, post_type_id, accepted_answer_id, score, answer_count, owner_user_id
FROM posts WHERE post_type_id = 1"""

ACCEPTED_ANSWER_IDS = POSTS_CTE + "\nSELECT id FROM accepted"

ACCEPTED_ANSWERS = POSTS_CTE + "\nSELECT * FROM answers WHERE id IN (SELECT id FROM accepted)"

UNACCEPTED_ANSWERS = POSTS_CTE + "\nSELECT * FROM answers WHERE id NOT IN (SELECT id FROM accepted)"

AVG_ANSWERS_PER_QUESTION = POSTS_CTE + """
SELECT 'Average_no_of_answers' AS metric, avg(answer_count::DOUBLE) AS value
FROM posts WHERE post_type_id = 1 AND answer_count IS NOT NULL
GROUP BY 1"""

AVG_SCORE_BY_ACCEPTANCE = POSTS_CTE + """
SELECT CASE WHEN id IN (SELECT id FROM accepted) THEN 'AcceptedScore_avg'
            ELSE 'UnacceptedScore_avg' END AS metric,
       avg(score::DOUBLE) AS value
FROM answers WHERE score IS NOT NULL GROUP BY 1"""

ANSWERS_PER_USER = POSTS_CTE + """
SELECT owner_user_id, count(*)::BIGINT AS answers FROM answers
WHERE owner_user_id IS NOT NULL GROUP BY 1 ORDER BY 1"""

ANSWERS_PER_QUESTION = POSTS_CTE + """
SELECT q.id, count(a.id)::BIGINT AS answers
FROM posts q LEFT JOIN answers a ON a.parent_id = q.id
WHERE q.post_type_id = 1 GROUP BY q.id"""

ANSWER_COUNT_MISMATCH = POSTS_CTE + """
SELECT q.id, any_value(q.answer_count) AS declared, count(a.id)::BIGINT AS counted
FROM posts q LEFT JOIN answers a ON a.parent_id = q.id
WHERE q.post_type_id = 1 AND q.answer_count IS NOT NULL
GROUP BY q.id HAVING any_value(q.answer_count) <> count(a.id)"""

ORPHAN_ANSWERS = POSTS_CTE + """
SELECT id, parent_id FROM answers
WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM posts WHERE post_type_id = 1)"""

DANGLING_ACCEPTED_IDS = POSTS_CTE + """
SELECT q.id AS question_id, q.accepted_answer_id,
       CASE WHEN t.id IS NULL THEN 'missing'
            WHEN t.post_type_id IS NULL OR t.post_type_id <> 2 THEN 'not_answer'
            ELSE 'other_question' END AS reason
FROM posts q LEFT JOIN posts t ON t.id = q.accepted_answer_id
WHERE q.post_type_id = 1 AND q.accepted_answer_id IS NOT NULL
  AND NOT (t.id IS NOT NULL AND t.post_type_id = 2 AND t.parent_id = q.id)"""

USER_ACCEPTANCE_RATES = POSTS_CTE + """
SELECT owner_user_id, count(*)::BIGINT AS answers,
       count(*) FILTER (WHERE id IN (SELECT id FROM accepted))::BIGINT AS accepted,
       (count(*) FILTER (WHERE id IN (SELECT id FROM accepted)))::DOUBLE / count(*) AS rate
FROM answers WHERE owner_user_id IS NOT NULL GROUP BY 1"""

TOP_ANSWERERS = POSTS_CTE + """
SELECT (row_number() OVER (ORDER BY answers DESC, owner_user_id))::INTEGER AS rank,
       owner_user_id, answers
FROM (SELECT owner_user_id, count(*)::BIGINT AS answers FROM answers
      WHERE owner_user_id IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 10"""

POST_TYPE_COUNTS = POSTS_CTE + """
SELECT post_type_id, count(*)::BIGINT AS posts FROM posts GROUP BY 1"""

POST_PROVENANCE = f"""WITH {PARSED_LINES}
SELECT id, min(load_no) AS first_load,
       arg_max(file, (load_no, file, line_no)) AS last_file,
       arg_max(line_no, (load_no, file, line_no)) AS last_line_no,
       count(*)::BIGINT AS deliveries
FROM ided GROUP BY id"""

REPEATED_POST_LINES = """
SELECT line, count(*)::BIGINT AS occurrences,
       arg_min(file, (file, line_no)) AS first_file,
       arg_min(line_no, (file, line_no)) AS first_line_no
FROM post_lines WHERE contains(line, '<row')
GROUP BY line HAVING count(*) >= 2"""

LOAD_CHANGE_COUNTS = f"""WITH {PARSED_LINES}, per_load AS (
  SELECT id, name, load_no, arg_max(value, (file, line_no)) AS value
  FROM attrs WHERE name <> 'Id' GROUP BY id, name, load_no
), history AS (
  SELECT *, lag(load_no) OVER w AS prev_load, lag(value) OVER w AS prev_value
  FROM per_load WINDOW w AS (PARTITION BY id, name ORDER BY load_no)
)
SELECT load_no, name AS attribute, count(*)::BIGINT AS changed FROM history
WHERE load_no >= 2 AND (prev_load IS NULL OR prev_value <> value)
GROUP BY 1, 2"""

_INT_ATTRS = ["PostTypeId", "Score", "AnswerCount", "CommentCount", "FavoriteCount", "ViewCount"]
_BIGINT_ATTRS = ["ParentId", "AcceptedAnswerId", "OwnerUserId", "LastEditorUserId"]


def _bad(name: str, sql_type: str) -> str:
    value = f"(CASE WHEN list_position(names, '{name}') > 0 THEN vals[list_position(names, '{name}')] END)"
    return f"({value} IS NOT NULL AND ({_num(value, sql_type)}) IS NULL)"


QUARANTINE_BAD_POST_LINES = f"""WITH {PARSED_LINES}, rowlines AS (
  SELECT * FROM keyed WHERE contains(line, '<row')
), reasons AS (
  SELECT file, line_no, 'no_id' AS reason FROM rowlines
  WHERE id_text IS NULL OR NOT regexp_full_match(id_text, '-?[0-9]+')
     OR TRY_CAST(id_text AS BIGINT) IS NULL
  UNION ALL
  SELECT file, line_no, 'truncated' FROM rowlines
  WHERE NOT regexp_matches(line, '/>[ \\t\\n\\r\\f\\v]*$')
  UNION ALL
  SELECT file, line_no, 'bad_number' FROM rowlines
  WHERE {' OR '.join([_bad(a, 'INTEGER') for a in _INT_ATTRS] + [_bad(a, 'BIGINT') for a in _BIGINT_ATTRS])}
  UNION ALL
  SELECT file, line_no, 'repeated_attribute' FROM rowlines
  WHERE len(names) > len(list_distinct(names))
)
SELECT * FROM reasons"""

QUESTIONS_PER_TAG = POSTS_CTE + """, tagged AS (
  SELECT id, accepted_answer_id, score,
         UNNEST(list_distinct(regexp_extract_all(tags, '(?:&lt;|<)(.*?)(?:&gt;|>)', 1))) AS tag
  FROM posts WHERE post_type_id = 1
)
SELECT tag, count(*)::BIGINT AS questions, count(accepted_answer_id)::BIGINT AS with_accepted,
       avg(score::DOUBLE) AS mean_score
FROM tagged WHERE tag <> '' GROUP BY tag"""

ANSWER_LATENCY = POSTS_CTE + """, firsts AS (
  SELECT parent_id AS id, count(*) AS answers, min(creation_date) AS first_at
  FROM posts WHERE post_type_id = 2 AND parent_id IS NOT NULL GROUP BY parent_id
)
SELECT q.id, coalesce(f.answers, 0)::BIGINT AS answers,
       date_diff('millisecond', q.creation_date, f.first_at) / 1000.0 AS first_answer_seconds,
       date_diff('millisecond', q.creation_date, a.creation_date) / 1000.0
         AS accepted_answer_seconds
FROM posts q
LEFT JOIN firsts f ON f.id = q.id
LEFT JOIN (SELECT id, creation_date FROM posts WHERE post_type_id = 2) a
  ON a.id = q.accepted_answer_id
WHERE q.post_type_id = 1"""

USER_ACTIVITY_BY_MONTH = POSTS_CTE + """
SELECT owner_user_id, date_trunc('month', creation_date)::DATE AS month,
       count(*) FILTER (WHERE post_type_id = 1)::BIGINT AS questions,
       count(*) FILTER (WHERE post_type_id = 2)::BIGINT AS answers
FROM posts
WHERE owner_user_id IS NOT NULL AND creation_date IS NOT NULL AND post_type_id IN (1, 2)
GROUP BY 1, 2"""
