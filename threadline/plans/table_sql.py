"""Expected-result SQL (DuckDB dialect) for the column-family table jobs, over the
``post_lines`` and ``post_cells`` views."""

from __future__ import annotations

from threadline.plans.posts_sql import PARSED_LINES, _num

_POST_INFO = ["PostTypeId", "AcceptedAnswerId", "CreationDate", "Score", "Body", "Title", "Tags",
              "AnswerCount", "CommentCount", "FavoriteCount", "ViewCount", "ParentId"]
_EDITING = ["OwnerUserId", "LastEditorUserId", "LastEditDate", "LastActivityDate"]


def _family(name: str) -> str:
    info = ", ".join(f"'{q}'" for q in _POST_INFO)
    editing = ", ".join(f"'{q}'" for q in _EDITING)
    return (f"CASE WHEN {name} IN ({info}) THEN 'PostInfo' "
            f"WHEN {name} IN ({editing}) THEN 'PostEditingInfo' ELSE 'Info' END")


DUMP_CELLS_CTE = f"""WITH {PARSED_LINES}, dump_cells AS (
  SELECT file, line_no, load_no, row_key, {_family('name')} AS family, name AS qualifier, value
  FROM attrs WHERE name <> 'Id'
)"""

STORE_CTE = """store AS (
  SELECT row_key, family, qualifier, arg_max(value, written_at) AS value
  FROM post_cells GROUP BY 1, 2, 3
)"""

DUMP_TO_CELLS = DUMP_CELLS_CTE + "\nSELECT * FROM dump_cells"

BULK_LOAD_POST_TABLE = DUMP_CELLS_CTE + """
SELECT row_key, family, qualifier, arg_max(value, (file, line_no)) AS value
FROM dump_cells WHERE load_no = 1 GROUP BY 1, 2, 3"""

MERGE_POST_LOADS = DUMP_CELLS_CTE + """
SELECT row_key, family, qualifier, arg_max(value, (load_no, file, line_no)) AS value
FROM dump_cells GROUP BY 1, 2, 3"""

TABLE_ROW_ORDER = DUMP_CELLS_CTE + """
SELECT row_number() OVER (ORDER BY row_key)::BIGINT AS rank, row_key
FROM (SELECT DISTINCT row_key FROM dump_cells WHERE load_no = 1)"""

LATEST_CELLS = """
SELECT row_key, family, qualifier, arg_max(value, written_at) AS value,
       max(written_at) AS written_at, count(*)::BIGINT AS versions
FROM post_cells GROUP BY 1, 2, 3"""

ROWS_MATCHING_CELL_FILTER = f"""WITH {STORE_CTE}
SELECT row_key FROM store GROUP BY row_key
HAVING count(*) FILTER (WHERE family = 'PostInfo' AND qualifier = 'PostTypeId') = 0
    OR count(*) FILTER (WHERE family = 'PostInfo' AND qualifier = 'PostTypeId' AND value = '1') > 0"""

AVG_ANSWERS_FROM_TABLE = f"""WITH {STORE_CTE}, rows AS (
  SELECT row_key,
         max(value) FILTER (WHERE family = 'PostInfo' AND qualifier = 'PostTypeId') AS type,
         max(value) FILTER (WHERE family = 'PostInfo' AND qualifier = 'AnswerCount') AS n
  FROM store GROUP BY row_key
)
SELECT 'Average_no_of_answers' AS metric, avg(TRY_CAST(n AS INTEGER)::DOUBLE) AS value
FROM rows
WHERE (type IS NULL OR type = '1') AND regexp_full_match(n, '-?[0-9]+')
  AND TRY_CAST(n AS INTEGER) IS NOT NULL
GROUP BY 1"""


def _cell(family: str, qualifier: str) -> str:
    return f"max(value) FILTER (WHERE family = '{family}' AND qualifier = '{qualifier}')"


STORED_POSTS_CTE = f"""WITH {STORE_CTE}, posts AS (
  SELECT TRY_CAST(row_key AS BIGINT) AS id,
    {_num(_cell('PostInfo', 'PostTypeId'), 'INTEGER')} AS post_type_id,
    {_num(_cell('PostInfo', 'ParentId'), 'BIGINT')} AS parent_id,
    {_num(_cell('PostInfo', 'AcceptedAnswerId'), 'BIGINT')} AS accepted_answer_id,
    {_num(_cell('PostInfo', 'Score'), 'INTEGER')} AS score,
    {_num(_cell('PostInfo', 'AnswerCount'), 'INTEGER')} AS answer_count,
    {_num(_cell('PostEditingInfo', 'OwnerUserId'), 'BIGINT')} AS owner_user_id
  FROM store
  WHERE regexp_full_match(row_key, '-?[0-9]+') AND TRY_CAST(row_key AS BIGINT) IS NOT NULL
  GROUP BY row_key
)"""

POSTS_FROM_TABLE = STORED_POSTS_CTE + "\nSELECT * FROM posts"

ANSWERS_PER_USER_FROM_TABLE = STORED_POSTS_CTE + """
SELECT owner_user_id, count(*)::BIGINT AS answers FROM posts
WHERE post_type_id = 2 AND owner_user_id IS NOT NULL GROUP BY 1 ORDER BY 1"""

AVG_SCORE_BY_ACCEPTANCE_FROM_TABLE = STORED_POSTS_CTE + """, accepted AS (
  SELECT DISTINCT accepted_answer_id AS id FROM posts
  WHERE post_type_id = 1 AND accepted_answer_id IS NOT NULL
)
SELECT CASE WHEN id IN (SELECT id FROM accepted) THEN 'AcceptedScore_avg'
            ELSE 'UnacceptedScore_avg' END AS metric,
       avg(score::DOUBLE) AS value
FROM posts WHERE post_type_id = 2 AND score IS NOT NULL GROUP BY 1"""

UPSERT_LOADS_INTO_CELL_STORE = DUMP_CELLS_CTE + f""", {STORE_CTE}, layered AS (
  SELECT row_key, family, qualifier, value, 0 AS layer, 0 AS load_no, '' AS file, 0 AS line_no
  FROM store
  UNION ALL
  SELECT row_key, family, qualifier, value, 1, load_no, file, line_no FROM dump_cells
)
SELECT row_key, family, qualifier, arg_max(value, (layer, load_no, file, line_no)) AS value
FROM layered GROUP BY 1, 2, 3"""

STORE_DUMP_DIFFERENCES = DUMP_CELLS_CTE + f""", {STORE_CTE}, dump AS (
  SELECT row_key, family, qualifier, arg_max(value, (load_no, file, line_no)) AS value
  FROM dump_cells GROUP BY 1, 2, 3
)
SELECT coalesce(s.row_key, d.row_key) AS row_key, coalesce(s.family, d.family) AS family,
       coalesce(s.qualifier, d.qualifier) AS qualifier,
       CASE WHEN d.value IS NULL THEN 'only_store' WHEN s.value IS NULL THEN 'only_dump'
            ELSE 'differs' END AS status,
       s.value AS store_value, d.value AS dump_value
FROM store s FULL OUTER JOIN dump d
  ON s.row_key = d.row_key AND s.family = d.family AND s.qualifier = d.qualifier
WHERE s.value IS DISTINCT FROM d.value"""
