-- A line goes if it is not blank and occurred before.
WITH lines AS (
  SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
  FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
  SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
  FROM lines WHERE content <> ''
), removed AS (
  SELECT doc_id, number, true AS is_gone FROM filled
  QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, number) > 1
), rest AS (
  SELECT doc_id, count(is_gone) AS removed,
         coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_gone IS NULL), '') AS text
  FROM lines LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, rest.text, coalesce(removed, 0) AS n_lines_removed
FROM documents LEFT JOIN rest USING (doc_id)
