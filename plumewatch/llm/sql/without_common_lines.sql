WITH split AS (
  SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)
), keyed AS (
  SELECT *, translate(
    regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
  ) AS line_key FROM split
), judged AS (
  SELECT line_key, line_key != '' AND count(DISTINCT doc_id) >= 10 AS common FROM keyed GROUP BY line_key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (common) AS n_dropped,
  sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT common), '')) AS kept_sha256
FROM keyed JOIN judged USING (line_key) GROUP BY doc_id
