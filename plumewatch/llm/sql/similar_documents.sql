WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
  ) AS words FROM documents
), shingles AS (
  SELECT DISTINCT doc_id, unnest(
    [concat_ws(' ', words[i + 1], words[i + 2], words[i + 3]) FOR i IN range(greatest(len(words) - 2, 1))]
  ) AS shingle FROM split WHERE len(words) > 0
), sizes AS (
  SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
  SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n
  FROM shingles one JOIN shingles other ON one.shingle = other.shingle AND one.doc_id != other.doc_id GROUP BY ALL
), links AS (
  SELECT a, b FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
  WHERE 100 * n >= 90 * (one.size + other.size - n)
), reached AS (
  SELECT doc_id, doc_id AS target FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = target
)
SELECT doc_id, size AS n_shingles,
  (SELECT min(target) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id
FROM sizes
