WITH words AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
  FROM (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
  SELECT doc_id, place,
    string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS span
  FROM words QUALIFY place + 19 <= n_words
), removed AS (
  SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place, true AS gone
  FROM (SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY span ORDER BY doc_id, place) > 1)
)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
  sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id
