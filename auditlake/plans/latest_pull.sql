-- All pages of the lexically greatest pulled= directory per lookup entity, with the pull time.
WITH t AS (
  SELECT page_id, path, regexp_extract(path, '(^|/)reference/([^/]+)/', 2) AS entity,
         regexp_extract(path, '(^|/)pulled=([^/]*)', 2) AS pull
  FROM lookup_pages WHERE regexp_matches(path, '(^|/)reference/[^/]+/') AND regexp_matches(path, '(^|/)pulled=')
)
SELECT entity, page_id, path, regexp_replace(pull, 'T([0-9]{2})-([0-9]{2})-([0-9]{2})', 'T\1:\2:\3') AS pulled
FROM t WHERE pull = (SELECT max(pull) FROM t t2 WHERE t2.entity = t.entity)
