-- Count of landed paths per layout class, plus one verdict row for the whole tree.
WITH c AS (
  SELECT '/' || path AS p, regexp_extract(path, '([^/]*)$', 1) AS name FROM landed_files
), k AS (
  SELECT CASE WHEN NOT starts_with(name, '.') AND regexp_matches(p, '/(eventType|entityType)=') AND regexp_matches(p, '/y=') THEN
           CASE WHEN length(regexp_extract(p, '^(.*?)/(eventType|entityType)=', 1)) < length(regexp_extract(p, '^(.*?)/y=', 1))
                THEN 'schema_first' ELSE 'date_first' END END AS layout
  FROM c
), counts AS (
  SELECT layout, count(*) AS files FROM k WHERE layout IS NOT NULL GROUP BY layout
)
SELECT layout, files, NULL::VARCHAR AS verdict FROM counts
UNION ALL
SELECT 'verdict', NULL, CASE WHEN count(*) = 0 THEN 'none' WHEN count(*) = 1 THEN min(layout) ELSE 'mixed' END FROM counts
