-- Listed files that have not landed under either layout, with their largest listed size.
WITH listed AS (
  SELECT path, max(file_size) AS file_size, replace(path, '\', '/') AS p FROM file_listing WHERE path IS NOT NULL GROUP BY path
), keyed AS (
  SELECT path, file_size,
    regexp_replace(regexp_replace(p, '^(eventType|entityType)=[^/]*/?', ''), '/(eventType|entityType)=[^/]*', '', 'g') || chr(0)
      || coalesce(regexp_extract(p, '(^|/)((eventType|entityType)=[^/]*)', 2), '') AS k
  FROM listed
), landed AS (
  SELECT DISTINCT regexp_replace(regexp_replace(path, '^(eventType|entityType)=[^/]*/?', ''), '/(eventType|entityType)=[^/]*', '', 'g') || chr(0)
      || coalesce(regexp_extract(path, '(^|/)((eventType|entityType)=[^/]*)', 2), '') AS k
  FROM landed_files
)
SELECT path, file_size FROM keyed WHERE k NOT IN (SELECT k FROM landed)
