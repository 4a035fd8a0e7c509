-- Outcome of copying each listed file that has not landed from the source lake.
WITH listed AS (
  SELECT DISTINCT rtrim(replace(path, '\', '/'), '/') AS path FROM file_listing
), keyed AS (
  SELECT path, regexp_replace(regexp_replace(path, '^(eventType|entityType)=[^/]*/?', ''), '/(eventType|entityType)=[^/]*', '', 'g') || chr(0)
      || coalesce(regexp_extract(path, '(^|/)((eventType|entityType)=[^/]*)', 2), '') AS k
  FROM listed WHERE path <> ''
), landed AS (
  SELECT DISTINCT regexp_replace(regexp_replace(path, '^(eventType|entityType)=[^/]*/?', ''), '/(eventType|entityType)=[^/]*', '', 'g') || chr(0)
      || coalesce(regexp_extract(path, '(^|/)((eventType|entityType)=[^/]*)', 2), '') AS k
  FROM landed_files
), source AS (
  SELECT path, octet_length(content) AS size, content_length, hex(content) AS digits
  FROM source_files QUALIFY row_number() OVER (PARTITION BY path ORDER BY source_id DESC) = 1
), outcome AS (
  SELECT k.path, s.size,
    CASE WHEN k.path LIKE '/%' OR list_contains(string_split(k.path, '/'), '..') THEN 'unsafe'
         WHEN s.path IS NULL THEN 'failed'
         WHEN regexp_matches(k.path, '(^|/)entityType=') AND (s.size < 8 OR digits NOT LIKE '50415231%'
           OR digits NOT LIKE '%50415231' OR coalesce(content_length <> s.size, false)) THEN 'failed'
         ELSE 'copied' END AS status
  FROM keyed k LEFT JOIN source s ON s.path = k.path WHERE k.k NOT IN (SELECT k FROM landed)
)
SELECT path, status, CASE WHEN status = 'copied' THEN size END AS bytes,
  CASE WHEN bool_or(status = 'failed') OVER () THEN 'degraded' ELSE 'success' END AS run_outcome
FROM outcome
