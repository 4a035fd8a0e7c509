-- Per site: landed files, distinct types, and the five types with most files (ties by name).
WITH f AS (
  SELECT CASE WHEN regexp_matches('/' || path, '/siteLuid=') THEN regexp_extract('/' || path, '/siteLuid=([^/]*)', 1) END AS site_luid,
         CASE WHEN regexp_matches('/' || path, '/(eventType|entityType)=') THEN regexp_extract('/' || path, '/(eventType|entityType)=([^/]*)', 2) END AS type
  FROM landed_files
), per_type AS (
  SELECT site_luid, type, count(*) AS n FROM f GROUP BY 1, 2
)
SELECT site_luid, sum(n)::BIGINT AS files, count(type) AS types,
  coalesce(list(type ORDER BY n DESC, type) FILTER (WHERE type IS NOT NULL), []::VARCHAR[])[1:5] AS top_types
FROM per_type GROUP BY site_luid
