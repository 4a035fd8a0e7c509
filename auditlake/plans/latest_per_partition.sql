-- Every .parquet file of the newest hour per entity type across sites; untyped files are kept.
WITH c AS (
  SELECT path, '/' || path AS p FROM landed_files WHERE lower(path) LIKE '%.parquet'
), t AS (
  SELECT path, CASE WHEN regexp_matches(p, '/entityType=') THEN regexp_extract(p, '/entityType=([^/]*)', 1) END AS entity_type,
    CASE WHEN regexp_full_match(coalesce(regexp_extract(p, '/y=([^/]*)', 1), ''), '[0-9]+')
          AND regexp_full_match(coalesce(regexp_extract(p, '/m=([^/]*)', 1), ''), '[0-9]+')
          AND regexp_full_match(coalesce(regexp_extract(p, '/d=([^/]*)', 1), ''), '[0-9]+')
          AND (NOT regexp_matches(p, '/h=') OR regexp_full_match(regexp_extract(p, '/h=([^/]*)', 1), '[0-9]+'))
         THEN try_cast(printf('%04d-%02d-%02d %02d:00:00', regexp_extract(p, '/y=([^/]*)', 1)::BIGINT,
              regexp_extract(p, '/m=([^/]*)', 1)::BIGINT, regexp_extract(p, '/d=([^/]*)', 1)::BIGINT,
              coalesce(nullif(regexp_extract(p, '/h=([^/]*)', 1), ''), '0')::BIGINT) AS TIMESTAMP) END AS hour
  FROM c
)
, g AS (SELECT *, max(hour) OVER (PARTITION BY entity_type) AS newest FROM t WHERE entity_type IS NOT NULL)
SELECT path, entity_type, hour FROM g WHERE hour IS NOT DISTINCT FROM newest
UNION ALL
SELECT path, entity_type, hour FROM t WHERE entity_type IS NULL
