-- Requested entity types landed at no site, and site-type pairs whose newest hour is older than two days before 2026-03-29.
WITH req(entity_type) AS (VALUES ('users'), ('groups'), ('workbooks'), ('datasources'), ('projects'), ('flows')),
f AS (
  SELECT regexp_extract('/' || path, '/entityType=([^/]*)', 1) AS entity_type,
    CASE WHEN regexp_matches('/' || path, '/siteLuid=') THEN regexp_extract('/' || path, '/siteLuid=([^/]*)', 1) END AS site_luid,
    CASE WHEN regexp_full_match(coalesce(regexp_extract('/' || path, '/y=([^/]*)', 1), ''), '[0-9]+')
          AND regexp_full_match(coalesce(regexp_extract('/' || path, '/m=([^/]*)', 1), ''), '[0-9]+')
          AND regexp_full_match(coalesce(regexp_extract('/' || path, '/d=([^/]*)', 1), ''), '[0-9]+')
         THEN try_cast(printf('%04d-%02d-%02d %02d:00:00', regexp_extract('/' || path, '/y=([^/]*)', 1)::BIGINT,
              regexp_extract('/' || path, '/m=([^/]*)', 1)::BIGINT, regexp_extract('/' || path, '/d=([^/]*)', 1)::BIGINT,
              coalesce(nullif(regexp_extract('/' || path, '/h=([^/]*)', 1), ''), '0')::BIGINT) AS TIMESTAMP) END AS hour
  FROM landed_files WHERE regexp_matches('/' || path, '/entityType=')
), g AS (
  SELECT entity_type, site_luid, max(hour) AS newest_hour, count(*) FILTER (WHERE hour IS NULL) AS undated
  FROM f WHERE entity_type IN (SELECT entity_type FROM req) GROUP BY 1, 2
)
SELECT 'missing' AS gap, entity_type, NULL::VARCHAR AS site_luid, NULL::TIMESTAMP AS newest_hour
FROM req WHERE entity_type NOT IN (SELECT entity_type FROM f)
UNION ALL
SELECT 'stale', entity_type, site_luid, newest_hour FROM g
WHERE undated = 0 AND newest_hour < TIMESTAMP '2026-03-27 00:00:00'
