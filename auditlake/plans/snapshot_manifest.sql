-- Per entity type: newest selected hour as text, output file name and the sorted selected paths.
WITH c AS (
  SELECT path, '/' || path AS p FROM landed_files WHERE lower(path) LIKE '%.parquet'
), t AS (
  SELECT path,
    CASE WHEN regexp_matches(p, '/entityType=') THEN regexp_extract(p, '/entityType=([^/]*)', 1) END AS entity_type,
    CASE WHEN regexp_matches(p, '/siteLuid=') THEN regexp_extract(p, '/siteLuid=([^/]*)', 1) END AS site_luid,
    CASE WHEN regexp_full_match(coalesce(regexp_extract(p, '/y=([^/]*)', 1), ''), '[0-9]+')
          AND regexp_full_match(coalesce(regexp_extract(p, '/m=([^/]*)', 1), ''), '[0-9]+')
          AND regexp_full_match(coalesce(regexp_extract(p, '/d=([^/]*)', 1), ''), '[0-9]+')
         THEN try_cast(printf('%04d-%02d-%02d %02d:00:00', regexp_extract(p, '/y=([^/]*)', 1)::BIGINT,
              regexp_extract(p, '/m=([^/]*)', 1)::BIGINT, regexp_extract(p, '/d=([^/]*)', 1)::BIGINT,
              coalesce(nullif(regexp_extract(p, '/h=([^/]*)', 1), ''), '0')::BIGINT) AS TIMESTAMP) END AS hour
  FROM c
), g AS (
  SELECT *, max(hour) OVER (PARTITION BY entity_type, site_luid) AS newest FROM t WHERE entity_type IS NOT NULL
)
, sel AS (SELECT path, entity_type, site_luid, hour FROM g WHERE hour IS NOT DISTINCT FROM newest)
SELECT entity_type, strftime(max(hour), '%Y-%m-%dT%H:00:00Z') AS snapshot_time, entity_type || '.parquet' AS filename,
  list_sort(list(path)) AS source_paths, count(*) AS n_sources
FROM sel GROUP BY entity_type
