-- One row per landed file with the segments parsed from its path.
WITH s AS (
  SELECT path, size_bytes, '/' || path AS p FROM landed_files
), seg AS (
  SELECT path, size_bytes, p,
    CASE WHEN regexp_matches(p, '/pod=') THEN regexp_extract(p, '/pod=([^/]*)', 1) END AS pod,
    CASE WHEN regexp_matches(p, '/siteLuid=') THEN regexp_extract(p, '/siteLuid=([^/]*)', 1) END AS site_luid,
    CASE WHEN regexp_matches(p, '/(eventType|entityType)=') THEN regexp_extract(p, '/(eventType|entityType)=([^/]*)', 1) END AS type_key,
    CASE WHEN regexp_matches(p, '/(eventType|entityType)=') THEN regexp_extract(p, '/(eventType|entityType)=([^/]*)', 2) END AS type,
    CASE WHEN regexp_matches(p, '/y=') THEN regexp_extract(p, '/y=([^/]*)', 1) END AS y,
    CASE WHEN regexp_matches(p, '/m=') THEN regexp_extract(p, '/m=([^/]*)', 1) END AS m,
    CASE WHEN regexp_matches(p, '/d=') THEN regexp_extract(p, '/d=([^/]*)', 1) END AS d,
    CASE WHEN regexp_matches(p, '/h=') THEN regexp_extract(p, '/h=([^/]*)', 1) END AS h,
    regexp_extract(p, '^(.*?)/(eventType|entityType)=', 1) AS before_type,
    regexp_extract(p, '^(.*?)/y=', 1) AS before_y
  FROM s
)
SELECT path, size_bytes, pod, site_luid, type_key, type,
  CASE WHEN regexp_full_match(coalesce(y, ''), '[0-9]+') AND regexp_full_match(coalesce(m, ''), '[0-9]+')
        AND regexp_full_match(coalesce(d, ''), '[0-9]+') AND (h IS NULL OR regexp_full_match(h, '[0-9]+'))
       THEN try_cast(printf('%04d-%02d-%02d %02d:00:00', y::BIGINT, m::BIGINT, d::BIGINT, coalesce(h, '0')::BIGINT) AS TIMESTAMP)
  END AS hour,
  CASE WHEN type_key IS NOT NULL AND y IS NOT NULL AND length(before_type) < length(before_y) THEN 'schema_first'
       WHEN type_key IS NOT NULL AND y IS NOT NULL AND length(before_y) < length(before_type) THEN 'date_first'
  END AS layout
FROM seg
