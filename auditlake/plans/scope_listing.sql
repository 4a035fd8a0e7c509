-- Listing entries of background_job, bridge_job and users files at some site, with a path hour in
-- [2026-03-20, 2026-03-27); one row per path with its largest size and earliest listing time.
WITH l AS (
  SELECT path, file_size, listed_at, '/' || path AS p FROM file_listing WHERE path IS NOT NULL
), h AS (
  SELECT *, CASE WHEN regexp_matches(p, '/y=[0-9]+/') OR regexp_matches(p, '/y=[0-9]+$') THEN 1 END AS ok,
    try_cast(printf('%04d-%02d-%02d %02d:00:00',
      try_cast(CASE WHEN regexp_matches(p, '/y=') THEN regexp_extract(p, '/y=([^/]*)', 1) END AS BIGINT),
      try_cast(CASE WHEN regexp_matches(p, '/m=') THEN regexp_extract(p, '/m=([^/]*)', 1) END AS BIGINT),
      try_cast(CASE WHEN regexp_matches(p, '/d=') THEN regexp_extract(p, '/d=([^/]*)', 1) END AS BIGINT),
      try_cast(coalesce(CASE WHEN regexp_matches(p, '/h=') THEN regexp_extract(p, '/h=([^/]*)', 1) END, '0') AS BIGINT)) AS TIMESTAMP) AS hour
  FROM l
)
SELECT path, max(file_size) AS file_size, min(listed_at) AS listed_at
FROM h
WHERE regexp_extract(p, '/(eventType|entityType)=([^/]*)', 2) IN ('background_job', 'bridge_job', 'users')
  AND regexp_matches(p, '/siteLuid=')
  AND hour >= TIMESTAMP '2026-03-20 00:00:00' AND hour < TIMESTAMP '2026-03-27 00:00:00'
GROUP BY path
