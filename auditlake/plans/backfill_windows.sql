-- Listing rows in [2026-03-01, 2026-03-31 12:00) by path hour, assigned to 168-hour windows from the start.
WITH l AS (
  SELECT listing_id, '/' || path AS p FROM file_listing WHERE path IS NOT NULL
), h AS (
  SELECT listing_id,
    try_cast(printf('%04d-%02d-%02d %02d:00:00',
      try_cast(CASE WHEN regexp_matches(p, '/y=') THEN regexp_extract(p, '/y=([^/]*)', 1) END AS BIGINT),
      try_cast(CASE WHEN regexp_matches(p, '/m=') THEN regexp_extract(p, '/m=([^/]*)', 1) END AS BIGINT),
      try_cast(CASE WHEN regexp_matches(p, '/d=') THEN regexp_extract(p, '/d=([^/]*)', 1) END AS BIGINT),
      try_cast(coalesce(CASE WHEN regexp_matches(p, '/h=') THEN regexp_extract(p, '/h=([^/]*)', 1) END, '0') AS BIGINT)) AS TIMESTAMP) AS hour
  FROM l
), k AS (
  SELECT listing_id, floor(epoch(hour - TIMESTAMP '2026-03-01 00:00:00') / (168 * 3600))::INTEGER AS window_index
  FROM h
  WHERE hour >= TIMESTAMP '2026-03-01 00:00:00' AND hour < TIMESTAMP '2026-03-31 12:00:00'
)
SELECT listing_id, window_index,
  TIMESTAMP '2026-03-01 00:00:00' + to_hours(168 * window_index) AS window_start,
  least(TIMESTAMP '2026-03-01 00:00:00' + to_hours(168 * (window_index + 1)), TIMESTAMP '2026-03-31 12:00:00') AS window_end
FROM k
