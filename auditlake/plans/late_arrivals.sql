-- Per event type and site: lines with a parseable time, those older than their file's hour, and the largest lag.
WITH l AS (
  SELECT '/' || path AS p, CASE WHEN json_exists(line, '$.eventTime') THEN CASE WHEN json_type(line, '$.eventTime') = 'VARCHAR' THEN json_extract_string(line, '$.eventTime') END
         WHEN json_exists(line, '$.timestamp') THEN CASE WHEN json_type(line, '$.timestamp') = 'VARCHAR' THEN json_extract_string(line, '$.timestamp') END
         WHEN json_exists(line, '$.created_at') THEN CASE WHEN json_type(line, '$.created_at') = 'VARCHAR' THEN json_extract_string(line, '$.created_at') END END AS tt FROM event_lines WHERE NOT regexp_full_match(line, '\s*') AND ends_with(trim(line), '}') AND starts_with(ltrim(line), '{') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), t AS (
  SELECT CASE WHEN regexp_matches(p, '/eventType=') THEN regexp_extract(p, '/eventType=([^/]*)', 1) END AS event_type, CASE WHEN regexp_matches(p, '/siteLuid=') THEN regexp_extract(p, '/siteLuid=([^/]*)', 1) END AS site_luid, CASE WHEN regexp_full_match(coalesce(regexp_extract(p, '/y=([^/]*)', 1), ''), '[0-9]+')
      AND regexp_full_match(coalesce(regexp_extract(p, '/m=([^/]*)', 1), ''), '[0-9]+')
      AND regexp_full_match(coalesce(regexp_extract(p, '/d=([^/]*)', 1), ''), '[0-9]+')
      AND (NOT regexp_matches(p, '/h=') OR regexp_full_match(regexp_extract(p, '/h=([^/]*)', 1), '[0-9]+'))
     THEN try_cast(printf('%04d-%02d-%02d %02d:00:00', regexp_extract(p, '/y=([^/]*)', 1)::BIGINT,
          regexp_extract(p, '/m=([^/]*)', 1)::BIGINT, regexp_extract(p, '/d=([^/]*)', 1)::BIGINT,
          coalesce(nullif(regexp_extract(p, '/h=([^/]*)', 1), ''), '0')::BIGINT) AS TIMESTAMP) END AS file_hour,
    CASE WHEN regexp_full_match(regexp_replace(regexp_replace(trim(tt), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(regexp_replace(regexp_replace(trim(tt), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN regexp_replace(regexp_replace(trim(tt), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') ELSE regexp_replace(regexp_replace(trim(tt), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS t FROM l
)
SELECT event_type, site_luid, count(*) AS lines, count(*) FILTER (WHERE t < file_hour) AS late,
  max(floor((epoch_us(file_hour) - epoch_us(t)) / 3600000000)::BIGINT) FILTER (WHERE t < file_hour) AS max_lag_hours
FROM t WHERE t IS NOT NULL GROUP BY 1, 2
