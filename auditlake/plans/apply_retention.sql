-- Rows of each activity table that are older than 14 days before its newest, and those that stay.
WITH good AS (
  SELECT path, line FROM event_lines
  WHERE NOT regexp_full_match(line, '\s*') AND ends_with(trim(line), '}') AND starts_with(ltrim(line), '{') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), raw AS (
  SELECT 'activity.background_jobs' AS table_key, CASE WHEN json_type(line, '$.eventTime') = 'VARCHAR' THEN json_extract_string(line, '$.eventTime') END AS tt FROM good WHERE regexp_matches('/' || path, '/eventType=background_job/')
  UNION ALL
  SELECT 'activity.background_jobs' AS table_key, CASE WHEN json_type(line, '$.eventTime') = 'VARCHAR' THEN json_extract_string(line, '$.eventTime') END AS tt FROM good WHERE regexp_matches('/' || path, '/eventType=bridge_job/')
  UNION ALL
  SELECT 'activity.view_requests' AS table_key, CASE WHEN json_type(line, '$.eventTime') = 'VARCHAR' THEN json_extract_string(line, '$.eventTime') END AS tt FROM good WHERE regexp_matches('/' || path, '/eventType=vizql_http_request/')
  UNION ALL
  SELECT 'activity.audit_events' AS table_key, CASE WHEN json_type(line, '$.timestamp') = 'VARCHAR' THEN json_extract_string(line, '$.timestamp') END AS tt FROM good WHERE regexp_matches('/' || path, '/eventType=Login/')
  UNION ALL
  SELECT 'activity.audit_events' AS table_key, CASE WHEN json_type(line, '$.timestamp') = 'VARCHAR' THEN json_extract_string(line, '$.timestamp') END AS tt FROM good WHERE regexp_matches('/' || path, '/eventType=Logout/')
  UNION ALL
  SELECT 'activity.audit_events' AS table_key, CASE WHEN json_type(line, '$.eventTime') = 'VARCHAR' THEN json_extract_string(line, '$.eventTime') END AS tt FROM good WHERE regexp_matches('/' || path, '/eventType=View/')
  UNION ALL
  SELECT 'activity.audit_events' AS table_key, CASE WHEN json_type(line, '$.created_at') = 'VARCHAR' THEN json_extract_string(line, '$.created_at') END AS tt FROM good WHERE regexp_matches('/' || path, '/eventType=Download/')
  UNION ALL
  SELECT 'activity.logins' AS table_key, CASE WHEN json_type(line, '$.timestamp') = 'VARCHAR' THEN json_extract_string(line, '$.timestamp') END AS tt FROM good WHERE regexp_matches('/' || path, '/eventType=Login/')
), timed AS (
  SELECT table_key, (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(trim(tt), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(regexp_replace(regexp_replace(trim(tt), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN regexp_replace(regexp_replace(trim(tt), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') ELSE regexp_replace(regexp_replace(trim(tt), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') || 'Z' END AS TIMESTAMPTZ) END) AT TIME ZONE 'UTC' AS t FROM raw
), limits AS (
  SELECT k AS table_key, (SELECT max(t) FROM timed WHERE timed.table_key = k) - INTERVAL 14 DAY AS cutoff
  FROM (VALUES ('activity.background_jobs'), ('activity.view_requests'), ('activity.audit_events'), ('activity.logins')) v(k)
)
SELECT l.table_key, any_value(cutoff) AS cutoff, count(*) FILTER (WHERE t.table_key IS NOT NULL AND NOT coalesce(t.t < cutoff, false)) AS rows_kept,
  count(*) FILTER (WHERE t.t < cutoff) AS rows_removed
FROM limits l LEFT JOIN timed t USING (table_key) GROUP BY l.table_key
