-- Views and downloads per site, lower-cased resource type and resource, with distinct users.
WITH raw AS (
  SELECT CASE WHEN json_type(line, '$.timestamp') = 'VARCHAR' THEN json_extract_string(line, '$.timestamp') END AS tt, json_extract_string(line, '$.type') AS event_type, json_extract_string(line, '$.userId') AS user_id, json_extract_string(line, '$.siteId') AS site_id, NULL::VARCHAR AS resource_type, NULL::VARCHAR AS resource_id
  FROM event_lines WHERE regexp_matches('/' || path, '/eventType=Login/') AND NOT regexp_full_match(line, '\s*') AND ends_with(trim(line), '}') AND starts_with(ltrim(line), '{') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
  UNION ALL
  SELECT CASE WHEN json_type(line, '$.timestamp') = 'VARCHAR' THEN json_extract_string(line, '$.timestamp') END AS tt, json_extract_string(line, '$.type') AS event_type, json_extract_string(line, '$.userId') AS user_id, json_extract_string(line, '$.siteId') AS site_id, NULL::VARCHAR AS resource_type, NULL::VARCHAR AS resource_id
  FROM event_lines WHERE regexp_matches('/' || path, '/eventType=Logout/') AND NOT regexp_full_match(line, '\s*') AND ends_with(trim(line), '}') AND starts_with(ltrim(line), '{') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
  UNION ALL
  SELECT CASE WHEN json_type(line, '$.eventTime') = 'VARCHAR' THEN json_extract_string(line, '$.eventTime') END AS tt, json_extract_string(line, '$.eventType') AS event_type, json_extract_string(line, '$.actorId') AS user_id, json_extract_string(line, '$.siteId') AS site_id, json_extract_string(line, '$.resourceType') AS resource_type, json_extract_string(line, '$.resourceId') AS resource_id
  FROM event_lines WHERE regexp_matches('/' || path, '/eventType=View/') AND NOT regexp_full_match(line, '\s*') AND ends_with(trim(line), '}') AND starts_with(ltrim(line), '{') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
  UNION ALL
  SELECT CASE WHEN json_type(line, '$.created_at') = 'VARCHAR' THEN json_extract_string(line, '$.created_at') END AS tt, json_extract_string(line, '$.eventType') AS event_type, json_extract_string(line, '$.user_id') AS user_id, json_extract_string(line, '$.site_id') AS site_id, json_extract_string(line, '$.resourceType') AS resource_type, json_extract_string(line, '$.resource_id') AS resource_id
  FROM event_lines WHERE regexp_matches('/' || path, '/eventType=Download/') AND NOT regexp_full_match(line, '\s*') AND ends_with(trim(line), '}') AND starts_with(ltrim(line), '{') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), audit AS (
  SELECT (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(trim(tt), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(regexp_replace(regexp_replace(trim(tt), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN regexp_replace(regexp_replace(trim(tt), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') ELSE regexp_replace(regexp_replace(trim(tt), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') || 'Z' END AS TIMESTAMPTZ) END) AT TIME ZONE 'UTC' AS event_time, event_type, user_id, site_id, resource_type, resource_id FROM raw
)
SELECT site_id, lower(resource_type) AS resource_type, resource_id,
  count(*) FILTER (WHERE lower(event_type) = 'view') AS views,
  count(*) FILTER (WHERE lower(event_type) = 'download') AS downloads,
  count(DISTINCT user_id) AS users
FROM audit WHERE resource_id IS NOT NULL
GROUP BY 1, 2, 3
