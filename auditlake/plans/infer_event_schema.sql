-- Superset of top-level keys of all event lines, typed datetime or string, positions and type counts.
WITH l AS (
  SELECT regexp_extract('/' || path, '/eventType=([^/]*)', 1) AS ptype, line FROM event_lines
  WHERE regexp_matches('/' || path, '/eventType=') AND NOT regexp_full_match(line, '\s*') AND ends_with(trim(line), '}') AND starts_with(ltrim(line), '{') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), kv AS (
  SELECT ptype, line, unnest(json_keys(line)) AS key FROM l
), v AS (
  SELECT ptype, key, json_type(line, '$."' || key || '"') AS jt, json_extract_string(line, '$."' || key || '"') AS s FROM kv
), k AS (
  SELECT key,
    bool_or(jt <> 'NULL' AND NOT (jt = 'VARCHAR' AND regexp_full_match(s, '\s*'))) AS any_present,
    bool_and(CASE WHEN jt <> 'NULL' AND NOT (jt = 'VARCHAR' AND regexp_full_match(s, '\s*'))
                  THEN jt = 'VARCHAR' AND contains(s, 'T') AND CASE WHEN regexp_full_match(regexp_replace(regexp_replace(trim(s), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(regexp_replace(regexp_replace(trim(s), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN regexp_replace(regexp_replace(trim(s), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') ELSE regexp_replace(regexp_replace(trim(s), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END IS NOT NULL END) AS all_ts,
    count(DISTINCT ptype) AS types_seen
  FROM v GROUP BY key
), others AS (
  SELECT key, CASE WHEN any_present AND all_ts THEN 'datetime' ELSE 'string' END AS type, types_seen,
    (row_number() OVER (ORDER BY key))::INTEGER AS position,
    row_number() OVER (PARTITION BY lower(key) ORDER BY key) AS dup
  FROM k WHERE key <> 'eventType'
)
SELECT 0::INTEGER AS position, 'eventType' AS field, 'string' AS type,
  coalesce((SELECT types_seen FROM k WHERE key = 'eventType'), 0) AS types_seen
UNION ALL
SELECT position, CASE WHEN dup > 1 THEN key || '_' || dup ELSE key END, type, types_seen FROM others
