-- The ownership_and_permissions mapping: owner changes and permission changes in six typed columns.
SELECT CASE WHEN json_type(line, '$."eventTime"') = 'VARCHAR' AND regexp_full_match(regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') ELSE regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS changed_at, 'content_owner_change' AS eventType,
  CASE WHEN json_type(line, '$.reason.code') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(line, '$.reason.code') AS BIGINT) WHEN json_type(line, '$.reason.code') = 'DOUBLE' THEN try_cast(trunc(json_extract(line, '$.reason.code')::DOUBLE) AS BIGINT) WHEN json_type(line, '$.reason.code') = 'BOOLEAN' THEN CASE WHEN json_extract_string(line, '$.reason.code') = 'true' THEN 1 ELSE 0 END WHEN json_type(line, '$.reason.code') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.reason.code'), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(json_extract_string(line, '$.reason.code')) AS BIGINT) END AS reason_code, json_extract_string(line, '$."objType"') AS obj_type, NULL::BOOLEAN AS granted, NULL::VARCHAR AS capability
FROM event_lines WHERE regexp_matches('/' || path, '/eventType=content_owner_change/') AND regexp_matches(path, '[^/]*\.[^/]*$') AND NOT regexp_full_match(line, '\s*') AND ends_with(trim(line), '}') AND starts_with(ltrim(line), '{') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
UNION ALL
SELECT CASE WHEN json_type(line, '$."eventTime"') = 'VARCHAR' AND regexp_full_match(regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') ELSE regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END, 'permission_change', NULL::BIGINT, json_extract_string(line, '$."objType"'), CASE WHEN json_type(line, '$."granted"') = 'BOOLEAN' THEN json_extract_string(line, '$."granted"') = 'true' WHEN json_type(line, '$."granted"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(line, '$."granted"')::DOUBLE <> 0 WHEN json_type(line, '$."granted"') = 'VARCHAR' AND lower(json_extract_string(line, '$."granted"')) IN ('true', '1', 'yes') THEN true WHEN json_type(line, '$."granted"') = 'VARCHAR' AND lower(json_extract_string(line, '$."granted"')) IN ('false', '0', 'no') THEN false WHEN json_type(line, '$."granted"') = 'OBJECT' THEN json_extract(line, '$."granted"')::VARCHAR <> '{}' WHEN json_type(line, '$."granted"') = 'ARRAY' THEN json_extract(line, '$."granted"')::VARCHAR <> '[]' END, json_extract_string(line, '$."capability"')
FROM event_lines WHERE regexp_matches('/' || path, '/eventType=permission_change/') AND regexp_matches(path, '[^/]*\.[^/]*$') AND NOT regexp_full_match(line, '\s*') AND ends_with(trim(line), '}') AND starts_with(ltrim(line), '{') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
