-- Workbooks of the newest snapshots that nobody viewed in the last two weeks.
WITH records AS (
-- Records of the readable parts of each site's newest snapshot hour, with entity and site.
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
, kept AS (
  SELECT sel.*, (f.size_bytes >= 8 AND f.head_bytes = '\x50\x41\x52\x31'::BLOB AND f.tail_bytes = '\x50\x41\x52\x31'::BLOB) AS readable
  FROM sel JOIN landed_files f USING (path)
), rec AS (
  SELECT r.record_id, r.record, r.part_path, k.entity_type, k.site_luid AS path_site
  FROM snapshot_records r JOIN kept k ON r.part_path = k.path WHERE k.readable
), has AS (
  SELECT part_path, bool_or(json_exists(record, '$.siteLuid')) AS h FROM rec GROUP BY part_path
), ent AS (
  SELECT entity_type, CASE WHEN h THEN json_extract_string(record, '$.siteLuid') ELSE coalesce(path_site, '') END AS site_luid,
    record_id, record
  FROM rec JOIN has USING (part_path)
)
SELECT entity_type, site_luid, record_id, record FROM ent
), views AS (
-- vizql_http_request events unified into the 31-column typed request table.
  SELECT
    CASE WHEN json_type(line, '$."eventTime"') = 'VARCHAR' AND regexp_full_match(regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') ELSE regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS "eventTime",
    CASE WHEN json_type(line, '$."eventProcessedTime"') = 'VARCHAR' AND regexp_full_match(regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventProcessedTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventProcessedTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventProcessedTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') ELSE regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventProcessedTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS "eventProcessedTime",
    regexp_extract('/' || path, '/eventType=([^/]*)', 1) AS "eventType",
    CASE WHEN json_type(line, '$."actorUserId"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(line, '$."actorUserId"') AS BIGINT) WHEN json_type(line, '$."actorUserId"') = 'DOUBLE' THEN try_cast(trunc(json_extract(line, '$."actorUserId"')::DOUBLE) AS BIGINT) WHEN json_type(line, '$."actorUserId"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(line, '$."actorUserId"') = 'true' THEN 1 ELSE 0 END WHEN json_type(line, '$."actorUserId"') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$."actorUserId"'), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(json_extract_string(line, '$."actorUserId"')) AS BIGINT) END AS "actorUserId",
    json_extract_string(line, '$."actorUserLuid"') AS "actorUserLuid",
    json_extract_string(line, '$."eventOutcome"') AS "eventOutcome",
    json_extract_string(line, '$."eventOutcomeReason"') AS "eventOutcomeReason",
    CASE WHEN json_type(line, '$."initiatingUserId"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(line, '$."initiatingUserId"') AS BIGINT) WHEN json_type(line, '$."initiatingUserId"') = 'DOUBLE' THEN try_cast(trunc(json_extract(line, '$."initiatingUserId"')::DOUBLE) AS BIGINT) WHEN json_type(line, '$."initiatingUserId"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(line, '$."initiatingUserId"') = 'true' THEN 1 ELSE 0 END WHEN json_type(line, '$."initiatingUserId"') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$."initiatingUserId"'), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(json_extract_string(line, '$."initiatingUserId"')) AS BIGINT) END AS "initiatingUserId",
    json_extract_string(line, '$."initiatingUserLuid"') AS "initiatingUserLuid",
    json_extract_string(line, '$."licensingRoleName"') AS "licensingRoleName",
    json_extract_string(line, '$."siteLuid"') AS "siteLuid",
    CASE WHEN json_type(line, '$."siteRoleId"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(line, '$."siteRoleId"') AS BIGINT) WHEN json_type(line, '$."siteRoleId"') = 'DOUBLE' THEN try_cast(trunc(json_extract(line, '$."siteRoleId"')::DOUBLE) AS BIGINT) WHEN json_type(line, '$."siteRoleId"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(line, '$."siteRoleId"') = 'true' THEN 1 ELSE 0 END WHEN json_type(line, '$."siteRoleId"') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$."siteRoleId"'), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(json_extract_string(line, '$."siteRoleId"')) AS BIGINT) END AS "siteRoleId",
    CASE WHEN json_type(line, '$."systemAdminLevel"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(line, '$."systemAdminLevel"') AS BIGINT) WHEN json_type(line, '$."systemAdminLevel"') = 'DOUBLE' THEN try_cast(trunc(json_extract(line, '$."systemAdminLevel"')::DOUBLE) AS BIGINT) WHEN json_type(line, '$."systemAdminLevel"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(line, '$."systemAdminLevel"') = 'true' THEN 1 ELSE 0 END WHEN json_type(line, '$."systemAdminLevel"') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$."systemAdminLevel"'), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(json_extract_string(line, '$."systemAdminLevel"')) AS BIGINT) END AS "systemAdminLevel",
    CASE WHEN json_type(line, '$."duration"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(line, '$."duration"') AS BIGINT) WHEN json_type(line, '$."duration"') = 'DOUBLE' THEN try_cast(trunc(json_extract(line, '$."duration"')::DOUBLE) AS BIGINT) WHEN json_type(line, '$."duration"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(line, '$."duration"') = 'true' THEN 1 ELSE 0 END WHEN json_type(line, '$."duration"') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$."duration"'), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(json_extract_string(line, '$."duration"')) AS BIGINT) END AS "duration",
    json_extract_string(line, '$."endpointName"') AS "endpointName",
    json_extract_string(line, '$."ipAddress"') AS "ipAddress",
    json_extract_string(line, '$."method"') AS "method",
    json_extract_string(line, '$."referrer"') AS "referrer",
    json_extract_string(line, '$."requestId"') AS "requestId",
    json_extract_string(line, '$."requestUri"') AS "requestUri",
    json_extract_string(line, '$."sessionId"') AS "sessionId",
    json_extract_string(line, '$."siteName"') AS "siteName",
    json_extract_string(line, '$."siteUri"') AS "siteUri",
    json_extract_string(line, '$."userAgent"') AS "userAgent",
    json_extract_string(line, '$."viewLuid"') AS "viewLuid",
    json_extract_string(line, '$."viewName"') AS "viewName",
    json_extract_string(line, '$."viewRepoUrl"') AS "viewRepoUrl",
    json_extract_string(line, '$."vizqlSessionId"') AS "vizqlSessionId",
    json_extract_string(line, '$."workbookLuid"') AS "workbookLuid",
    json_extract_string(line, '$."workbookName"') AS "workbookName",
    CASE WHEN json_type(line, '$."workbookRevision"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(line, '$."workbookRevision"') AS BIGINT) WHEN json_type(line, '$."workbookRevision"') = 'DOUBLE' THEN try_cast(trunc(json_extract(line, '$."workbookRevision"')::DOUBLE) AS BIGINT) WHEN json_type(line, '$."workbookRevision"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(line, '$."workbookRevision"') = 'true' THEN 1 ELSE 0 END WHEN json_type(line, '$."workbookRevision"') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$."workbookRevision"'), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(json_extract_string(line, '$."workbookRevision"')) AS BIGINT) END AS "workbookRevision"
  FROM event_lines
  WHERE regexp_matches('/' || path, '/eventType=vizql_http_request/') AND NOT regexp_full_match(line, '\s*') AND ends_with(trim(line), '}') AND starts_with(ltrim(line), '{') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), books AS (
  SELECT site_luid, json_extract_string(record, '$.id') AS workbook_id, arg_max(record, record_id) AS r
  FROM records WHERE entity_type = 'workbooks' AND json_extract_string(record, '$.id') IS NOT NULL GROUP BY ALL
), last AS (
  SELECT workbookLuid, max(eventTime) AS last_viewed FROM views WHERE eventTime < TIMESTAMP '2026-03-29' GROUP BY ALL
)
SELECT site_luid, workbook_id, json_extract_string(r, '$.name') AS name, json_extract_string(r, '$.ownerId') AS owner_id,
  CASE WHEN json_type(r, '$.sizeBytes') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN json_extract(r, '$.sizeBytes')::DOUBLE END AS size_bytes, last_viewed
FROM books LEFT JOIN last ON workbookLuid = workbook_id
WHERE last_viewed IS NULL OR last_viewed < TIMESTAMP '2026-03-15'
