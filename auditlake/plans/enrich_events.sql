-- View requests joined to the actor's membership on user and site, and to the site.
WITH t AS (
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
)
, p AS (
  SELECT body, regexp_extract(path, '(^|/)pulled=([^/]*)', 2) AS pull FROM lookup_pages
  WHERE regexp_matches(path, '(^|/)reference/tenant_users/') AND regexp_matches(path, '(^|/)pulled=')
), newest AS (
  SELECT * FROM p WHERE pull = (SELECT max(pull) FROM p)
), items AS (
  SELECT pull, unnest(from_json(json_extract(body, '$.users'), '["JSON"]')) AS it FROM newest
  WHERE json_valid(body) AND json_type(body, '$.users') = 'ARRAY'
), users AS (
  SELECT coalesce(json_extract_string(it, '$.userId'), json_extract_string(it, '$.userLuid'), '') AS userLuid, json_extract_string(it, '$.email') AS email, json_extract_string(it, '$.userName') AS userName,
    json_extract_string(it, '$.displayName') AS displayName, json_extract_string(it, '$.tenantId') AS tenantId, json_extract_string(it, '$.userStatus') AS userStatus,
    json_extract_string(it, '$.maxSiteRole') AS maxSiteRole, json_extract_string(it, '$.tcmRoleName') AS tcmRoleName, try_cast(trim(json_extract_string(it, '$.numberOfSiteRoles')) AS BIGINT) AS numberOfSiteRoles,
    json_extract_string(it, '$.lastLoginTime') AS lastLoginTime, json_extract_string(it, '$.language') AS language, json_extract_string(it, '$.locale') AS locale,
    coalesce(CASE WHEN json_type(it, '$.linkRoles') <> 'NULL' THEN json(it -> '$.linkRoles')::VARCHAR END, '[]') AS linkRoles,
    CASE WHEN json_type(it, '$.siteRoles') = 'ARRAY' THEN from_json(json_extract(it, '$.siteRoles'), '["JSON"]') END AS roles
  FROM items
), memberships AS (
  SELECT userLuid, email, userName, displayName, tenantId, userStatus, maxSiteRole, tcmRoleName, numberOfSiteRoles,
    lastLoginTime, language, locale, linkRoles,
    CASE WHEN r IS NOT NULL THEN coalesce(json_extract_string(r, '$.siteId'), '') END AS siteLuid,
    json_extract_string(r, '$.siteRole') AS siteRole, json_extract_string(r, '$.idpType') AS idpType
  FROM users LEFT JOIN LATERAL (SELECT unnest(CASE WHEN len(roles) > 0 THEN roles ELSE [NULL::JSON] END) AS r) ON true
)
, sp AS (
  SELECT body, regexp_extract(path, '(^|/)pulled=([^/]*)', 2) AS pull FROM lookup_pages
  WHERE regexp_matches(path, '(^|/)reference/tenant_sites/') AND regexp_matches(path, '(^|/)pulled=')
), snew AS (
  SELECT * FROM sp WHERE pull = (SELECT max(pull) FROM sp)
), sitems AS (
  SELECT pull, unnest(from_json(json_extract(body, '$.sites'), '["JSON"]')) AS it FROM snew
  WHERE json_valid(body) AND json_type(body, '$.sites') = 'ARRAY'
), sites AS (
  SELECT coalesce(nullif(json_extract_string(it, '$.siteUUID'), ''), nullif(json_extract_string(it, '$.siteLuid'), ''), '') AS site_luid,
    json_extract_string(it, '$.name') AS name, json_extract_string(it, '$.contentUrl') AS contentUrl, json_extract_string(it, '$.status') AS status,
    json_extract_string(it, '$.suspendedDateTime') AS suspendedDateTime, json_extract_string(it, '$.createDateTime') AS createDateTime,
    try_cast(trim(json_extract_string(it, '$.storageUsed')) AS BIGINT) AS storageUsed, try_cast(trim(json_extract_string(it, '$.storageQuota')) AS BIGINT) AS storageQuota,
    try_cast(trim(json_extract_string(it, '$.creatorCapacity')) AS BIGINT) AS creatorCapacity, try_cast(trim(json_extract_string(it, '$.explorerCapacity')) AS BIGINT) AS explorerCapacity,
    try_cast(trim(json_extract_string(it, '$.viewerCapacity')) AS BIGINT) AS viewerCapacity, CASE WHEN json_type(it, '$.tags') <> 'NULL' THEN json(it -> '$.tags')::VARCHAR END AS tags, CASE WHEN json_type(it, '$.instance') <> 'NULL' THEN json(it -> '$.instance')::VARCHAR END AS instance,
    regexp_replace(pull, 'T([0-9]{2})-([0-9]{2})-([0-9]{2})', 'T\1:\2:\3') AS snapshot_time
  FROM sitems
)
SELECT t.requestId, t.eventTime, t.siteLuid, t.actorUserLuid, m.siteRole, m.email, s.name AS site_name
FROM t LEFT JOIN memberships m ON t.actorUserLuid = m.userLuid AND t.siteLuid = m.siteLuid
LEFT JOIN sites s ON t.siteLuid = s.site_luid
