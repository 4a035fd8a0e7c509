-- Rows that each join between activity, members and sites would lose or multiply.
WITH activity AS (
-- Every well-formed event line as one row of a typed table, whatever its type calls its keys.
WITH raw AS (
  SELECT line_id, path, CASE WHEN json_exists(line, '$.eventTime') THEN CASE WHEN json_type(line, '$.eventTime') = 'VARCHAR' THEN json_extract_string(line, '$.eventTime') END WHEN json_exists(line, '$.timestamp') THEN CASE WHEN json_type(line, '$.timestamp') = 'VARCHAR' THEN json_extract_string(line, '$.timestamp') END WHEN json_exists(line, '$.created_at') THEN CASE WHEN json_type(line, '$.created_at') = 'VARCHAR' THEN json_extract_string(line, '$.created_at') END END AS tt,
    coalesce(json_extract_string(line, '$.actorUserLuid'), json_extract_string(line, '$.userId'),
      json_extract_string(line, '$.actorId'), json_extract_string(line, '$.user_id')) AS user_id,
    CASE WHEN regexp_matches('/' || path, '/y=[0-9]+(/|$)') AND regexp_matches('/' || path, '/m=[0-9]+(/|$)') AND regexp_matches('/' || path, '/d=[0-9]+(/|$)')
      THEN try_cast(printf('%04d-%02d-%02d %02d:00:00', regexp_extract('/' || path, '/y=([0-9]+)', 1)::BIGINT, regexp_extract('/' || path, '/m=([0-9]+)', 1)::BIGINT,
        regexp_extract('/' || path, '/d=([0-9]+)', 1)::BIGINT, CASE WHEN regexp_matches('/' || path, '/h=') THEN try_cast(regexp_extract('/' || path, '/h=([^/]*)', 1) AS BIGINT) ELSE 0 END) AS TIMESTAMP) END AS hour
  FROM event_lines
  WHERE NOT regexp_full_match(line, '\s*') AND ends_with(trim(line), '}') AND starts_with(ltrim(line), '{') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
)
SELECT line_id, (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(trim(tt), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(regexp_replace(regexp_replace(trim(tt), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN regexp_replace(regexp_replace(trim(tt), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') ELSE regexp_replace(regexp_replace(trim(tt), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') || 'Z' END AS TIMESTAMPTZ) END) AT TIME ZONE 'UTC' AS event_time,
  coalesce(CASE WHEN regexp_matches('/' || path, '/eventType=') THEN regexp_extract('/' || path, '/eventType=([^/]*)', 1) END, '') AS event_type, user_id, CASE WHEN regexp_matches('/' || path, '/siteLuid=') THEN regexp_extract('/' || path, '/siteLuid=([^/]*)', 1) END AS site_luid,
  coalesce(strftime(hour, '%Y-%m-%dT%H:00:00Z'), '') AS snapshot_time, path
FROM raw
), members AS (
-- Users of the newest tenant_users pull, one row per user and site role.
WITH p AS (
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
SELECT * FROM memberships
), sites AS (
-- Sites of the newest tenant_sites pull, one row per site item, nested values as JSON text.
WITH p AS (
  SELECT body, regexp_extract(path, '(^|/)pulled=([^/]*)', 2) AS pull FROM lookup_pages
  WHERE regexp_matches(path, '(^|/)reference/tenant_sites/') AND regexp_matches(path, '(^|/)pulled=')
), newest AS (
  SELECT * FROM p WHERE pull = (SELECT max(pull) FROM p)
), items AS (
  SELECT pull, unnest(from_json(json_extract(body, '$.sites'), '["JSON"]')) AS it FROM newest
  WHERE json_valid(body) AND json_type(body, '$.sites') = 'ARRAY'
), sites AS (
  SELECT coalesce(nullif(json_extract_string(it, '$.siteUUID'), ''), nullif(json_extract_string(it, '$.siteLuid'), ''), '') AS site_luid,
    json_extract_string(it, '$.name') AS name, json_extract_string(it, '$.contentUrl') AS contentUrl, json_extract_string(it, '$.status') AS status,
    json_extract_string(it, '$.suspendedDateTime') AS suspendedDateTime, json_extract_string(it, '$.createDateTime') AS createDateTime,
    try_cast(trim(json_extract_string(it, '$.storageUsed')) AS BIGINT) AS storageUsed, try_cast(trim(json_extract_string(it, '$.storageQuota')) AS BIGINT) AS storageQuota,
    try_cast(trim(json_extract_string(it, '$.creatorCapacity')) AS BIGINT) AS creatorCapacity, try_cast(trim(json_extract_string(it, '$.explorerCapacity')) AS BIGINT) AS explorerCapacity,
    try_cast(trim(json_extract_string(it, '$.viewerCapacity')) AS BIGINT) AS viewerCapacity, CASE WHEN json_type(it, '$.tags') <> 'NULL' THEN json(it -> '$.tags')::VARCHAR END AS tags, CASE WHEN json_type(it, '$.instance') <> 'NULL' THEN json(it -> '$.instance')::VARCHAR END AS instance,
    regexp_replace(pull, 'T([0-9]{2})-([0-9]{2})-([0-9]{2})', 'T\1:\2:\3') AS snapshot_time
  FROM items
)
SELECT site_luid, name, contentUrl, status, suspendedDateTime, createDateTime, storageUsed, storageQuota, viewerCapacity, tags, instance, snapshot_time FROM sites
)
SELECT 'activity_users' AS join_name, count(*) AS left_rows, count(*) FILTER (WHERE NOT ok) AS keyless_rows,
  count(*) FILTER (WHERE ok AND n = 0) AS unmatched_rows, count(*) FILTER (WHERE n > 1) AS multiplied_rows,
  coalesce(sum(greatest(n, 1)), 0)::BIGINT AS joined_rows
FROM (SELECT coalesce(l.user_id, '') <> '' AS ok, CASE WHEN coalesce(l.user_id, '') <> '' THEN (SELECT count(*) FROM members r WHERE l.user_id = r.userLuid) ELSE 0 END AS n FROM activity l)
UNION ALL
SELECT 'activity_members' AS join_name, count(*) AS left_rows, count(*) FILTER (WHERE NOT ok) AS keyless_rows,
  count(*) FILTER (WHERE ok AND n = 0) AS unmatched_rows, count(*) FILTER (WHERE n > 1) AS multiplied_rows,
  coalesce(sum(greatest(n, 1)), 0)::BIGINT AS joined_rows
FROM (SELECT coalesce(l.user_id, '') <> '' AND coalesce(l.site_luid, '') <> '' AS ok, CASE WHEN coalesce(l.user_id, '') <> '' AND coalesce(l.site_luid, '') <> '' THEN (SELECT count(*) FROM members r WHERE l.user_id = r.userLuid AND l.site_luid = r.siteLuid) ELSE 0 END AS n FROM activity l)
UNION ALL
SELECT 'activity_sites' AS join_name, count(*) AS left_rows, count(*) FILTER (WHERE NOT ok) AS keyless_rows,
  count(*) FILTER (WHERE ok AND n = 0) AS unmatched_rows, count(*) FILTER (WHERE n > 1) AS multiplied_rows,
  coalesce(sum(greatest(n, 1)), 0)::BIGINT AS joined_rows
FROM (SELECT coalesce(l.site_luid, '') <> '' AS ok, CASE WHEN coalesce(l.site_luid, '') <> '' THEN (SELECT count(*) FROM sites r WHERE l.site_luid = r.site_luid) ELSE 0 END AS n FROM activity l)
UNION ALL
SELECT 'members_sites' AS join_name, count(*) AS left_rows, count(*) FILTER (WHERE NOT ok) AS keyless_rows,
  count(*) FILTER (WHERE ok AND n = 0) AS unmatched_rows, count(*) FILTER (WHERE n > 1) AS multiplied_rows,
  coalesce(sum(greatest(n, 1)), 0)::BIGINT AS joined_rows
FROM (SELECT coalesce(l.siteLuid, '') <> '' AS ok, CASE WHEN coalesce(l.siteLuid, '') <> '' THEN (SELECT count(*) FROM sites r WHERE l.siteLuid = r.site_luid) ELSE 0 END AS n FROM members l)
