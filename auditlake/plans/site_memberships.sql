-- Memberships left-joined to sites on the exact site id.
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
SELECT m.userLuid, m.siteLuid, m.siteRole, s.name AS site_name, s.contentUrl AS content_url, s.status AS site_status
FROM memberships m LEFT JOIN sites s ON m.siteLuid = s.site_luid AND m.siteLuid <> ''
