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
