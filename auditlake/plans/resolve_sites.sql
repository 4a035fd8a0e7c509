-- The request ['all', 'site03', 'nosuchsite', 'site13'] resolved against the newest site list.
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
, req(request) AS (VALUES ('site03'), ('nosuchsite'), ('site13')
), base AS (
  SELECT DISTINCT site_luid, contentUrl, CASE WHEN (suspendedDateTime IS NULL OR suspendedDateTime = '') AND (status IS NULL OR lower(trim(status)) IN ('', 'active', 'unknown')) THEN 'selected' ELSE 'inactive' END AS outcome FROM sites
), matched AS (
  SELECT DISTINCT r.request, b.site_luid, b.outcome FROM req r JOIN base b ON r.request = b.site_luid OR r.request = b.contentUrl
)
SELECT * FROM matched
UNION ALL SELECT request, NULL, 'unknown' FROM req WHERE request NOT IN (SELECT request FROM matched)
UNION ALL SELECT DISTINCT 'all', site_luid, outcome FROM base WHERE site_luid NOT IN (SELECT site_luid FROM matched)
