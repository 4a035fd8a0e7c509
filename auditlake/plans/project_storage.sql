-- Workbooks and bytes in each project and in all projects nested in it.
WITH RECURSIVE records AS (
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
), items AS (
  SELECT entity_type, json_extract_string(record, '$.id') AS id, arg_max(site_luid, record_id) AS site_luid, arg_max(record, record_id) AS r
  FROM records WHERE entity_type IN ('projects', 'workbooks') AND json_extract_string(record, '$.id') IS NOT NULL GROUP BY ALL
), projects AS (
  SELECT id, site_luid, json_extract_string(r, '$.name') AS name, json_extract_string(r, '$.parentProjectId') AS parent FROM items WHERE entity_type = 'projects'
), books AS (
  SELECT json_extract_string(r, '$.projectId') AS project,
    CASE WHEN json_type(r, '$.sizeBytes') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN json_extract(r, '$.sizeBytes')::DOUBLE ELSE 0 END AS bytes
  FROM items WHERE entity_type = 'workbooks'
), places AS (
  SELECT id, id AS within FROM projects
  UNION
  SELECT places.id, parent AS within FROM places JOIN projects ON within = projects.id WHERE parent IN (SELECT id FROM projects)
)
SELECT p.id AS project_id, site_luid, name,
  (SELECT count(*) FROM books WHERE project = p.id) AS own_workbooks, (SELECT coalesce(sum(bytes), 0) FROM books WHERE project = p.id)::DOUBLE AS own_bytes,
  (SELECT count(*) FROM books JOIN places ON project = places.id WHERE within = p.id) AS total_workbooks,
  (SELECT coalesce(sum(bytes), 0) FROM books JOIN places ON project = places.id WHERE within = p.id)::DOUBLE AS total_bytes
FROM projects p
