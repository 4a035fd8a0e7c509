-- Per manifest entity: load when the snapshot time is strictly newer than the stored mark, with rows written.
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
, manifest AS (
  SELECT entity_type, strftime(max(hour), '%Y-%m-%dT%H:00:00Z') AS manifest_time FROM sel GROUP BY entity_type
), marks AS (
  SELECT table_key, arg_max(mark_value, recorded_at) AS stored_mark FROM load_marks WHERE mark_kind = 'snapshot_time' GROUP BY table_key
), plan AS (
  SELECT 'entity.' || m.entity_type AS table_key, m.entity_type, m.manifest_time, k.stored_mark,
    k.stored_mark IS NULL OR try_cast(k.stored_mark AS TIMESTAMPTZ) IS NULL OR m.manifest_time IS NULL
      OR try_cast(m.manifest_time AS TIMESTAMPTZ) > try_cast(k.stored_mark AS TIMESTAMPTZ) AS loaded
  FROM manifest m LEFT JOIN marks k ON k.table_key = 'entity.' || m.entity_type
)
SELECT table_key, manifest_time, stored_mark, CASE WHEN loaded THEN 'loaded' ELSE 'skipped' END AS action,
  CASE WHEN loaded THEN (SELECT count(*) FROM ent WHERE ent.entity_type = plan.entity_type) ELSE 0 END AS rows_written,
  CASE WHEN loaded THEN manifest_time ELSE stored_mark END AS new_mark
FROM plan
