-- Each discovered event type with whether a declared mapping reads it, and the sorted mapping names.
WITH d AS (
  SELECT DISTINCT regexp_extract('/' || path, '/eventType=([^/]*)', 1) AS event_type
  FROM landed_files WHERE regexp_matches('/' || path, '/eventType=')
), m AS (
  SELECT input_type AS event_type, list_sort(list(DISTINCT mapping)) AS mappings FROM field_mappings GROUP BY 1
)
SELECT d.event_type, m.mappings IS NOT NULL AS covered, coalesce(m.mappings, []::VARCHAR[]) AS mappings
FROM d LEFT JOIN m USING (event_type)
