-- Distinct event and entity types of landed files, with file counts.
SELECT regexp_extract('/' || path, '/(eventType|entityType)=([^/]*)', 1) AS type_key,
       regexp_extract('/' || path, '/(eventType|entityType)=([^/]*)', 2) AS type,
       count(*) AS files
FROM landed_files
WHERE regexp_matches('/' || path, '/(eventType|entityType)=')
GROUP BY 1, 2
ORDER BY 1, 2
