-- Events and distinct users per site, event type and UTC day over well-formed lines of site-scope files.
-- Time: the first present of eventTime, timestamp, created_at, read as ISO 8601 text with 'T'.
-- User: the first non-null of actorUserLuid, userId, actorId, user_id, as text.
WITH l AS (
  SELECT '/' || path AS p, line FROM event_lines
  WHERE regexp_matches('/' || path, '/siteLuid=')
    AND NOT regexp_full_match(line, '\s*')
    AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), k AS (
  SELECT p, line,
    CASE WHEN json_exists(line, '$.eventTime') THEN CASE WHEN json_type(line, '$.eventTime') = 'VARCHAR' THEN json_extract_string(line, '$.eventTime') END
         WHEN json_exists(line, '$.timestamp') THEN CASE WHEN json_type(line, '$.timestamp') = 'VARCHAR' THEN json_extract_string(line, '$.timestamp') END
         WHEN json_exists(line, '$.created_at') THEN CASE WHEN json_type(line, '$.created_at') = 'VARCHAR' THEN json_extract_string(line, '$.created_at') END
    END AS ttext,
    coalesce(json_extract_string(line, '$.actorUserLuid'), json_extract_string(line, '$.userId'),
             json_extract_string(line, '$.actorId'), json_extract_string(line, '$.user_id')) AS usr
  FROM l
), n AS (
  SELECT p, usr, regexp_replace(regexp_replace(trim(ttext), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') AS t FROM k
), ts AS (
  SELECT p, usr,
    CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?')
         THEN try_cast(CASE WHEN regexp_matches(t, '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN t ELSE t || 'Z' END AS TIMESTAMPTZ)
    END AS event_time
  FROM n
)
SELECT regexp_extract(p, '/siteLuid=([^/]*)', 1) AS site_luid,
       CASE WHEN regexp_matches(p, '/eventType=') THEN regexp_extract(p, '/eventType=([^/]*)', 1) END AS event_type,
       CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS events,
       count(DISTINCT usr) AS users
FROM ts WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
