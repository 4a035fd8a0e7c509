-- Per job: queued, execution and total seconds, open ends measured to the last event of the source.
WITH raw AS (
  SELECT json_extract_string(line, '$.jobLuid') AS jobLuid,
    CASE WHEN json_type(line, '$.eventTime') = 'VARCHAR' THEN json_extract_string(line, '$.eventTime') END AS tt,
    json_extract_string(line, '$.eventState') AS eventState, json_extract_string(line, '$.notes') AS notes,
    json_extract_string(line, '$.jobType') AS jobType
  FROM event_lines
  WHERE regexp_matches('/' || path, '/eventType=(background_job|bridge_job)/') AND NOT regexp_full_match(line, '\s*') AND ends_with(trim(line), '}') AND starts_with(ltrim(line), '{') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), ev AS (
  SELECT lower(jobLuid) AS job, (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(trim(tt), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(regexp_replace(regexp_replace(trim(tt), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN regexp_replace(regexp_replace(trim(tt), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') ELSE regexp_replace(regexp_replace(trim(tt), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') || 'Z' END AS TIMESTAMPTZ) END) AT TIME ZONE 'UTC' AS eventTime, eventState, lower(eventState) AS s,
    notes, jobType FROM raw
), facts AS (
  SELECT job, max(jobType) AS job_type, min(eventTime) AS created_at,
    max(eventTime) FILTER (WHERE s LIKE '%queued%') AS q,
    min(eventTime) FILTER (WHERE s LIKE '%started%') AS started_at,
    max(eventTime) FILTER (WHERE s LIKE '%succe%' OR s LIKE '%fail%' OR s LIKE '%cancel%') AS completed_at,
    max(eventState) FILTER (WHERE eventTime = last_t) AS last_state,
    max(notes) FILTER (WHERE eventTime = last_t AND s LIKE '%failed%') AS error_message
  FROM (SELECT *, max(eventTime) OVER (PARTITION BY job) AS last_t FROM ev)
  GROUP BY job
), timed AS (
  SELECT *, coalesce(q, created_at) AS queued_at, (SELECT max(eventTime) FROM ev) AS as_of FROM facts
)
SELECT job,
  coalesce(floor(epoch(coalesce(started_at, as_of)))::BIGINT - floor(epoch(queued_at))::BIGINT, 0) AS queued_s,
  coalesce(floor(epoch(coalesce(completed_at, as_of)))::BIGINT - floor(epoch(started_at))::BIGINT, 0) AS execution_s,
  floor(epoch(coalesce(completed_at, as_of)))::BIGINT - floor(epoch(created_at))::BIGINT AS total_s,
  (floor(epoch(coalesce(completed_at, as_of)))::BIGINT - floor(epoch(created_at))::BIGINT) / 86400.0 AS total_d
FROM timed
