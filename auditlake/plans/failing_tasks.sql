-- Tasks whose last run failed, from their runs in order of completion.
WITH raw AS (
  SELECT json_extract_string(line, '$.jobLuid') AS jobLuid,
    CASE WHEN json_type(line, '$.eventTime') = 'VARCHAR' THEN json_extract_string(line, '$.eventTime') END AS tt,
    json_extract_string(line, '$.eventState') AS eventState, json_extract_string(line, '$.notes') AS notes,
    json_extract_string(line, '$.jobType') AS jobType,
    json_extract_string(line, '$.siteLuid') AS siteLuid, try_cast(trim(json_extract_string(line, '$.taskId')) AS DOUBLE)::BIGINT AS taskId,
    regexp_matches('/' || path, '/eventType=background_job/') AS is_background
  FROM event_lines
  WHERE regexp_matches('/' || path, '/eventType=(background_job|bridge_job)/') AND NOT regexp_full_match(line, '\s*') AND ends_with(trim(line), '}') AND starts_with(ltrim(line), '{') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), ev AS (
  SELECT lower(jobLuid) AS job, (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(trim(tt), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(regexp_replace(regexp_replace(trim(tt), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN regexp_replace(regexp_replace(trim(tt), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') ELSE regexp_replace(regexp_replace(trim(tt), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') || 'Z' END AS TIMESTAMPTZ) END) AT TIME ZONE 'UTC' AS eventTime, eventState, lower(eventState) AS s,
    notes, jobType, siteLuid, CASE WHEN is_background THEN taskId END AS taskId FROM raw
), facts AS (
  SELECT job, max(jobType) AS job_type, max(siteLuid) AS site_luid, max(taskId) AS task_id, min(eventTime) AS created_at,
    max(eventTime) FILTER (WHERE s LIKE '%queued%') AS q,
    min(eventTime) FILTER (WHERE s LIKE '%started%') AS started_at,
    max(eventTime) FILTER (WHERE s LIKE '%succe%' OR s LIKE '%fail%' OR s LIKE '%cancel%') AS completed_at,
    max(eventState) FILTER (WHERE eventTime = last_t) AS last_state,
    max(notes) FILTER (WHERE eventTime = last_t AND s LIKE '%failed%') AS error_message
  FROM (SELECT *, max(eventTime) OVER (PARTITION BY job) AS last_t FROM ev)
  GROUP BY job
), timed AS (
  SELECT *, coalesce(q, created_at) AS queued_at, (SELECT max(eventTime) FROM ev) AS as_of FROM facts
), runs AS (
  SELECT task_id, job, completed_at, error_message, lower(last_state) LIKE '%failed%' AS failed
  FROM timed
  WHERE job IS NOT NULL AND completed_at IS NOT NULL AND task_id IS NOT NULL
    AND (lower(last_state) LIKE '%failed%' OR lower(last_state) LIKE '%succe%')
), counted AS (
  SELECT *, count(*) FILTER (WHERE NOT failed) OVER later AS later_successes,
    row_number() OVER (PARTITION BY task_id ORDER BY completed_at DESC, job DESC) AS back
  FROM runs
  WINDOW later AS (PARTITION BY task_id ORDER BY completed_at DESC, job DESC ROWS UNBOUNDED PRECEDING)
)
SELECT task_id, count(*) FILTER (WHERE later_successes = 0) AS failures,
  min(completed_at) FILTER (WHERE later_successes = 0) AS failing_since,
  max(completed_at) FILTER (WHERE NOT failed) AS last_success,
  max(error_message) FILTER (WHERE back = 1) AS error_message
FROM counted GROUP BY task_id HAVING bool_or(failed AND back = 1)
