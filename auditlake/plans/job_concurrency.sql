-- Per site and day: the most jobs that ran at once, when first, and the job time spent.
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
  SELECT site_luid, started_at AS a, coalesce(completed_at, as_of) AS b FROM timed
  WHERE job IS NOT NULL AND started_at < coalesce(completed_at, as_of)
), parts AS (
  SELECT site_luid, d::DATE AS day, greatest(a, d) AS a, least(b, d + INTERVAL 1 DAY) AS b
  FROM (SELECT *, unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d FROM runs)
), moments AS (
  SELECT p.site_luid, p.day, p.a AS moment, count(*) AS jobs
  FROM (SELECT DISTINCT site_luid, day, a FROM parts) p
  JOIN parts q ON p.site_luid IS NOT DISTINCT FROM q.site_luid AND p.day = q.day AND q.a <= p.a AND p.a < q.b
  GROUP BY ALL
), peak AS (
  SELECT site_luid, day, max(jobs) AS peak_jobs, arg_max(moment, ROW(jobs, -epoch_us(moment))) AS peak_at FROM moments GROUP BY ALL
), spent AS (
  SELECT site_luid, day, sum(epoch_us(b) - epoch_us(a)) / 1e6 AS job_seconds FROM parts GROUP BY ALL
)
SELECT peak.site_luid, peak.day, peak_jobs, peak_at, job_seconds
FROM peak JOIN spent ON peak.site_luid IS NOT DISTINCT FROM spent.site_luid AND peak.day = spent.day
