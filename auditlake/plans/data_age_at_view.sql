-- Per workbook: the time between each view and the last successful refresh before it.
WITH raw AS (
  SELECT json_extract_string(line, '$.jobLuid') AS jobLuid,
    CASE WHEN json_type(line, '$.eventTime') = 'VARCHAR' THEN json_extract_string(line, '$.eventTime') END AS tt,
    json_extract_string(line, '$.eventState') AS eventState, json_extract_string(line, '$.notes') AS notes,
    json_extract_string(line, '$.jobType') AS jobType,
    json_extract_string(line, '$.objLuid') AS objLuid, json_extract_string(line, '$.siteLuid') AS siteLuid, try_cast(trim(json_extract_string(line, '$.taskId')) AS DOUBLE)::BIGINT AS taskId,
    regexp_matches('/' || path, '/eventType=background_job/') AS is_background
  FROM event_lines
  WHERE regexp_matches('/' || path, '/eventType=(background_job|bridge_job)/') AND NOT regexp_full_match(line, '\s*') AND ends_with(trim(line), '}') AND starts_with(ltrim(line), '{') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), ev AS (
  SELECT lower(jobLuid) AS job, (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(trim(tt), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(regexp_replace(regexp_replace(trim(tt), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN regexp_replace(regexp_replace(trim(tt), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') ELSE regexp_replace(regexp_replace(trim(tt), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') || 'Z' END AS TIMESTAMPTZ) END) AT TIME ZONE 'UTC' AS eventTime, eventState, lower(eventState) AS s,
    notes, jobType, objLuid, siteLuid, CASE WHEN is_background THEN taskId END AS taskId FROM raw
), facts AS (
  SELECT job, max(lower(objLuid)) AS item_luid, bool_or(jobType IN ('RefreshExtracts', 'CreateExtracts', 'ExtractServiceFullRefreshExtractTask')) AS refreshes, max(jobType) AS job_type, max(siteLuid) AS site_luid, max(taskId) AS task_id, min(eventTime) AS created_at,
    max(eventTime) FILTER (WHERE s LIKE '%queued%') AS q,
    min(eventTime) FILTER (WHERE s LIKE '%started%') AS started_at,
    max(eventTime) FILTER (WHERE s LIKE '%succe%' OR s LIKE '%fail%' OR s LIKE '%cancel%') AS completed_at,
    max(eventState) FILTER (WHERE eventTime = last_t) AS last_state,
    max(notes) FILTER (WHERE eventTime = last_t AND s LIKE '%failed%') AS error_message
  FROM (SELECT *, max(eventTime) OVER (PARTITION BY job) AS last_t FROM ev)
  GROUP BY job
), timed AS (
  SELECT *, coalesce(q, created_at) AS queued_at, (SELECT max(eventTime) FROM ev) AS as_of FROM facts
), views AS (
-- vizql_http_request events unified into the 31-column typed request table.
  SELECT
    CASE WHEN json_type(line, '$."eventTime"') = 'VARCHAR' AND regexp_full_match(regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') ELSE regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS "eventTime",
    CASE WHEN json_type(line, '$."eventProcessedTime"') = 'VARCHAR' AND regexp_full_match(regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventProcessedTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventProcessedTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventProcessedTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') ELSE regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventProcessedTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS "eventProcessedTime",
    regexp_extract('/' || path, '/eventType=([^/]*)', 1) AS "eventType",
    CASE WHEN json_type(line, '$."actorUserId"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(line, '$."actorUserId"') AS BIGINT) WHEN json_type(line, '$."actorUserId"') = 'DOUBLE' THEN try_cast(trunc(json_extract(line, '$."actorUserId"')::DOUBLE) AS BIGINT) WHEN json_type(line, '$."actorUserId"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(line, '$."actorUserId"') = 'true' THEN 1 ELSE 0 END WHEN json_type(line, '$."actorUserId"') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$."actorUserId"'), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(json_extract_string(line, '$."actorUserId"')) AS BIGINT) END AS "actorUserId",
    json_extract_string(line, '$."actorUserLuid"') AS "actorUserLuid",
    json_extract_string(line, '$."eventOutcome"') AS "eventOutcome",
    json_extract_string(line, '$."eventOutcomeReason"') AS "eventOutcomeReason",
    CASE WHEN json_type(line, '$."initiatingUserId"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(line, '$."initiatingUserId"') AS BIGINT) WHEN json_type(line, '$."initiatingUserId"') = 'DOUBLE' THEN try_cast(trunc(json_extract(line, '$."initiatingUserId"')::DOUBLE) AS BIGINT) WHEN json_type(line, '$."initiatingUserId"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(line, '$."initiatingUserId"') = 'true' THEN 1 ELSE 0 END WHEN json_type(line, '$."initiatingUserId"') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$."initiatingUserId"'), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(json_extract_string(line, '$."initiatingUserId"')) AS BIGINT) END AS "initiatingUserId",
    json_extract_string(line, '$."initiatingUserLuid"') AS "initiatingUserLuid",
    json_extract_string(line, '$."licensingRoleName"') AS "licensingRoleName",
    json_extract_string(line, '$."siteLuid"') AS "siteLuid",
    CASE WHEN json_type(line, '$."siteRoleId"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(line, '$."siteRoleId"') AS BIGINT) WHEN json_type(line, '$."siteRoleId"') = 'DOUBLE' THEN try_cast(trunc(json_extract(line, '$."siteRoleId"')::DOUBLE) AS BIGINT) WHEN json_type(line, '$."siteRoleId"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(line, '$."siteRoleId"') = 'true' THEN 1 ELSE 0 END WHEN json_type(line, '$."siteRoleId"') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$."siteRoleId"'), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(json_extract_string(line, '$."siteRoleId"')) AS BIGINT) END AS "siteRoleId",
    CASE WHEN json_type(line, '$."systemAdminLevel"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(line, '$."systemAdminLevel"') AS BIGINT) WHEN json_type(line, '$."systemAdminLevel"') = 'DOUBLE' THEN try_cast(trunc(json_extract(line, '$."systemAdminLevel"')::DOUBLE) AS BIGINT) WHEN json_type(line, '$."systemAdminLevel"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(line, '$."systemAdminLevel"') = 'true' THEN 1 ELSE 0 END WHEN json_type(line, '$."systemAdminLevel"') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$."systemAdminLevel"'), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(json_extract_string(line, '$."systemAdminLevel"')) AS BIGINT) END AS "systemAdminLevel",
    CASE WHEN json_type(line, '$."duration"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(line, '$."duration"') AS BIGINT) WHEN json_type(line, '$."duration"') = 'DOUBLE' THEN try_cast(trunc(json_extract(line, '$."duration"')::DOUBLE) AS BIGINT) WHEN json_type(line, '$."duration"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(line, '$."duration"') = 'true' THEN 1 ELSE 0 END WHEN json_type(line, '$."duration"') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$."duration"'), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(json_extract_string(line, '$."duration"')) AS BIGINT) END AS "duration",
    json_extract_string(line, '$."endpointName"') AS "endpointName",
    json_extract_string(line, '$."ipAddress"') AS "ipAddress",
    json_extract_string(line, '$."method"') AS "method",
    json_extract_string(line, '$."referrer"') AS "referrer",
    json_extract_string(line, '$."requestId"') AS "requestId",
    json_extract_string(line, '$."requestUri"') AS "requestUri",
    json_extract_string(line, '$."sessionId"') AS "sessionId",
    json_extract_string(line, '$."siteName"') AS "siteName",
    json_extract_string(line, '$."siteUri"') AS "siteUri",
    json_extract_string(line, '$."userAgent"') AS "userAgent",
    json_extract_string(line, '$."viewLuid"') AS "viewLuid",
    json_extract_string(line, '$."viewName"') AS "viewName",
    json_extract_string(line, '$."viewRepoUrl"') AS "viewRepoUrl",
    json_extract_string(line, '$."vizqlSessionId"') AS "vizqlSessionId",
    json_extract_string(line, '$."workbookLuid"') AS "workbookLuid",
    json_extract_string(line, '$."workbookName"') AS "workbookName",
    CASE WHEN json_type(line, '$."workbookRevision"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(line, '$."workbookRevision"') AS BIGINT) WHEN json_type(line, '$."workbookRevision"') = 'DOUBLE' THEN try_cast(trunc(json_extract(line, '$."workbookRevision"')::DOUBLE) AS BIGINT) WHEN json_type(line, '$."workbookRevision"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(line, '$."workbookRevision"') = 'true' THEN 1 ELSE 0 END WHEN json_type(line, '$."workbookRevision"') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$."workbookRevision"'), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(json_extract_string(line, '$."workbookRevision"')) AS BIGINT) END AS "workbookRevision"
  FROM event_lines
  WHERE regexp_matches('/' || path, '/eventType=vizql_http_request/') AND NOT regexp_full_match(line, '\s*') AND ends_with(trim(line), '}') AND starts_with(ltrim(line), '{') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), refreshes AS (
  SELECT item_luid, completed_at FROM timed
  WHERE job IS NOT NULL AND item_luid IS NOT NULL AND completed_at IS NOT NULL AND refreshes
    AND lower(last_state) LIKE '%succe%' AND lower(last_state) NOT LIKE '%failed%'
), ages AS (
  SELECT lower(workbookLuid) AS workbook_luid, epoch_us(eventTime) - epoch_us((
    SELECT max(completed_at) FROM refreshes WHERE item_luid = lower(workbookLuid) AND completed_at <= eventTime)) AS age
  FROM views WHERE eventTime IS NOT NULL AND workbookLuid IS NOT NULL
)
SELECT workbook_luid, count(*) AS views, count(*) FILTER (WHERE age IS NULL) AS unrefreshed_views,
  avg(age) / 1e6 AS mean_age_s, max(age) / 1e6 AS max_age_s
FROM ages GROUP BY workbook_luid
