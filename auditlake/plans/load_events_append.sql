-- Rows the second append run adds: job events past the stored increment mark of activity.background_jobs.
WITH t AS (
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
    json_extract_string(line, '$."eventState"') AS "eventState",
    CASE WHEN json_type(line, '$."jobId"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(line, '$."jobId"') AS BIGINT) WHEN json_type(line, '$."jobId"') = 'DOUBLE' THEN try_cast(trunc(json_extract(line, '$."jobId"')::DOUBLE) AS BIGINT) WHEN json_type(line, '$."jobId"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(line, '$."jobId"') = 'true' THEN 1 ELSE 0 END WHEN json_type(line, '$."jobId"') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$."jobId"'), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(json_extract_string(line, '$."jobId"')) AS BIGINT) END AS "jobId",
    json_extract_string(line, '$."jobLuid"') AS "jobLuid",
    json_extract_string(line, '$."jobType"') AS "jobType",
    CASE WHEN json_type(line, '$."duration"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(line, '$."duration"') AS BIGINT) WHEN json_type(line, '$."duration"') = 'DOUBLE' THEN try_cast(trunc(json_extract(line, '$."duration"')::DOUBLE) AS BIGINT) WHEN json_type(line, '$."duration"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(line, '$."duration"') = 'true' THEN 1 ELSE 0 END WHEN json_type(line, '$."duration"') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$."duration"'), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(json_extract_string(line, '$."duration"')) AS BIGINT) END AS "duration",
    json_extract_string(line, '$."notes"') AS "notes",
    json_extract_string(line, '$."objLuid"') AS "objLuid",
    json_extract_string(line, '$."objName"') AS "objName",
    json_extract_string(line, '$."objRepositoryUrl"') AS "objRepositoryUrl",
    json_extract_string(line, '$."objRevision"') AS "objRevision",
    json_extract_string(line, '$."objType"') AS "objType",
    json_extract_string(line, '$."siteName"') AS "siteName",
    json_extract_string(line, '$."args"') AS "args",
    CASE WHEN json_type(line, '$."eventInitiatedTime"') = 'VARCHAR' AND regexp_full_match(regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventInitiatedTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventInitiatedTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventInitiatedTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') ELSE regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventInitiatedTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS "eventInitiatedTime",
    CASE WHEN json_type(line, '$."isRunNow"') = 'BOOLEAN' THEN json_extract_string(line, '$."isRunNow"') = 'true' WHEN json_type(line, '$."isRunNow"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(line, '$."isRunNow"')::DOUBLE <> 0 WHEN json_type(line, '$."isRunNow"') = 'VARCHAR' AND lower(json_extract_string(line, '$."isRunNow"')) IN ('true', '1', 'yes') THEN true WHEN json_type(line, '$."isRunNow"') = 'VARCHAR' AND lower(json_extract_string(line, '$."isRunNow"')) IN ('false', '0', 'no') THEN false WHEN json_type(line, '$."isRunNow"') = 'OBJECT' THEN json_extract(line, '$."isRunNow"')::VARCHAR <> '{}' WHEN json_type(line, '$."isRunNow"') = 'ARRAY' THEN json_extract(line, '$."isRunNow"')::VARCHAR <> '[]' END AS "isRunNow",
    json_extract_string(line, '$."objOwnerLuid"') AS "objOwnerLuid",
    json_extract_string(line, '$."objOwnerName"') AS "objOwnerName",
    CASE WHEN json_type(line, '$."objSize"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(line, '$."objSize"') AS BIGINT) WHEN json_type(line, '$."objSize"') = 'DOUBLE' THEN try_cast(trunc(json_extract(line, '$."objSize"')::DOUBLE) AS BIGINT) WHEN json_type(line, '$."objSize"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(line, '$."objSize"') = 'true' THEN 1 ELSE 0 END WHEN json_type(line, '$."objSize"') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$."objSize"'), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(json_extract_string(line, '$."objSize"')) AS BIGINT) END AS "objSize",
    json_extract_string(line, '$."podName"') AS "podName",
    json_extract_string(line, '$."projectLuid"') AS "projectLuid",
    json_extract_string(line, '$."projectName"') AS "projectName",
    json_extract_string(line, '$."projectOwnerEmail"') AS "projectOwnerEmail",
    json_extract_string(line, '$."projectOwnerLuid"') AS "projectOwnerLuid",
    json_extract_string(line, '$."scheduleLuid"') AS "scheduleLuid",
    json_extract_string(line, '$."scheduleName"') AS "scheduleName",
    CASE WHEN json_type(line, '$."taskId"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(line, '$."taskId"') AS BIGINT) WHEN json_type(line, '$."taskId"') = 'DOUBLE' THEN try_cast(trunc(json_extract(line, '$."taskId"')::DOUBLE) AS BIGINT) WHEN json_type(line, '$."taskId"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(line, '$."taskId"') = 'true' THEN 1 ELSE 0 END WHEN json_type(line, '$."taskId"') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$."taskId"'), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(json_extract_string(line, '$."taskId"')) AS BIGINT) END AS "taskId",
    json_extract_string(line, '$."taskLuid"') AS "taskLuid",
    CASE WHEN json_type(line, '$."timeZone"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(line, '$."timeZone"') AS BIGINT) WHEN json_type(line, '$."timeZone"') = 'DOUBLE' THEN try_cast(trunc(json_extract(line, '$."timeZone"')::DOUBLE) AS BIGINT) WHEN json_type(line, '$."timeZone"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(line, '$."timeZone"') = 'true' THEN 1 ELSE 0 END WHEN json_type(line, '$."timeZone"') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$."timeZone"'), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(json_extract_string(line, '$."timeZone"')) AS BIGINT) END AS "timeZone",
    NULL::VARCHAR AS "bridgeClientComputerName",
    NULL::VARCHAR AS "bridgeClientDeviceLuid",
    NULL::VARCHAR AS "bridgeClientOwnerLuid",
    NULL::VARCHAR AS "bridgeClientOwnerName",
    NULL::VARCHAR AS "bridgeClientVersion",
    NULL::VARCHAR AS "poolId",
    NULL::VARCHAR AS "poolName"
  FROM event_lines
  WHERE regexp_matches('/' || path, '/eventType=background_job/') AND NOT regexp_full_match(line, '\s*') AND ends_with(trim(line), '}') AND starts_with(ltrim(line), '{') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
UNION ALL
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
    json_extract_string(line, '$."eventState"') AS "eventState",
    CASE WHEN json_type(line, '$."jobId"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(line, '$."jobId"') AS BIGINT) WHEN json_type(line, '$."jobId"') = 'DOUBLE' THEN try_cast(trunc(json_extract(line, '$."jobId"')::DOUBLE) AS BIGINT) WHEN json_type(line, '$."jobId"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(line, '$."jobId"') = 'true' THEN 1 ELSE 0 END WHEN json_type(line, '$."jobId"') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$."jobId"'), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(json_extract_string(line, '$."jobId"')) AS BIGINT) END AS "jobId",
    json_extract_string(line, '$."jobLuid"') AS "jobLuid",
    json_extract_string(line, '$."jobType"') AS "jobType",
    CASE WHEN json_type(line, '$."duration"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(line, '$."duration"') AS BIGINT) WHEN json_type(line, '$."duration"') = 'DOUBLE' THEN try_cast(trunc(json_extract(line, '$."duration"')::DOUBLE) AS BIGINT) WHEN json_type(line, '$."duration"') = 'BOOLEAN' THEN CASE WHEN json_extract_string(line, '$."duration"') = 'true' THEN 1 ELSE 0 END WHEN json_type(line, '$."duration"') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$."duration"'), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(json_extract_string(line, '$."duration"')) AS BIGINT) END AS "duration",
    json_extract_string(line, '$."notes"') AS "notes",
    json_extract_string(line, '$."objLuid"') AS "objLuid",
    json_extract_string(line, '$."objName"') AS "objName",
    json_extract_string(line, '$."objRepositoryUrl"') AS "objRepositoryUrl",
    json_extract_string(line, '$."objRevision"') AS "objRevision",
    json_extract_string(line, '$."objType"') AS "objType",
    json_extract_string(line, '$."siteName"') AS "siteName",
    NULL::VARCHAR AS "args",
    NULL::TIMESTAMP AS "eventInitiatedTime",
    NULL::BOOLEAN AS "isRunNow",
    NULL::VARCHAR AS "objOwnerLuid",
    NULL::VARCHAR AS "objOwnerName",
    NULL::BIGINT AS "objSize",
    NULL::VARCHAR AS "podName",
    NULL::VARCHAR AS "projectLuid",
    NULL::VARCHAR AS "projectName",
    NULL::VARCHAR AS "projectOwnerEmail",
    NULL::VARCHAR AS "projectOwnerLuid",
    NULL::VARCHAR AS "scheduleLuid",
    NULL::VARCHAR AS "scheduleName",
    NULL::BIGINT AS "taskId",
    NULL::VARCHAR AS "taskLuid",
    NULL::BIGINT AS "timeZone",
    json_extract_string(line, '$."bridgeClientComputerName"') AS "bridgeClientComputerName",
    json_extract_string(line, '$."bridgeClientDeviceLuid"') AS "bridgeClientDeviceLuid",
    json_extract_string(line, '$."bridgeClientOwnerLuid"') AS "bridgeClientOwnerLuid",
    json_extract_string(line, '$."bridgeClientOwnerName"') AS "bridgeClientOwnerName",
    json_extract_string(line, '$."bridgeClientVersion"') AS "bridgeClientVersion",
    json_extract_string(line, '$."poolId"') AS "poolId",
    json_extract_string(line, '$."poolName"') AS "poolName"
  FROM event_lines
  WHERE regexp_matches('/' || path, '/eventType=bridge_job/') AND NOT regexp_full_match(line, '\s*') AND ends_with(trim(line), '}') AND starts_with(ltrim(line), '{') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
)
, mark AS (
  SELECT CASE WHEN regexp_full_match(trim(v), '[+-]?[0-9]+') THEN
           CASE WHEN abs(trim(v)::BIGINT) > 1000000000000 THEN make_timestamp(trim(v)::BIGINT * 1000)
                ELSE make_timestamp(trim(v)::BIGINT * 1000000) END
         ELSE try_cast(v AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS m
  FROM (SELECT arg_max(mark_value, recorded_at) AS v FROM load_marks
        WHERE table_key = 'activity.background_jobs' AND mark_kind = 'increment_mark')
)
SELECT * FROM t WHERE eventTime > (SELECT m FROM mark)
