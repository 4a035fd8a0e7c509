-- Per job event: job key, null flags for object id and name, and the first-match state class.
WITH ev AS (
  SELECT
    CASE WHEN json_type(line, '$."eventTime"') = 'VARCHAR' AND regexp_full_match(regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1'), '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') ELSE regexp_replace(regexp_replace(trim(json_extract_string(line, '$."eventTime"')), '(\.[0-9]{6})[0-9]+', '\1'), ',([0-9])', '.\1') || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS eventTime,
    json_extract_string(line, '$."jobLuid"') AS jobLuid,
    json_extract_string(line, '$."eventState"') AS eventState,
    json_extract_string(line, '$."jobType"') AS jobType,
    json_extract_string(line, '$."objLuid"') AS objLuid,
    json_extract_string(line, '$."objName"') AS objName,
    json_extract_string(line, '$."objType"') AS objType,
    json_extract_string(line, '$."args"') AS args,
    json_extract_string(line, '$."notes"') AS notes,
    json_extract_string(line, '$."objOwnerName"') AS objOwnerName,
    json_extract_string(line, '$."objOwnerLuid"') AS objOwnerLuid,
    json_extract_string(line, '$."objRepositoryUrl"') AS objRepositoryUrl,
    json_extract_string(line, '$."projectName"') AS projectName,
    json_extract_string(line, '$."projectLuid"') AS projectLuid,
    json_extract_string(line, '$."projectOwnerLuid"') AS projectOwnerLuid
  FROM event_lines
  WHERE regexp_matches('/' || path, '/eventType=(background_job|bridge_job)/') AND NOT regexp_full_match(line, '\s*') AND ends_with(trim(line), '}') AND starts_with(ltrim(line), '{') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), imp AS (
  SELECT *, lower(jobLuid) AS job, lower(eventState) AS s,
    CASE WHEN objType IS NULL AND args IS NOT NULL AND jobType IN ('CreateExtracts', 'EncryptExtracts', 'EnqueueDataAlerts', 'MaterializeViews', 'RefreshExtracts')
         THEN split_part(replace(args, '[', ''), ',', 1) END AS imputed_type,
    CASE WHEN objName IS NULL AND args IS NOT NULL AND jobType IN ('CreateExtracts', 'EncryptExtracts', 'EnqueueDataAlerts', 'MaterializeViews', 'RefreshExtracts')
         THEN split_part(replace(args, '[', ''), ',', 3)
         WHEN objName IS NULL AND args IS NOT NULL AND jobType = 'ExtractServiceFullRefreshExtractTask'
         THEN split_part(replace(args, '[', ''), ',', 2) END AS imputed_name
  FROM ev
)
SELECT jobLuid, eventTime, eventState, job, objLuid IS NULL AS obj_luid_is_null, objName IS NULL AS obj_name_is_null,
  CASE WHEN s LIKE '%failed%' THEN 'Failed' WHEN s LIKE '%success%' THEN 'Success' WHEN s LIKE '%queued%' THEN 'Queued'
       WHEN s LIKE '%promoted%' THEN 'Promoted' WHEN s LIKE '%started%' THEN 'Started' ELSE 'Unknown' END AS state_class
FROM imp
