-- Current increment mark per table, parsed: ISO text, or integer epoch seconds (milliseconds above 1e12).
WITH latest AS (
  SELECT table_key, arg_max(mark_value, recorded_at) AS mark_value
  FROM load_marks WHERE mark_kind = 'increment_mark' GROUP BY table_key
), parsed AS (
  SELECT table_key, mark_value,
    CASE WHEN regexp_full_match(trim(mark_value), '[+-]?[0-9]+') THEN
           CASE WHEN abs(trim(mark_value)::BIGINT) > 1000000000000 THEN make_timestamp(trim(mark_value)::BIGINT * 1000)
                ELSE make_timestamp(trim(mark_value)::BIGINT * 1000000) END
         WHEN regexp_full_match(trim(mark_value), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
           THEN try_cast(CASE WHEN regexp_matches(trim(mark_value), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN trim(mark_value)
                              ELSE trim(mark_value) || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END AS mark_ts
  FROM latest
)
SELECT table_key, mark_value, mark_ts, mark_ts IS NULL AS first_run FROM parsed
