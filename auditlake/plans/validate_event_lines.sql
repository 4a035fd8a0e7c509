-- Every non-blank line that is not one JSON object, and one row per file holding such a line.
WITH bad AS (
  SELECT path, line_no FROM event_lines
  WHERE NOT regexp_full_match(line, '\s*')
    AND NOT (ends_with(trim(line), '}') AND starts_with(ltrim(line), '{') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)
)
SELECT path, line_no, 'malformed' AS reason FROM bad
UNION ALL
SELECT DISTINCT path, NULL::INTEGER, 'file_failed' FROM bad
