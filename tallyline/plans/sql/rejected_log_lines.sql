-- Access lines that yield no measurement, with the reason.
SELECT file, "offset", line, reason FROM (
  SELECT file, "offset", line,
         CASE WHEN line IS NULL OR len(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) < 2 THEN 'too_few_fields'
              WHEN NOT (regexp_full_match((CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END)[-1], '[+-]?[0-9]+') AND TRY_CAST((CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END)[-1] AS INTEGER) IS NOT NULL) THEN 'not_an_integer'
         END AS reason
  FROM access_lines) WHERE reason IS NOT NULL
