-- Per file of access_lines and error_lines, the number of rows with each outcome.
SELECT file, outcome, count(*)::BIGINT AS lines FROM (
  SELECT file,
         CASE WHEN line IS NULL OR len(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) < 2 THEN 'too_few_fields'
              WHEN regexp_full_match((CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END)[-1], '[+-]?[0-9]+') AND TRY_CAST((CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END)[-1] AS INTEGER) IS NOT NULL THEN 'valid'
              ELSE 'not_an_integer' END AS outcome
  FROM (SELECT file, line FROM access_lines UNION ALL SELECT file, line FROM error_lines))
GROUP BY file, outcome
