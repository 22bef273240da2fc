-- First and last field of every access line with two or more fields.
SELECT file, "offset", key, raw AS raw_value FROM (SELECT file, "offset", line, items, items[1] AS key, items[-1] AS raw FROM (SELECT *, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS items FROM access_lines WHERE line IS NOT NULL) WHERE len(items) >= 2)
