-- Hosts of two-field lines none of which has a valid last field.
SELECT key, count(*)::BIGINT AS lines FROM (SELECT file, "offset", line, items, items[1] AS key, items[-1] AS raw FROM (SELECT *, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS items FROM access_lines WHERE line IS NOT NULL) WHERE len(items) >= 2) GROUP BY key
HAVING NOT bool_or(coalesce(regexp_full_match(raw, '[+-]?[0-9]+') AND TRY_CAST(raw AS INTEGER) IS NOT NULL, false))
