-- Truncated mean per access log file and client host.
SELECT file, key, (sum(value)::BIGINT // count(*))::BIGINT AS mean FROM (SELECT file, key, TRY_CAST(raw AS INTEGER)::BIGINT AS value FROM (SELECT file, "offset", line, items, items[1] AS key, items[-1] AS raw FROM (SELECT *, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS items FROM access_lines WHERE line IS NOT NULL) WHERE len(items) >= 2) WHERE regexp_full_match(raw, '[+-]?[0-9]+') AND TRY_CAST(raw AS INTEGER) IS NOT NULL) GROUP BY file, key
