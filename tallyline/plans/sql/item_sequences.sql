-- Each non-null item line split at single spaces, trailing empty fields dropped.
SELECT file, "offset", CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS items FROM item_lines WHERE line IS NOT NULL
