-- Token counts per collection named by the manifest; unlisted files are left out.
SELECT m.origin AS collection, word, count(*)::BIGINT AS cnt
FROM (SELECT file, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines WHERE line IS NOT NULL) t
JOIN source_files m USING (file)
GROUP BY m.origin, word
