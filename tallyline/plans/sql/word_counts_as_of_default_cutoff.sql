-- Token counts over files that arrived by 2026-03-15 00:00:00.
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT file, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines WHERE line IS NOT NULL) t
WHERE file IN (SELECT file FROM source_files WHERE arrived_at <= TIMESTAMP '2026-03-15 00:00:00')
GROUP BY word
