-- Occurrences of each token within each file of text_lines.
SELECT file, word, count(*)::BIGINT AS cnt
FROM (SELECT file, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines WHERE line IS NOT NULL)
GROUP BY file, word
