-- Occurrences of each token over every row of text_lines.
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines WHERE line IS NOT NULL)
GROUP BY word
