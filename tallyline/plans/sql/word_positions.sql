-- Where each word stands among the words of each file.
WITH lines AS (SELECT DISTINCT file, "offset", line FROM text_lines WHERE line IS NOT NULL),
words AS (SELECT file, "offset", regexp_extract_all(line, '[^ \t\n\r\f]+') AS words FROM lines),
tokens AS (SELECT file, "offset", generate_subscripts(words, 1) AS i, unnest(words) AS word FROM words),
numbered AS (SELECT *, row_number() OVER (PARTITION BY file ORDER BY "offset", i) - 1 AS position FROM tokens)
SELECT word, file, list(position ORDER BY position)::BIGINT[] AS positions FROM numbered GROUP BY word, file
