-- Every token with its 0-based place in its line.
SELECT file, "offset", (generate_subscripts(toks, 1) - 1)::INTEGER AS pos, unnest(toks) AS word
FROM (SELECT file, "offset", regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM text_lines WHERE line IS NOT NULL)
