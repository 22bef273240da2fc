-- Every (position, window member) pair with 0-based positions.
WITH seqs AS (SELECT row_number() OVER () AS rid, file, "offset", CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS items FROM item_lines WHERE line IS NOT NULL),
pos AS (SELECT rid, file, "offset", generate_subscripts(items, 1) AS i, unnest(items) AS item FROM seqs),
nx AS (SELECT *, lead(i) OVER (PARTITION BY rid, item ORDER BY i) AS nxt FROM pos),
win AS (SELECT a.file, a."offset", a.rid, a.i, a.item, b.i AS j, b.item AS neighbor FROM nx a JOIN pos b
        ON a.rid = b.rid AND b.i > a.i AND (a.nxt IS NULL OR b.i < a.nxt))
SELECT file, "offset", (i - 1)::INTEGER AS pos, item, (j - 1)::INTEGER AS neighbor_pos, neighbor FROM win
