-- For every position, its window counted into a map.
WITH seqs AS (SELECT row_number() OVER () AS rid, file, "offset", CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS items FROM item_lines WHERE line IS NOT NULL),
pos AS (SELECT rid, file, "offset", generate_subscripts(items, 1) AS i, unnest(items) AS item FROM seqs),
nx AS (SELECT *, lead(i) OVER (PARTITION BY rid, item ORDER BY i) AS nxt FROM pos),
win AS (SELECT a.file, a."offset", a.rid, a.i, a.item, b.i AS j, b.item AS neighbor FROM nx a JOIN pos b
        ON a.rid = b.rid AND b.i > a.i AND (a.nxt IS NULL OR b.i < a.nxt))
SELECT p.file, p."offset", (p.i - 1)::INTEGER AS pos, p.item,
       CASE WHEN count(w.neighbor) = 0 THEN MAP {}::MAP(VARCHAR, BIGINT)
            ELSE map_from_entries(list({'k': w.neighbor, 'v': w.c}) FILTER (WHERE w.neighbor IS NOT NULL)) END AS stripe
FROM pos p LEFT JOIN (SELECT rid, i, neighbor, count(*)::BIGINT AS c FROM win GROUP BY rid, i, neighbor) w
  ON p.rid = w.rid AND p.i = w.i
GROUP BY p.rid, p.file, p."offset", p.i, p.item
