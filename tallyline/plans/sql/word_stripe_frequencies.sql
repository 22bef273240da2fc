-- Per word, its following-word shares as a map; empty for items whose windows are all empty.
WITH seqs AS (SELECT row_number() OVER () AS rid, NULL AS grp, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS items FROM text_lines WHERE line IS NOT NULL),
pos AS (SELECT rid, grp, generate_subscripts(items, 1) AS i, unnest(items) AS item FROM seqs),
nx AS (SELECT *, lead(i) OVER (PARTITION BY rid, item ORDER BY i) AS nxt FROM pos),
win AS (SELECT a.grp, a.rid, a.i, a.item, b.i AS j, b.item AS neighbor FROM nx a JOIN pos b
        ON a.rid = b.rid AND b.i > a.i AND (a.nxt IS NULL OR b.i < a.nxt)),
counts AS (SELECT grp, item, neighbor, count(*)::BIGINT AS cnt FROM win GROUP BY grp, item, neighbor)
,
present AS (SELECT DISTINCT item FROM pos),
freq AS (SELECT item, neighbor, cnt::DOUBLE / sum(cnt) OVER (PARTITION BY item) AS f FROM counts)
SELECT p.item, CASE WHEN count(c.neighbor) = 0 THEN MAP {}::MAP(VARCHAR, DOUBLE)
                    ELSE map_from_entries(list({'k': c.neighbor, 'v': c.f}) FILTER (WHERE c.neighbor IS NOT NULL)) END AS stripe
FROM present p LEFT JOIN freq c USING (item) GROUP BY p.item
