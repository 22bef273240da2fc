-- Items all of whose windows are empty, with their number of positions.
WITH seqs AS (SELECT row_number() OVER () AS rid, NULL AS grp, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS items FROM item_lines WHERE line IS NOT NULL),
pos AS (SELECT rid, grp, generate_subscripts(items, 1) AS i, unnest(items) AS item FROM seqs),
nx AS (SELECT *, lead(i) OVER (PARTITION BY rid, item ORDER BY i) AS nxt FROM pos),
win AS (SELECT a.grp, a.rid, a.i, a.item, b.i AS j, b.item AS neighbor FROM nx a JOIN pos b
        ON a.rid = b.rid AND b.i > a.i AND (a.nxt IS NULL OR b.i < a.nxt)),
counts AS (SELECT grp, item, neighbor, count(*)::BIGINT AS cnt FROM win GROUP BY grp, item, neighbor)
SELECT item, count(*)::BIGINT AS occurrences FROM pos GROUP BY item HAVING item NOT IN (SELECT item FROM counts)
