-- Each error that names a client, beside the client's last request on that server.
WITH errors AS (
  SELECT DISTINCT file, "offset", m.origin AS server, regexp_extract(line, '\[client ([^\]]*)\]', 1) AS client, try_strptime(regexp_extract(line, '^\[[A-Za-z]{3} ([A-Z][a-z]{2} [ 0-9][0-9] [0-9:]{8} [0-9]{4})\]', 1), '%b %d %H:%M:%S %Y') AS error_at
  FROM error_lines JOIN source_files m USING (file) WHERE regexp_matches(line, '\[client [^\]]*\]')),
requests AS (
  SELECT DISTINCT file, "offset", line, m.origin AS server, split_part(line, ' ', 1) AS client, try_strptime(regexp_extract(line, '^[^\[]*\[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2})', 1), '%d/%b/%Y:%H:%M:%S') AS requested_at
  FROM access_lines JOIN source_files m USING (file))
SELECT e.file, e."offset", e.server, e.client, e.error_at, r.requested_at, r.line AS request
FROM errors e LEFT JOIN requests r ON r.server = e.server AND r.client = e.client AND r.requested_at <= e.error_at
WHERE e.error_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.file, e."offset" ORDER BY r.requested_at DESC NULLS LAST, r.file DESC, r."offset" DESC) = 1
