-- Requests, clients and response sizes per server and day, with subtotals.
WITH requests AS (
  SELECT m.origin AS server, try_strptime(regexp_extract(line, '^[^\[]*\[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2})', 1), '%d/%b/%Y:%H:%M:%S')::DATE AS day, string_split(rtrim(line, ' '), ' ') AS fields
  FROM access_lines JOIN source_files m USING (file)),
typed AS (
  SELECT server, day, fields[1] AS client,
         CASE WHEN regexp_full_match(fields[-1], '[+-]?[0-9]+') THEN TRY_CAST(fields[-1] AS INTEGER) END AS size
  FROM requests WHERE day IS NOT NULL)
SELECT server, day, count(*)::BIGINT AS requests, count(DISTINCT client)::BIGINT AS clients,
       coalesce(sum(size), 0)::BIGINT AS bytes,
       quantile_disc(size, 0.5)::BIGINT AS median_bytes, quantile_disc(size, 0.95)::BIGINT AS p95_bytes
FROM typed GROUP BY CUBE (server, day)
