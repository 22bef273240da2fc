-- Usable access log lines as typed requests in UTC, each once.
WITH trimmed AS (SELECT *, rtrim(line, ' ' || chr(13)) AS t, try_strptime(regexp_extract(line, '^[^\[]*\[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2})', 1), '%d/%b/%Y:%H:%M:%S') AS written FROM access_lines),
parts AS (
  SELECT *, regexp_extract(t, '(?s)^([^ ]+) ([^ ]+) ([^ ]+) \[[^ ]+ ([+-])([0-9]{2})([0-9]{2})\] "(.*)" ([0-9]{3}) (-|[+-]?[0-9]+)$',
                           ['host', 'ident', 'user', 'sign', 'hours', 'minutes', 'request', 'status', 'size']) AS p
  FROM trimmed WHERE written IS NOT NULL),
usable AS (
  SELECT * FROM parts WHERE p.host <> '' AND (p.size = '-' OR TRY_CAST(p.size AS INTEGER) IS NOT NULL)),
once AS (
  SELECT min(file) AS file, "offset", any_value(p) AS p, any_value(written) AS written
  FROM usable GROUP BY regexp_replace(file, '\.1$', ''), "offset", line)
SELECT file, "offset", p.host AS host, p.user AS user,
       written - (p.sign || '1')::INTEGER * to_minutes(60 * p.hours::INTEGER + p.minutes::INTEGER) AS requested_at,
       nullif(regexp_extract(p.request, '^([A-Z]+) .', 1), '') AS method,
       CASE WHEN regexp_matches(p.request, '^[A-Z]+ .')
            THEN regexp_replace(regexp_replace(p.request, '^[A-Z]+ ', ''), ' HTTP/[0-9.]+$', '') END AS path,
       p.status::INTEGER AS status, TRY_CAST(p.size AS BIGINT) AS bytes
FROM once
