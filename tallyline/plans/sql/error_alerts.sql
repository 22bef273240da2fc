-- Ten minutes in which a server logged five serious errors or more, each error once.
WITH serious AS (
  SELECT DISTINCT m.origin AS server, regexp_replace(file, '\.1$', '') AS delivered, "offset", line, try_strptime(regexp_extract(line, '^\[[A-Za-z]{3} ([A-Z][a-z]{2} [ 0-9][0-9] [0-9:]{8} [0-9]{4})\]', 1), '%b %d %H:%M:%S %Y') AS logged_at
  FROM error_lines JOIN source_files m USING (file) WHERE regexp_matches(line, '^\[[^\]]*\] \[(error|crit|alert|emerg)\]')),
windows AS (
  SELECT server, unnest([time_bucket(INTERVAL 5 MINUTE, logged_at), time_bucket(INTERVAL 5 MINUTE, logged_at) - INTERVAL 5 MINUTE]) AS window_start
  FROM serious WHERE logged_at IS NOT NULL)
SELECT server, window_start, count(*)::BIGINT AS errors FROM windows GROUP BY server, window_start HAVING count(*) >= 5
