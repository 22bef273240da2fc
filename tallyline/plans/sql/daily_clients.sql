-- Distinct, new and recent clients per day, by looking back from every day.
WITH active AS (SELECT DISTINCT try_strptime(regexp_extract(line, '^[^\[]*\[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2})', 1), '%d/%b/%Y:%H:%M:%S')::DATE AS day, split_part(line, ' ', 1) AS client FROM access_lines),
seen AS (SELECT client, min(day) AS first_day FROM active GROUP BY client),
days AS (SELECT DISTINCT day FROM active WHERE day IS NOT NULL)
SELECT d.day,
       count(DISTINCT a.client) FILTER (a.day = d.day)::BIGINT AS clients,
       count(DISTINCT a.client) FILTER (s.first_day = d.day)::BIGINT AS new_clients,
       count(DISTINCT a.client) FILTER (a.day > d.day - 7)::BIGINT AS clients_7d,
       count(DISTINCT a.client)::BIGINT AS clients_28d
FROM days d JOIN active a ON a.day BETWEEN d.day - 27 AND d.day JOIN seen s USING (client)
GROUP BY d.day
