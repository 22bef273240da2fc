-- Adjacent words with the log-likelihood ratio of their standing together.
WITH words AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS w FROM text_lines WHERE line IS NOT NULL),
pairs AS (SELECT unnest(w[:-2]) AS first, unnest(w[2:]) AS second FROM words WHERE len(w) > 1),
counts AS (SELECT first, second, count(*) AS n11 FROM pairs GROUP BY first, second),
cells AS (
  SELECT *, sum(n11) OVER (PARTITION BY first) AS a, sum(n11) OVER (PARTITION BY second) AS b, sum(n11) OVER () AS n FROM counts),
terms AS (
  SELECT first, second, n11, a::DOUBLE * b / n AS e11, unnest([
    {'o': n11, 'e': a::DOUBLE * b / n}, {'o': a - n11, 'e': a::DOUBLE * (n - b) / n},
    {'o': b - n11, 'e': (n - a)::DOUBLE * b / n}, {'o': n - a - b + n11, 'e': (n - a)::DOUBLE * (n - b) / n}]) AS c
  FROM cells WHERE n11 >= 2),
scores AS (
  SELECT first, second, n11::BIGINT AS cnt, round(2 * sum(CASE WHEN c.o > 0 THEN c.o * ln(c.o / c.e) ELSE 0 END), 6) AS score
  FROM terms WHERE n11 > e11 GROUP BY first, second, n11)
SELECT * FROM scores WHERE score >= 10.83
