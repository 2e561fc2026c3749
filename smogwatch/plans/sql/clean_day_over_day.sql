-- Day-over-day change on the first stored row of every (city, instant) key.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings),
src AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY city, ts ORDER BY ingest_seq) = 1),
t AS (SELECT city, sum(aqi)::HUGEINT AS s, count(aqi)::HUGEINT AS n FROM src WHERE ts::DATE = DATE '2025-03-28' AND city IS NOT NULL GROUP BY city),
y AS (SELECT city, sum(aqi)::HUGEINT AS s, count(aqi)::HUGEINT AS n FROM src WHERE ts::DATE = DATE '2025-03-27' AND city IS NOT NULL GROUP BY city),
d AS (
  SELECT t.city,
         CASE WHEN t.n = 0 THEN NULL ELSE round((10 * t.s)::DOUBLE / t.n::DOUBLE) / 10 END AS today_avg,
         CASE WHEN y.n = 0 THEN NULL ELSE round((10 * y.s)::DOUBLE / y.n::DOUBLE) / 10 END AS yesterday_avg,
         CASE WHEN t.n = 0 OR y.n = 0 OR y.s = 0 THEN NULL
              ELSE round((1000 * (t.s * y.n - y.s * t.n))::DOUBLE / (y.s * t.n)::DOUBLE) / 10 END AS percent_change
  FROM t JOIN y ON t.city = y.city)
SELECT city, today_avg, yesterday_avg, percent_change FROM d
