-- Readings off the AQI scale, and measurements far from the median of the hours around them.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings),
m AS (SELECT *, date_trunc('hour', ts) AS h FROM r
      WHERE city IS NOT NULL AND aqi BETWEEN 0 AND 500 AND ts <> date_trunc('hour', ts)),
t AS (SELECT k.city, k.h, median(m.aqi) AS typical, count(*) AS n
      FROM (SELECT DISTINCT city, h FROM m) k
      JOIN m ON m.city = k.city AND m.h >= k.h - INTERVAL 1 HOUR AND m.h <= k.h + INTERVAL 1 HOUR GROUP BY ALL)
SELECT ingest_seq, city, aqi, ts AS timestamp_utc, 'range' AS reason, NULL::DOUBLE AS typical_aqi FROM r WHERE aqi < 0 OR aqi > 500
UNION ALL
SELECT ingest_seq, city, aqi, ts, 'jump', typical FROM m JOIN t USING (city, h) WHERE n >= 3 AND abs(aqi - typical) > 40
