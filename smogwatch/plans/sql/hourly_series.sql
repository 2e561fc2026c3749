-- Hourly means per location from 2025-01-01 to 2025-04-01, with gaps of up to 12 hours interpolated.
WITH r AS (SELECT city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings),
m AS (SELECT city, date_trunc('hour', ts) AS h, avg(aqi) AS v FROM r WHERE aqi >= 0 AND ts <> date_trunc('hour', ts) GROUP BY 1, 2),
g AS (SELECT city, unnest(generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-03-31 23:00:00', INTERVAL 1 HOUR)) AS h FROM locations),
b AS (SELECT g.city, g.h, m.h AS h0, m.v AS v0 FROM g ASOF LEFT JOIN m ON g.city = m.city AND g.h >= m.h),
n AS (SELECT b.*, m.h AS h1, m.v AS v1 FROM b ASOF LEFT JOIN m ON b.city = m.city AND b.h <= m.h)
SELECT city, h AS hour_start,
       CASE WHEN h0 = h THEN v0 WHEN date_diff('hour', h0, h1) <= 13
            THEN v0 + (v1 - v0) * date_diff('hour', h0, h) / date_diff('hour', h0, h1) END AS aqi,
       CASE WHEN h0 = h THEN 'measured' WHEN date_diff('hour', h0, h1) <= 13 THEN 'interpolated' ELSE 'missing' END AS method
FROM n
