-- Per location and day of 2025-01-01 to 2025-03-31: whole hours without any reading.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings),
g AS (SELECT l.city, h.hour_start FROM locations l,
      (SELECT unnest(generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-03-31 23:00:00', INTERVAL 1 HOUR)) AS hour_start) h),
seen AS (SELECT DISTINCT city, date_trunc('hour', ts) AS hour_start FROM r
         WHERE ts >= TIMESTAMP '2025-01-01 00:00:00' AND ts < TIMESTAMP '2025-04-01 00:00:00')
SELECT city, hour_start::DATE AS date,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.city = g.city AND seen.hour_start = g.hour_start))::BIGINT AS missing_hours
FROM g GROUP BY city, hour_start::DATE
