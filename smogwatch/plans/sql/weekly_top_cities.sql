-- Five highest city peaks since Monday 2025-03-24.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings)
SELECT city, max(aqi) AS max_aqi FROM r WHERE ts >= TIMESTAMP '2025-03-24 00:00:00'
GROUP BY city ORDER BY max_aqi DESC NULLS FIRST, city ASC NULLS LAST LIMIT 5
