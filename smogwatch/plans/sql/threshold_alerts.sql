-- Readings of AQI 150 or more stamped at 2025-03-28 09:30 or later.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings)
SELECT ingest_seq, city, aqi, ts AS timestamp_utc FROM r
WHERE ts >= TIMESTAMP '2025-03-28 09:30:00' AND aqi >= 150 ORDER BY aqi DESC
