-- Readings of the 168 hours before 2025-03-28 10:30.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings)
SELECT ingest_seq, city, aqi, ts AS timestamp_utc FROM r WHERE ts >= TIMESTAMP '2025-03-21 10:30:00' ORDER BY ts
