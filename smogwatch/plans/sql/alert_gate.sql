-- Breach count of the last hour.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings)
SELECT count(*)::BIGINT AS breaches, count(*) = 0 AS passed FROM r
WHERE ts >= TIMESTAMP '2025-03-28 09:30:00' AND aqi >= 150
