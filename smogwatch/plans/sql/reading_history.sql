-- Every reading, newest first.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings)
SELECT city, aqi, ts AS timestamp_utc FROM r ORDER BY ts DESC NULLS FIRST, city
