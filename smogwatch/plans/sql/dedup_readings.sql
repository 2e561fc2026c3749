-- First stored row of every (city, instant) key.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings)
SELECT ingest_seq, city, aqi, ts AS timestamp_utc FROM r
QUALIFY row_number() OVER (PARTITION BY city, ts ORDER BY ingest_seq) = 1
