-- The readings with their UTC date.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings)
SELECT ingest_seq, city, aqi, ts AS timestamp_utc, ts::DATE AS date FROM r
