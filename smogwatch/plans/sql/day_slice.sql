-- All readings of the latest day with data.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings)
SELECT ingest_seq, city, aqi, ts AS timestamp_utc FROM r
WHERE ts::DATE = (SELECT max(ts)::DATE FROM r) ORDER BY ts
