-- First and last day holding data.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings)
SELECT min(ts)::DATE AS min_date, max(ts)::DATE AS max_date FROM r
