-- Readings of the latest day with data, per non-null city in time order.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings)
SELECT city, ts AS timestamp_utc, aqi, ingest_seq FROM r
WHERE ts::DATE = (SELECT max(ts)::DATE FROM r) AND city IS NOT NULL ORDER BY city, ts
