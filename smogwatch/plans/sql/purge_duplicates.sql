-- Number of rows that are not the first of their key.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings)
SELECT (count(*) - count(DISTINCT (city, ts)))::BIGINT AS removed FROM r
