-- Rows per UTC date.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings)
SELECT ts::DATE AS date, count(*)::BIGINT AS rows FROM r GROUP BY 1
