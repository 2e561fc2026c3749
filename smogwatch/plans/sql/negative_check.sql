-- Readings with a negative AQI.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings)
SELECT count(*) FILTER (WHERE aqi < 0)::BIGINT AS negative_rows, count(*) FILTER (WHERE aqi < 0) = 0 AS passed FROM r
