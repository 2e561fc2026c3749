-- Readings stamped in the 24 hours before 2025-03-28 10:30 or later.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings)
SELECT count(*) FILTER (WHERE ts >= TIMESTAMP '2025-03-27 10:30:00')::BIGINT AS recent_rows,
       count(*) FILTER (WHERE ts >= TIMESTAMP '2025-03-27 10:30:00') > 0 AS passed FROM r
