-- Distinct cities with their last instant.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings)
SELECT city, max(ts) AS last_seen FROM r GROUP BY city ORDER BY last_seen DESC NULLS FIRST
