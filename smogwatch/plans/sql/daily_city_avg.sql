-- Per-city mean AQI of 2025-03-28.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings)
SELECT city, ts::DATE AS date, CAST(round(sum(aqi)::DOUBLE / nullif(count(aqi), 0)) AS INTEGER) AS avg_aqi FROM r WHERE ts::DATE = DATE '2025-03-28' GROUP BY city, ts::DATE
