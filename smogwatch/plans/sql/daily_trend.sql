-- Mean AQI of all readings per day since 2025-03-21 00:00.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings)
SELECT ts::DATE AS date, CAST(round(sum(aqi)::DOUBLE / nullif(count(aqi), 0)) AS INTEGER) AS avg_aqi
FROM r WHERE ts >= TIMESTAMP '2025-03-21 00:00:00' GROUP BY 1 ORDER BY 1
