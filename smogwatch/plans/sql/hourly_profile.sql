-- Mean AQI per city and UTC hour of day.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings)
SELECT city, hour(ts)::INTEGER AS hour, count(*)::BIGINT AS readings,
       CAST(round(sum(aqi)::DOUBLE / nullif(count(aqi), 0)) AS INTEGER) AS avg_aqi
FROM r WHERE ts IS NOT NULL GROUP BY city, hour(ts)
