-- Per city and month: rows, mean and peak AQI, days with a reading of 150 or more.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings)
SELECT city, date_trunc('month', ts)::DATE AS month, count(*)::BIGINT AS readings,
       CAST(round(sum(aqi)::DOUBLE / nullif(count(aqi), 0)) AS INTEGER) AS avg_aqi, max(aqi) AS max_aqi,
       count(DISTINCT CASE WHEN aqi >= 150 THEN ts::DATE END)::BIGINT AS breach_days
FROM r WHERE ts IS NOT NULL GROUP BY city, date_trunc('month', ts)
