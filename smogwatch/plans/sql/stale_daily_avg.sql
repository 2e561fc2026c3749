-- Stored rollup rows that disagree with the readings, and pairs the rollup lacks.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings),
f AS (SELECT city, ts::DATE AS date, CAST(round(sum(aqi)::DOUBLE / nullif(count(aqi), 0)) AS INTEGER) AS avg_aqi FROM r WHERE ts IS NOT NULL GROUP BY city, ts::DATE),
s AS (SELECT city, date, avg_aqi FROM daily_avg)
SELECT s.city, s.date, s.avg_aqi AS stored_avg, f.avg_aqi AS recomputed_avg,
       CASE WHEN f.date IS NULL THEN 'orphan' ELSE 'stale' END AS status
FROM s LEFT JOIN f ON s.city IS NOT DISTINCT FROM f.city AND s.date = f.date
WHERE f.date IS NULL OR s.avg_aqi IS DISTINCT FROM f.avg_aqi
UNION ALL
SELECT f.city, f.date, NULL, f.avg_aqi, 'missing'
FROM f WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.city IS NOT DISTINCT FROM f.city AND s.date = f.date)
