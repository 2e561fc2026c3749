-- Nightly report: checks before removal, then rollup rows and breaches on de-duplicated readings.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings),
k AS (SELECT count(*) AS rows, count(DISTINCT (city, ts)) AS keys,
             count(*) FILTER (WHERE ts >= TIMESTAMP '2025-03-27 10:30:00') AS fresh,
             count(*) FILTER (WHERE aqi < 0) AS neg FROM r),
d AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY city, ts ORDER BY ingest_seq) = 1)
SELECT 'freshness' AS "check", fresh::BIGINT AS observed, fresh > 0 AS passed FROM k
UNION ALL SELECT 'negative', neg::BIGINT, neg = 0 FROM k
UNION ALL SELECT 'duplicates', (rows - keys)::BIGINT, true FROM k
UNION ALL SELECT 'rollup', count(DISTINCT city)::BIGINT + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END), true FROM d WHERE ts::DATE = DATE '2025-03-28'
UNION ALL SELECT 'breaches', count(*)::BIGINT, count(*) = 0 FROM d WHERE ts >= TIMESTAMP '2025-03-28 09:30:00' AND aqi >= 150
