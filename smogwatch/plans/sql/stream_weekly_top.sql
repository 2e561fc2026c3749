-- Five highest city peaks of every Monday-to-Sunday week.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings),
p AS (SELECT date_trunc('week', ts)::DATE AS week, city, max(aqi) AS max_aqi FROM r WHERE ts IS NOT NULL GROUP BY 1, 2),
k AS (SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY max_aqi DESC NULLS FIRST, city ASC NULLS LAST) AS INTEGER) AS rank,
             city, max_aqi FROM p)
SELECT week, rank, city, max_aqi FROM k WHERE rank <= 5
