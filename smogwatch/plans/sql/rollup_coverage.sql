-- Per day: cities with readings, cities in the stored rollup, cities in both.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings),
h AS (SELECT DISTINCT ts::DATE AS date, city FROM r WHERE ts IS NOT NULL AND city IS NOT NULL),
k AS (SELECT DISTINCT date, city FROM daily_avg WHERE city IS NOT NULL),
d AS (SELECT date FROM h UNION SELECT date FROM k)
SELECT d.date,
       (SELECT count(*) FROM h WHERE h.date = d.date)::BIGINT AS reading_cities,
       (SELECT count(*) FROM k WHERE k.date = d.date)::BIGINT AS stored_cities,
       (SELECT count(*) FROM h JOIN k ON h.date = k.date AND h.city = k.city WHERE h.date = d.date)::BIGINT AS covered_cities
FROM d
