-- Readings per city, day and US AQI category.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings)
SELECT city, ts::DATE AS date,
       count(*) FILTER (WHERE aqi BETWEEN 0 AND 50)::BIGINT AS good,
       count(*) FILTER (WHERE aqi BETWEEN 51 AND 100)::BIGINT AS moderate,
       count(*) FILTER (WHERE aqi BETWEEN 101 AND 150)::BIGINT AS unhealthy_sensitive,
       count(*) FILTER (WHERE aqi BETWEEN 151 AND 200)::BIGINT AS unhealthy,
       count(*) FILTER (WHERE aqi BETWEEN 201 AND 300)::BIGINT AS very_unhealthy,
       count(*) FILTER (WHERE aqi >= 301)::BIGINT AS hazardous
FROM r WHERE ts IS NOT NULL GROUP BY city, ts::DATE
