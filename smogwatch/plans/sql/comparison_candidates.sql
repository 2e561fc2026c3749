-- Cities of the rolling week other than the first compared city.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings)
SELECT city, min(ts) AS first_seen FROM r
WHERE ts >= TIMESTAMP '2025-03-21 10:30:00' AND city IS DISTINCT FROM 'Lomrakwan'
GROUP BY city ORDER BY first_seen
