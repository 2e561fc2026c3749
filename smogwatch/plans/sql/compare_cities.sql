-- Two cities' means on shared instants of the rolling week.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings),
w AS (SELECT ts,
             avg(aqi) FILTER (WHERE city = 'Lomrakwan') AS city1_aqi,
             avg(aqi) FILTER (WHERE city = 'Ko Chaiyaimon') AS city2_aqi
      FROM r WHERE ts >= TIMESTAMP '2025-03-21 10:30:00' AND city IN ('Lomrakwan', 'Ko Chaiyaimon')
      GROUP BY ts)
SELECT ts AS timestamp_utc, city1_aqi::DOUBLE AS city1_aqi, city2_aqi::DOUBLE AS city2_aqi FROM w
WHERE city1_aqi IS NOT NULL AND city2_aqi IS NOT NULL ORDER BY ts
