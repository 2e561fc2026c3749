-- Stored readings with corrected cities and instants; later rows of a corrected key are removed.
WITH names AS (
  SELECT lower(regexp_replace(city, '^[\s\p{Z}\x85]+|[\s\p{Z}\x85]+$', '', 'g')) AS name, min(city) AS city
  FROM locations GROUP BY 1 HAVING count(DISTINCT city) = 1
), fixed AS (
  SELECT r.ingest_seq, r.aqi, r.city AS old_city, r.timestamp_utc AS old_time,
    CASE WHEN r.city IN (SELECT city FROM locations) THEN r.city ELSE coalesce(n.city, r.city) END AS city,
    CASE WHEN a.stored_at < r.timestamp_utc AND r.timestamp_utc <= a.stored_at + INTERVAL 7 HOUR
      THEN r.timestamp_utc - INTERVAL 7 HOUR ELSE r.timestamp_utc END AS timestamp_utc
  FROM readings r
  LEFT JOIN names n ON n.name = lower(regexp_replace(r.city, '^[\s\p{Z}\x85]+|[\s\p{Z}\x85]+$', '', 'g'))
  LEFT JOIN reading_arrivals a USING (ingest_seq)
)
SELECT ingest_seq, city, aqi, timestamp_utc,
  CASE WHEN row_number() OVER (PARTITION BY city, timestamp_utc ORDER BY ingest_seq) > 1 THEN 'removed'
    WHEN city IS DISTINCT FROM old_city OR timestamp_utc IS DISTINCT FROM old_time THEN 'corrected' ELSE 'kept' END AS status
FROM fixed
