-- Per UTC day, readings stored more than 14 hours after their instant.
WITH r AS (SELECT r.city, timezone('UTC', r.timestamp_utc) AS ts, timezone('UTC', a.stored_at) AS stored
           FROM readings r LEFT JOIN reading_arrivals a ON a.ingest_seq = r.ingest_seq WHERE r.timestamp_utc IS NOT NULL),
d AS (SELECT *, coalesce(stored > ts + INTERVAL 14 HOUR, false) AS is_late FROM r)
SELECT CAST(ts AS DATE) AS date, count(*) AS readings, count(*) FILTER (stored IS NULL) AS unknown,
       count(*) FILTER (is_late) AS late, count(DISTINCT city) FILTER (is_late) AS late_cities,
       max((epoch_us(stored) - epoch_us(ts)) // 1000000) FILTER (is_late) AS max_delay_s,
       max(stored) FILTER (is_late) AS last_stored_at
FROM d GROUP BY 1
