-- Backfill slots already stored.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings), g AS (SELECT l.city, l.state, l.country, h.ts FROM locations l,
           (SELECT unnest(generate_series(TIMESTAMP '2025-03-27 22:00:00', TIMESTAMP '2025-03-28 09:00:00', INTERVAL 1 HOUR)) AS ts) h)
SELECT city, ts AS timestamp_utc FROM g WHERE EXISTS (SELECT 1 FROM r WHERE r.city = g.city AND r.ts = g.ts)
