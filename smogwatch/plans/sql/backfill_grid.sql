-- Locations paired with the twelve whole hours before 10:00 on 2025-03-28.
WITH g AS (SELECT l.city, l.state, l.country, h.ts FROM locations l,
           (SELECT unnest(generate_series(TIMESTAMP '2025-03-27 22:00:00', TIMESTAMP '2025-03-28 09:00:00', INTERVAL 1 HOUR)) AS ts) h)
SELECT city, state, country, ts AS timestamp_utc FROM g
