-- Stored spellings of names that differ only in case or surrounding blanks.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings),
s AS (SELECT city, count(*)::BIGINT AS rows, lower(trim(city)) AS name_key FROM r WHERE city IS NOT NULL GROUP BY city)
SELECT name_key, city, rows FROM s WHERE name_key IN (SELECT name_key FROM s GROUP BY name_key HAVING count(*) > 1)
