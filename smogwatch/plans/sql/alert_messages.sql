-- Alert line of every breach.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings)
SELECT ingest_seq,
       '⚠️ ' || coalesce(city, 'None') || ' | AQI = ' || aqi::VARCHAR || ' @ ' || CASE WHEN ts IS NULL THEN 'None' ELSE strftime(ts, '%Y-%m-%d %H:%M:%S')
       || CASE WHEN epoch_us(ts) % 1000000 = 0 THEN '' ELSE '.' || lpad((epoch_us(ts) % 1000000)::VARCHAR, 6, '0') END END
       AS message
FROM r WHERE ts >= TIMESTAMP '2025-03-28 09:30:00' AND aqi >= 150
