-- Rows repeating an earlier stored key, with their rank in the key.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings),
k AS (SELECT ingest_seq, city, aqi, ts AS timestamp_utc,
             CAST(row_number() OVER (PARTITION BY city, ts ORDER BY ingest_seq) AS INTEGER) AS rn FROM r)
SELECT * FROM k WHERE rn > 1
