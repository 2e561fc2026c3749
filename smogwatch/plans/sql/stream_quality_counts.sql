-- Per-day rows, negative values, missing values and repeated keys.
WITH r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings)
SELECT ts::DATE AS date, count(*)::BIGINT AS rows, count(*) FILTER (WHERE aqi < 0)::BIGINT AS negative_rows,
       count(*) FILTER (WHERE aqi IS NULL)::BIGINT AS null_aqi_rows,
       (count(*) - count(DISTINCT (city, ts)))::BIGINT AS repeated_rows
FROM r WHERE ts IS NOT NULL GROUP BY 1
