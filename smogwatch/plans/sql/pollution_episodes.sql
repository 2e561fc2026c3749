-- Readings of 150 or more, joined per city while each lies at most two hours after the one before.
WITH b AS (SELECT city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings WHERE aqi >= 150 AND timestamp_utc IS NOT NULL),
f AS (SELECT *, ts > lag(ts) OVER (PARTITION BY city ORDER BY ts) + INTERVAL 2 HOUR AS starts FROM b),
e AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY city ORDER BY ts) AS episode FROM f)
SELECT city, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS breaches, max(aqi) AS peak_aqi,
       arg_min(ts, (-aqi, ts)) AS peak_at
FROM e GROUP BY city, episode
