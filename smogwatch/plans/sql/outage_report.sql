-- Outages of 2025-01-01 to 2025-04-01 and what the landed responses say about their hours.
WITH p AS (
  SELECT request_id, city, timezone('UTC', timestamp_utc) AS ts, status_code, body, error,
         CASE WHEN json_valid(body) THEN json_type(body, '$.data.current.pollution.aqius') END AS jt,
         CASE WHEN json_valid(body) AND json_type(body, '$.data.current.pollution.aqius') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(body, '$.data.current.pollution.aqius') AS INTEGER) END AS v
  FROM responses),
c AS (
  SELECT *,
         CASE WHEN status_code IS NOT NULL AND status_code <> 200 THEN 'http_error'
              WHEN status_code = 200 AND (jt = 'NULL' OR v IS NOT NULL) THEN 'ok'
              ELSE 'error' END AS outcome
  FROM p),
r AS (SELECT city, date_trunc('hour', timezone('UTC', timestamp_utc)) AS h FROM readings),
a AS (SELECT city, date_trunc('hour', ts) AS h, bool_or(outcome = 'ok') AS arrived FROM c GROUP BY ALL),
g AS (SELECT l.city, t.h FROM locations l,
      (SELECT unnest(generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-03-31 23:00:00', INTERVAL 1 HOUR)) AS h) t),
m AS (SELECT g.city, g.h, a.arrived, g.h - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY g.city ORDER BY g.h) AS outage
      FROM g LEFT JOIN a ON a.city = g.city AND a.h = g.h
      WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.city = g.city AND r.h = g.h))
SELECT city, min(h) AS started_at, max(h) + INTERVAL 1 HOUR AS ended_at, count(*) AS hours,
       count(*) FILTER (arrived) AS lost_hours, count(*) FILTER (NOT arrived) AS failed_hours,
       count(*) FILTER (arrived IS NULL) AS unasked_hours
FROM m GROUP BY city, outage
