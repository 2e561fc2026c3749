-- Rollup, after the backfill, of every day that received an inserted slot.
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
  FROM p), r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings), s AS (SELECT * FROM c WHERE ts <= TIMESTAMP '2025-03-28 10:30:00'
            QUALIFY row_number() OVER (PARTITION BY city ORDER BY ts DESC, request_id DESC) = 1), g AS (SELECT l.city, l.state, l.country, h.ts FROM locations l,
           (SELECT unnest(generate_series(TIMESTAMP '2025-03-27 22:00:00', TIMESTAMP '2025-03-28 09:00:00', INTERVAL 1 HOUR)) AS ts) h),
o AS (
  SELECT g.city, g.ts,
         CASE WHEN EXISTS (SELECT 1 FROM r WHERE r.city = g.city AND r.ts = g.ts) THEN 'skipped'
              WHEN s.outcome = 'ok' THEN 'inserted'
              WHEN s.outcome = 'http_error' THEN 'http_error'
              ELSE 'error' END AS outcome,
         s.v AS v
  FROM g LEFT JOIN s ON g.city = s.city),
u AS (SELECT city, aqi, ts FROM r UNION ALL SELECT city, v, ts FROM o WHERE outcome = 'inserted')
SELECT city, ts::DATE AS date, CAST(round(sum(aqi)::DOUBLE / nullif(count(aqi), 0)) AS INTEGER) AS avg_aqi FROM u WHERE ts::DATE IN (SELECT ts::DATE FROM o WHERE outcome = 'inserted') GROUP BY city, ts::DATE
