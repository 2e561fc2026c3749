-- Breaches of the last hour after accepted responses are appended.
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
  FROM p), r AS (SELECT ingest_seq, city, aqi, timezone('UTC', timestamp_utc) AS ts FROM readings),
u AS (SELECT aqi, ts FROM r UNION ALL SELECT v, ts FROM c WHERE outcome = 'ok')
SELECT count(*)::BIGINT AS breaches, count(*) = 0 AS passed FROM u
WHERE ts >= TIMESTAMP '2025-03-28 09:30:00' AND aqi >= 150
