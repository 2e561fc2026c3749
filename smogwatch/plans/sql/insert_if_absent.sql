-- Accepted responses whose key is not stored, first request per key.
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
b AS (SELECT city, v AS aqi, ts FROM c WHERE outcome = 'ok'
      QUALIFY row_number() OVER (PARTITION BY city, ts ORDER BY request_id) = 1)
SELECT city, aqi, ts AS timestamp_utc FROM b
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.city = b.city AND r.ts = b.ts)
