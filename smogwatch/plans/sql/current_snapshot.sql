-- Latest response per location at 2025-03-28 10:30.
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
s AS (SELECT * FROM c WHERE ts <= TIMESTAMP '2025-03-28 10:30:00'
            QUALIFY row_number() OVER (PARTITION BY city ORDER BY ts DESC, request_id DESC) = 1)
SELECT l.city, l.state, l.country, s.ts AS timestamp_utc, s.outcome, CASE WHEN s.outcome = 'ok' THEN s.v END AS aqi
FROM locations l LEFT JOIN s ON l.city = s.city
