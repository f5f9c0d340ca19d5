-- Every saved payload with the first failing check, in order: not a JSON
-- object, success not true, USD/RUB/KRW missing or not numeric, a rate <= 0.
WITH parsed AS (
  SELECT fetched_at, payload, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j
  FROM rate_snapshots
),
checked AS (
  SELECT *,
    CASE WHEN NOT coalesce(json_type(j) = 'OBJECT', false) THEN 'not_json'
         WHEN NOT coalesce(json_type(j, '$.success') = 'BOOLEAN' AND json_extract_string(j, '$.success') = 'true', false) THEN 'failed'
         WHEN NOT (coalesce(json_type(j, '$.rates.USD') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
                   AND coalesce(json_type(j, '$.rates.RUB') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
                   AND coalesce(json_type(j, '$.rates.KRW') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)) THEN 'missing_currency'
         WHEN NOT (CAST(json_extract(j, '$.rates.USD') AS DOUBLE) > 0 AND CAST(json_extract(j, '$.rates.RUB') AS DOUBLE) > 0
                   AND CAST(json_extract(j, '$.rates.KRW') AS DOUBLE) > 0) THEN 'bad_rate'
    END AS reason
  FROM parsed
)
SELECT timezone('UTC', fetched_at) AS fetched_at, payload, reason IS NULL AS valid, reason,
       CASE WHEN reason = 'failed' THEN coalesce(CAST(json_extract(j, '$.error') AS VARCHAR), 'unknown') END AS error_text
FROM checked
