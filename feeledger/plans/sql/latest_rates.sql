-- The newest usable snapshot (ties: greater payload text) with its derived conversion factors.
WITH
parsed AS (
  SELECT fetched_at, payload,
         CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j
  FROM rate_snapshots
),
usable AS (
  SELECT fetched_at, payload,
         CAST(json_extract(j, '$.rates.USD') AS DOUBLE) AS q_usd,
         CAST(json_extract(j, '$.rates.RUB') AS DOUBLE) AS q_rub,
         CAST(json_extract(j, '$.rates.KRW') AS DOUBLE) AS q_krw
  FROM parsed
  WHERE coalesce(json_type(j) = 'OBJECT', false)
    AND coalesce(json_type(j, '$.success') = 'BOOLEAN' AND json_extract_string(j, '$.success') = 'true', false)
    AND coalesce(json_type(j, '$.rates.USD') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
    AND coalesce(json_type(j, '$.rates.RUB') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
    AND coalesce(json_type(j, '$.rates.KRW') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
),
usable_positive AS (
  SELECT * FROM usable WHERE q_usd > 0 AND q_rub > 0 AND q_krw > 0
),
chosen AS (
  SELECT * FROM usable_positive
  WHERE fetched_at IS NOT NULL
  ORDER BY fetched_at DESC, payload DESC
  LIMIT 1
)
SELECT timezone('UTC', fetched_at) AS fetched_at, q_usd, q_rub, q_krw,
       1.0 / q_usd AS usd_to_eur, 1.0 / q_rub AS rub_to_eur,
       (1.0 / q_usd) * q_krw AS usd_to_krw, (1.0 / q_rub) * q_krw AS rub_to_krw, q_krw AS eur_to_krw
FROM chosen
