-- Rates in force on every day from the first to the last usable snapshot's
-- UTC fetch day: the newest usable snapshot fetched by the end of the day.
WITH
-- as_of: the UTC day of the newest stored lesson; rates: the newest usable
-- snapshot fetched before as_of plus one day (ties: greater payload text).
params AS (
  SELECT CAST(max(timezone('UTC', loaded_at)) AS DATE) AS as_of FROM lesson
),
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
per_day AS (
  SELECT day, fetched_at, q_usd, q_rub, q_krw FROM (
    SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, *,
           row_number() OVER (PARTITION BY CAST(timezone('UTC', fetched_at) AS DATE)
                              ORDER BY fetched_at DESC, payload DESC) AS rn
    FROM usable_positive) t
  WHERE rn = 1
),
spine AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM per_day
)
SELECT s.day, timezone('UTC', p.fetched_at) AS fetched_at, p.q_usd, p.q_rub, p.q_krw
FROM spine s ASOF JOIN per_day p ON s.day >= p.day
