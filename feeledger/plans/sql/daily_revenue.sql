-- Daily revenue report with the default totals: the EUR total converts USD
-- and RUB and adds EUR; the KRW total converts USD, RUB and EUR and adds KRW.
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
chosen AS (
  SELECT u.* FROM usable_positive u, params p
  WHERE timezone('UTC', u.fetched_at) < CAST(p.as_of + INTERVAL 1 DAY AS TIMESTAMP)
  ORDER BY u.fetched_at DESC, u.payload DESC
  LIMIT 1
),
priced AS (
  SELECT l.lesson_date, s.currency, coalesce(s.fee, 0) AS fee
  FROM lesson l JOIN students s ON l.student_id = s.student_id
  WHERE l.lesson_date IS NOT NULL AND s.currency IS NOT NULL
),
wide AS (
  SELECT lesson_date,
         CAST(sum(fee) FILTER (WHERE currency = 'EUR') AS DECIMAL(28,2)) AS eur,
         CAST(sum(fee) FILTER (WHERE currency = 'GBP') AS DECIMAL(28,2)) AS gbp,
         CAST(sum(fee) FILTER (WHERE currency = 'JPY') AS DECIMAL(28,2)) AS jpy,
         CAST(sum(fee) FILTER (WHERE currency = 'KRW') AS DECIMAL(28,2)) AS krw,
         CAST(sum(fee) FILTER (WHERE currency = 'RUB') AS DECIMAL(28,2)) AS rub,
         CAST(sum(fee) FILTER (WHERE currency = 'USD') AS DECIMAL(28,2)) AS usd
  FROM priced GROUP BY lesson_date
),
amounts AS (
  SELECT w.*, coalesce(CAST(eur AS DOUBLE), 0) AS e, coalesce(CAST(krw AS DOUBLE), 0) AS k,
         coalesce(CAST(rub AS DOUBLE), 0) AS r, coalesce(CAST(usd AS DOUBLE), 0) AS u,
         c.q_usd, c.q_rub, c.q_krw
  FROM wide w, chosen c
)
SELECT lesson_date, eur, gbp, jpy, krw, rub, usd,
       round_even((u / q_usd + r / q_rub + e) * 100, 0) / 100 AS total_eur,
       round_even((k + u / q_usd * q_krw + r / q_rub * q_krw + e * q_krw) * 100, 0) / 100 AS total_krw
FROM amounts
