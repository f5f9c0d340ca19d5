-- Each report currency's share of a month's revenue in EUR, up to as_of.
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
sums AS (
  SELECT last_day(l.lesson_date) AS month, s.currency, CAST(sum(coalesce(s.fee, 0)) AS DOUBLE) AS revenue
  FROM lesson l JOIN students s ON l.student_id = s.student_id, params p
  WHERE l.lesson_date IS NOT NULL AND l.lesson_date <= p.as_of AND s.currency IN ('EUR', 'USD', 'RUB', 'KRW')
  GROUP BY ALL
),
valued AS (
  SELECT month, currency,
         CASE currency WHEN 'EUR' THEN revenue / 1.0 WHEN 'USD' THEN revenue / q_usd
                       WHEN 'RUB' THEN revenue / q_rub ELSE revenue / q_krw END AS value_eur
  FROM sums, chosen
)
SELECT month, currency, value_eur,
       CASE WHEN sum(value_eur) OVER (PARTITION BY month) <> 0
            THEN value_eur / sum(value_eur) OVER (PARTITION BY month) END AS share
FROM valued
