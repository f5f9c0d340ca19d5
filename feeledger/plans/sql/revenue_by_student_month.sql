-- Revenue per student, month and currency with EUR and KRW equivalents.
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
  SELECT l.student_id, last_day(l.lesson_date) AS month, s.currency, count(*) AS lessons,
         CAST(sum(coalesce(s.fee, 0)) AS DECIMAL(28,2)) AS revenue
  FROM lesson l JOIN students s ON l.student_id = s.student_id
  WHERE l.lesson_date IS NOT NULL AND s.currency IS NOT NULL
  GROUP BY ALL
)
SELECT student_id, month, currency, lessons, revenue,
       CASE currency WHEN 'EUR' THEN CAST(revenue AS DOUBLE)
                     WHEN 'USD' THEN round_even(CAST(revenue AS DOUBLE) / q_usd * 100, 0) / 100
                     WHEN 'RUB' THEN round_even(CAST(revenue AS DOUBLE) / q_rub * 100, 0) / 100
                     WHEN 'KRW' THEN round_even(CAST(revenue AS DOUBLE) / q_krw * 100, 0) / 100 END AS amount_eur,
       CASE currency WHEN 'KRW' THEN CAST(revenue AS DOUBLE)
                     WHEN 'EUR' THEN round_even(CAST(revenue AS DOUBLE) / 1.0 * q_krw * 100, 0) / 100
                     WHEN 'USD' THEN round_even(CAST(revenue AS DOUBLE) / q_usd * q_krw * 100, 0) / 100
                     WHEN 'RUB' THEN round_even(CAST(revenue AS DOUBLE) / q_rub * q_krw * 100, 0) / 100 END AS amount_krw
FROM sums, chosen
