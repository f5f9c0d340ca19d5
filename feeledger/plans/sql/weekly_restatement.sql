-- Per week and currency, fees loaded by the week's Sunday against all fees.
WITH priced AS (
  SELECT CAST(date_trunc('week', l.lesson_date) AS DATE) + 6 AS week, s.currency,
         coalesce(s.fee, 0) AS fee, CAST(timezone('UTC', l.loaded_at) AS DATE) AS load_day
  FROM lesson l JOIN students s ON l.student_id = s.student_id
  WHERE l.lesson_date IS NOT NULL AND s.currency IS NOT NULL
)
SELECT week, currency,
       CAST(coalesce(sum(fee) FILTER (WHERE load_day <= week), 0) AS DECIMAL(28,2)) AS at_close,
       CAST(sum(fee) AS DECIMAL(28,2)) AS final,
       CAST(sum(fee) - coalesce(sum(fee) FILTER (WHERE load_day <= week), 0) AS DECIMAL(28,2)) AS change
FROM priced GROUP BY week, currency
