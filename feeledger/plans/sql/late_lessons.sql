-- Joined lessons loaded (UTC day) after their week's Sunday, per week and currency.
WITH priced AS (
  SELECT CAST(date_trunc('week', l.lesson_date) AS DATE) + 6 AS week, s.currency,
         coalesce(s.fee, 0) AS fee, CAST(timezone('UTC', l.loaded_at) AS DATE) AS load_day
  FROM lesson l JOIN students s ON l.student_id = s.student_id
  WHERE l.lesson_date IS NOT NULL AND s.currency IS NOT NULL
)
SELECT week, currency, count(*) AS late_lessons, CAST(sum(fee) AS DECIMAL(28,2)) AS late_revenue,
       CAST(max(load_day - week) AS INTEGER) AS max_delay_days
FROM priced WHERE load_day > week
GROUP BY week, currency
