-- Joined lessons dated after as_of, per month and currency.
WITH params AS (SELECT CAST(max(timezone('UTC', loaded_at)) AS DATE) AS as_of FROM lesson)
SELECT last_day(l.lesson_date) AS month, s.currency, count(*) AS lessons,
       CAST(sum(coalesce(s.fee, 0)) AS DECIMAL(28,2)) AS revenue
FROM lesson l JOIN students s ON l.student_id = s.student_id, params p
WHERE l.lesson_date IS NOT NULL AND s.currency IS NOT NULL AND l.lesson_date > p.as_of
GROUP BY last_day(l.lesson_date), s.currency
