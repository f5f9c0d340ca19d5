-- Lesson count and fee revenue per day, exact lesson type and currency.
SELECT l.lesson_date, l.lesson_type, s.currency, count(*) AS lessons,
       CAST(sum(coalesce(s.fee, 0)) AS DECIMAL(28,2)) AS revenue
FROM lesson l JOIN students s ON l.student_id = s.student_id
WHERE l.lesson_date IS NOT NULL AND s.currency IS NOT NULL
GROUP BY l.lesson_date, l.lesson_type, s.currency
