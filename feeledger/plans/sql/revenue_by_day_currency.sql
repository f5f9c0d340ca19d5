-- Fee revenue and joined-lesson count per lesson day and currency.
SELECT l.lesson_date, s.currency,
       CAST(sum(coalesce(s.fee, 0)) AS DECIMAL(28,2)) AS revenue, count(*) AS lessons
FROM lesson l JOIN students s ON l.student_id = s.student_id
WHERE l.lesson_date IS NOT NULL AND s.currency IS NOT NULL
GROUP BY l.lesson_date, s.currency
