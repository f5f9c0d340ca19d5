-- Distinct students and lesson rows per month.
SELECT last_day(lesson_date) AS month, count(DISTINCT student_id) AS students, count(*) AS lessons
FROM lesson
WHERE student_id IS NOT NULL AND lesson_date IS NOT NULL
GROUP BY last_day(lesson_date)
