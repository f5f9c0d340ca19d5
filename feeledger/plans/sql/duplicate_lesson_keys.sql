-- Lesson keys (exact text, NULLs equal) held by two or more rows.
SELECT student_id, lesson_date, lesson_type, count(*) AS copies,
       min(arrival_order) AS first_arrival, max(arrival_order) AS last_arrival,
       count(DISTINCT student_name) AS names
FROM lesson
GROUP BY student_id, lesson_date, lesson_type
HAVING count(*) >= 2
