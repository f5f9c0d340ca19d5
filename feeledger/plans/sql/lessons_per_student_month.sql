-- Lesson rows and distinct lesson days per registered student and month.
SELECT l.student_id, last_day(l.lesson_date) AS month, count(*) AS lessons,
       count(DISTINCT l.lesson_date) AS distinct_days
FROM lesson l
WHERE l.lesson_date IS NOT NULL
  AND EXISTS (SELECT 1 FROM students s WHERE s.student_id = l.student_id)
GROUP BY l.student_id, last_day(l.lesson_date)
