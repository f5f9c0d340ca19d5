-- Lesson rows whose student is NULL or not registered.
SELECT l.student_id, l.lesson_date, l.lesson_type, l.student_name, l.arrival_order
FROM lesson l
WHERE NOT EXISTS (SELECT 1 FROM students s WHERE s.student_id = l.student_id)
