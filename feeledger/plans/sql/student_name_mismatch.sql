-- Joined lessons whose copied name differs from the registered name after trimming spaces.
SELECT l.arrival_order, l.student_id, l.student_name AS lesson_name, s.student_name
FROM lesson l JOIN students s ON l.student_id = s.student_id
WHERE trim(l.student_name, ' ') IS DISTINCT FROM trim(s.student_name, ' ')
