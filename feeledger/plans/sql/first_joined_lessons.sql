-- The first five joined lessons in arrival order (ties: fee, then currency, NULLs first).
SELECT l.student_id, l.lesson_date, l.lesson_type, l.student_name, l.arrival_order, s.fee, s.currency
FROM lesson l JOIN students s ON l.student_id = s.student_id
ORDER BY l.arrival_order, s.fee NULLS FIRST, s.currency NULLS FIRST
LIMIT 5
