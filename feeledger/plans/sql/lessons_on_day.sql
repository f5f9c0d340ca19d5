-- Joined lessons of the last load day.
WITH params AS (SELECT CAST(max(timezone('UTC', loaded_at)) AS DATE) AS day FROM lesson)
SELECT l.student_id, l.lesson_date, l.lesson_type, l.student_name, s.fee, s.currency
FROM lesson l JOIN students s ON l.student_id = s.student_id, params p
WHERE l.lesson_date = p.day
