-- Every lesson joined to its student's fee and currency.
SELECT l.student_id, l.lesson_date, l.lesson_type, l.student_name, l.arrival_order, s.fee, s.currency
FROM lesson l JOIN students s ON l.student_id = s.student_id
