-- Joined lessons with no fee, no currency or a currency outside the report four.
SELECT student_id, problem, count(*) AS lessons
FROM (
  SELECT l.student_id,
         CASE WHEN s.fee IS NULL THEN 'null_fee'
              WHEN s.currency IS NULL THEN 'null_currency'
              WHEN s.currency NOT IN ('EUR', 'USD', 'RUB', 'KRW') THEN 'other_currency' END AS problem
  FROM lesson l JOIN students s ON l.student_id = s.student_id
) t
WHERE problem IS NOT NULL
GROUP BY student_id, problem
