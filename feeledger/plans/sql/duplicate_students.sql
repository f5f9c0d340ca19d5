-- Students listed more than once and the joined rows their repetition adds.
WITH listed AS (
  SELECT student_id, count(*) AS listings, count(DISTINCT fee) AS distinct_fees
  FROM students GROUP BY student_id HAVING count(*) > 1
),
per_id AS (SELECT student_id, count(*) AS lessons FROM lesson GROUP BY student_id)
SELECT d.student_id, d.listings, d.distinct_fees, coalesce(p.lessons, 0) AS lessons,
       coalesce(p.lessons, 0) * (d.listings - 1) AS extra_rows
FROM listed d LEFT JOIN per_id p ON d.student_id = p.student_id
