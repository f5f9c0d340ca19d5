WITH entries AS (
    SELECT upper(currency) AS currency, currency AS spelling, count(*) AS entries,
           count(*) OVER (PARTITION BY upper(currency)) AS spellings
    FROM branch_registers WHERE currency IS NOT NULL GROUP BY currency
), sums AS (
    SELECT r.currency AS spelling, count(*) AS lessons, sum(coalesce(r.fee, 0)) AS revenue
    FROM lesson l JOIN branch_registers r ON r.student_id = l.student_id
    WHERE l.lesson_date IS NOT NULL AND r.currency IS NOT NULL GROUP BY r.currency
)
SELECT e.currency, e.spelling, e.entries, coalesce(s.lessons, 0) AS lessons, coalesce(s.revenue, 0) AS revenue
FROM entries e LEFT JOIN sums s ON s.spelling = e.spelling WHERE e.spellings > 1
