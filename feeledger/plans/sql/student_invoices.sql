WITH saves AS (
    SELECT student_id, CAST(saved_at AS DATE) AS began, fee, currency,
           row_number() OVER (PARTITION BY student_id, CAST(saved_at AS DATE) ORDER BY saved_at DESC, save_id DESC) AS nth
    FROM student_fee_log
), days AS (
    SELECT student_id, began, fee, currency,
           lead(began) OVER (PARTITION BY student_id ORDER BY began) AS next_began,
           row_number() OVER (PARTITION BY student_id ORDER BY began) AS nth
    FROM saves WHERE nth = 1
), copies AS (
    SELECT student_id, lesson_date, last_day(greatest(lesson_date, CAST(loaded_at AS DATE))) AS invoice_month,
           row_number() OVER (PARTITION BY student_id, lesson_date, lesson_type ORDER BY arrival_order) AS nth
    FROM lesson WHERE lesson_date IS NOT NULL
)
SELECT c.student_id, invoice_month, currency, count(*) AS lessons,
       count(*) FILTER (WHERE invoice_month > last_day(lesson_date)) AS late_lessons, sum(coalesce(fee, 0)) AS amount
FROM copies c JOIN days d ON d.student_id = c.student_id AND (d.began <= c.lesson_date OR d.nth = 1)
    AND (d.next_began IS NULL OR c.lesson_date < d.next_began)
WHERE c.nth = 1 AND currency IS NOT NULL AND invoice_month <= (SELECT max(CAST(loaded_at AS DATE)) FROM lesson)
GROUP BY c.student_id, invoice_month, currency
