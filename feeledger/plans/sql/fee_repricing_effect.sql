WITH saves AS (
    SELECT student_id, CAST(saved_at AS DATE) AS began, fee, currency,
           row_number() OVER (PARTITION BY student_id, CAST(saved_at AS DATE) ORDER BY saved_at DESC, save_id DESC) AS nth
    FROM student_fee_log
), days AS (
    SELECT student_id, began, fee, currency,
           lead(began) OVER (PARTITION BY student_id ORDER BY began) AS next_began,
           row_number() OVER (PARTITION BY student_id ORDER BY began) AS nth
    FROM saves WHERE nth = 1
), priced AS (
    SELECT last_day(l.lesson_date) AS month, s.fee AS fee, s.currency AS currency,
           CASE WHEN d.student_id IS NULL THEN s.fee ELSE d.fee END AS past_fee,
           CASE WHEN d.student_id IS NULL THEN s.currency ELSE d.currency END AS past_currency
    FROM lesson l JOIN students s ON s.student_id = l.student_id
    LEFT JOIN days d ON d.student_id = l.student_id AND (d.began <= l.lesson_date OR d.nth = 1)
        AND (d.next_began IS NULL OR l.lesson_date < d.next_began)
    WHERE l.lesson_date IS NOT NULL
), sides AS (
    SELECT month, past_currency AS currency, coalesce(past_fee, 0) AS past, 0 AS current FROM priced
    UNION ALL
    SELECT month, currency, 0, coalesce(fee, 0) FROM priced
)
SELECT month, currency, sum(past) AS at_past_fees, sum(current) AS at_current_fees, sum(current) - sum(past) AS change
FROM sides WHERE currency IS NOT NULL GROUP BY month, currency
