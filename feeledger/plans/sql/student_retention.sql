WITH months AS (
    SELECT DISTINCT student_id, last_day(lesson_date) AS month FROM lesson
    WHERE lesson_date <= (SELECT max(CAST(loaded_at AS DATE)) FROM lesson)
), began AS (
    SELECT student_id, min(month) AS began_in FROM months GROUP BY student_id
), spans AS (
    SELECT began_in, count(*) AS students,
           datediff('month', began_in, (SELECT max(CAST(loaded_at AS DATE)) FROM lesson)) AS last_month
    FROM began GROUP BY began_in
), spine AS (
    SELECT began_in, students, unnest(range(0, last_month + 1)) AS months_later FROM spans
), active AS (
    SELECT began_in, datediff('month', began_in, month) AS months_later, count(*) AS active
    FROM months JOIN began USING (student_id) GROUP BY ALL
)
SELECT s.began_in, s.months_later, s.students, coalesce(a.active, 0) AS active, coalesce(a.active, 0) / s.students AS share
FROM spine s LEFT JOIN active a ON a.began_in = s.began_in AND a.months_later = s.months_later
