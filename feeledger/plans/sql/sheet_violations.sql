-- Sheet rows with a non-integer id (after trimming spaces) or a bad dotted date.
SELECT source_file, row_number, problem, student_id, lesson_date
FROM (
  SELECT *,
         CASE WHEN NOT coalesce(regexp_full_match(trim(student_id, ' '), '[+-]?[0-9]+')
                                AND TRY_CAST(trim(student_id, ' ') AS BIGINT) IS NOT NULL, false) THEN 'bad_id'
              WHEN NOT coalesce(regexp_full_match(lesson_date, '[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}')
                                AND try_strptime(lesson_date, '%Y.%m.%d') IS NOT NULL, false) THEN 'bad_date'
         END AS problem
  FROM sheet_rows
) t
WHERE problem IS NOT NULL
