-- Per workbook and lesson key, the converted row with the smallest sheet row.
WITH converted AS (
  SELECT source_file, CASE WHEN regexp_full_match(trim(student_id, ' '), '[+-]?[0-9]+([.]0*)?')
       THEN TRY_CAST(regexp_replace(trim(student_id, ' '), '[.]0*$', '') AS BIGINT) END AS student_id, CASE
    WHEN regexp_full_match(trim(lesson_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(lesson_date, ' '), '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(trim(lesson_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(trim(lesson_date, ' '), '%Y-%m-%d %H:%M:%S') AS DATE)
    WHEN regexp_full_match(trim(lesson_date, ' '), '[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}') THEN CAST(try_strptime(trim(lesson_date, ' '), '%Y.%m.%d') AS DATE)
    WHEN regexp_full_match(trim(lesson_date, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(trim(lesson_date, ' '), '%m/%d/%Y') AS DATE)
    WHEN regexp_full_match(trim(lesson_date, ' '), '[0-9]+') AND TRY_CAST(trim(lesson_date, ' ') AS BIGINT) BETWEEN 1 AND 2958465
      THEN DATE '1899-12-30' + CAST(trim(lesson_date, ' ') AS INTEGER)
  END AS lesson_date, lesson_type, student_name, sheet_row
  FROM workbook_rows
)
SELECT source_file, student_id, lesson_date, lesson_type, student_name, sheet_row FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, student_id, lesson_date, lesson_type ORDER BY sheet_row) AS rn
  FROM converted WHERE student_id IS NOT NULL AND lesson_date IS NOT NULL
) t WHERE rn = 1
