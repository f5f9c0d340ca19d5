-- Replay every accepted sheet export, then every accepted workbook, in
-- arrival order from an empty table: the first row of every key wins.
WITH sheet_conv AS (
  SELECT source_file, row_number AS position, exported_at AS batch_time, 0 AS phase,
         CASE WHEN regexp_full_match(trim(student_id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(student_id, ' ') AS BIGINT) END AS student_id, CASE WHEN regexp_full_match(lesson_date, '[0-9]{4}[.][0-9]{1,2}[.][0-9]{1,2}') THEN CAST(try_strptime(lesson_date, '%Y.%m.%d') AS DATE) END AS lesson_date, lesson_type, student_name
  FROM sheet_rows
),
sheet_ok AS (
  SELECT * FROM sheet_conv WHERE source_file NOT IN (
    SELECT source_file FROM sheet_conv WHERE student_id IS NULL OR lesson_date IS NULL)
),
books AS (
  SELECT path, modification_time FROM drop_files
  WHERE ends_with(path, '.xlsx') AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '~$')
    AND list_contains(header, 'student_id') AND list_contains(header, 'lesson_date')
    AND list_contains(header, 'lesson_type') AND list_contains(header, 'student_name')
),
book_conv AS (
  SELECT w.source_file, w.sheet_row AS position, b.modification_time AS batch_time, 1 AS phase,
         CASE WHEN regexp_full_match(trim(w.student_id, ' '), '[+-]?[0-9]+([.]0*)?')
       THEN TRY_CAST(regexp_replace(trim(w.student_id, ' '), '[.]0*$', '') AS BIGINT) END AS student_id,
         CASE
    WHEN regexp_full_match(trim(w.lesson_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(w.lesson_date, ' '), '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(trim(w.lesson_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(trim(w.lesson_date, ' '), '%Y-%m-%d %H:%M:%S') AS DATE)
    WHEN regexp_full_match(trim(w.lesson_date, ' '), '[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}') THEN CAST(try_strptime(trim(w.lesson_date, ' '), '%Y.%m.%d') AS DATE)
    WHEN regexp_full_match(trim(w.lesson_date, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(trim(w.lesson_date, ' '), '%m/%d/%Y') AS DATE)
    WHEN regexp_full_match(trim(w.lesson_date, ' '), '[0-9]+') AND TRY_CAST(trim(w.lesson_date, ' ') AS BIGINT) BETWEEN 1 AND 2958465
      THEN DATE '1899-12-30' + CAST(trim(w.lesson_date, ' ') AS INTEGER)
  END AS lesson_date, w.lesson_type, w.student_name
  FROM workbook_rows w JOIN books b ON w.source_file = b.path
),
book_ok AS (
  SELECT * FROM book_conv WHERE source_file NOT IN (
    SELECT source_file FROM book_conv WHERE student_id IS NULL OR lesson_date IS NULL)
),
all_rows AS (SELECT * FROM sheet_ok UNION ALL SELECT * FROM book_ok)
SELECT student_id, lesson_date, lesson_type, student_name, source_file, position FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id, lesson_date, lesson_type
                               ORDER BY phase, batch_time, source_file, position) AS rn
  FROM all_rows
) t WHERE rn = 1
