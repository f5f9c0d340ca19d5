-- Required lesson columns missing from each workbook's header.
SELECT path, missing, len(missing) = 0 AS ok
FROM (
  SELECT path,
         list_filter(['student_id', 'lesson_date', 'lesson_type', 'student_name'],
                     lambda c: NOT coalesce(list_contains(header, c), false)) AS missing
  FROM drop_files
  WHERE ends_with(path, '.xlsx') AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '~$')
) t
