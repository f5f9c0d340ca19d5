-- Mixed-format workbook date cells parsed to dates; unreadable ones NULL.
SELECT source_file, sheet_row, lesson_date, parsed, strftime(parsed, '%Y-%m-%d') AS iso
FROM (SELECT *, CASE
    WHEN regexp_full_match(trim(lesson_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(lesson_date, ' '), '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(trim(lesson_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(trim(lesson_date, ' '), '%Y-%m-%d %H:%M:%S') AS DATE)
    WHEN regexp_full_match(trim(lesson_date, ' '), '[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}') THEN CAST(try_strptime(trim(lesson_date, ' '), '%Y.%m.%d') AS DATE)
    WHEN regexp_full_match(trim(lesson_date, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(trim(lesson_date, ' '), '%m/%d/%Y') AS DATE)
    WHEN regexp_full_match(trim(lesson_date, ' '), '[0-9]+') AND TRY_CAST(trim(lesson_date, ' ') AS BIGINT) BETWEEN 1 AND 2958465
      THEN DATE '1899-12-30' + CAST(trim(lesson_date, ' ') AS INTEGER)
  END AS parsed FROM workbook_rows) t
