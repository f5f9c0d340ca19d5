-- Strict year.month.day parse of every sheet date text.
SELECT source_file, row_number, lesson_date AS lesson_date_text,
       CASE WHEN regexp_full_match(lesson_date, '[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}')
            THEN CAST(try_strptime(lesson_date, '%Y.%m.%d') AS DATE) END AS parsed,
       coalesce(regexp_full_match(lesson_date, '[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}')
                AND try_strptime(lesson_date, '%Y.%m.%d') IS NOT NULL, false) AS ok
FROM sheet_rows
