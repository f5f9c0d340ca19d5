-- Per folder, the newest non-lock '.xlsx' file (ties: greater path).
SELECT folder, arg_max(path, (modification_time, path)) AS path, max(timezone('UTC', modification_time)) AS modification_time
FROM (
  SELECT path, modification_time, regexp_extract(path, '^(.*/)', 1) AS folder
  FROM drop_files
  WHERE ends_with(path, '.xlsx') AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '~$')
) t
GROUP BY folder
