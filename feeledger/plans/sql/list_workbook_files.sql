-- Listing rows ending in '.xlsx' with folder and lock flag.
SELECT path, regexp_extract(path, '^(.*/)', 1) AS folder, timezone('UTC', modification_time) AS modification_time,
       length, starts_with(regexp_extract(path, '([^/]*)$', 1), '~$') AS lock
FROM drop_files
WHERE ends_with(path, '.xlsx')
