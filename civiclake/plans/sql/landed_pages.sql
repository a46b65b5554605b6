-- The landed files that have a page's name.
SELECT
    file_name,
    make_date(file_name[10:13]::INT, file_name[15:16]::INT, 1) AS month_start,
    file_name[25:-5]::BIGINT AS page_offset
FROM landing_files
WHERE regexp_full_match(file_name, 'requests_\d{4}_(0[1-9]|1[0-2])_offset_(0|[1-9]\d{0,17})\.csv')
    AND file_name[10:13] <> '0000'
