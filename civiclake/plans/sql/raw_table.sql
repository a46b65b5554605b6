WITH cast_records AS {{cast_columns}}
SELECT * FROM (WITH service_requests AS (FROM cast_records) FROM {{rename_columns}})
