WITH csv_texts AS {{landed_csv_texts}}
SELECT * RENAME (id AS file_name) FROM {{accepted_records}}
