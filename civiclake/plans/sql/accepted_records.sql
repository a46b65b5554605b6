-- The accepted data records of csv_texts, with their fields named.
WITH field_lists AS (SELECT * FROM {{csv_records}} WHERE record > 1 AND accepted)
SELECT * FROM {{named_fields}}
