SELECT * FROM {{clean_placeholders}} WHERE column_name = 'borough'
