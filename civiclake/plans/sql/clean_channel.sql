SELECT * FROM {{clean_placeholders}} WHERE column_name = 'open_data_channel_type'
