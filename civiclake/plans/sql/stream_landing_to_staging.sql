WITH service_requests AS {{read_landing}}
SELECT * FROM {{staging_table}}
