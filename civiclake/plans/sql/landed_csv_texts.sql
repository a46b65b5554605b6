SELECT file_name AS id, content AS text FROM landing_files WHERE file_name LIKE '%.csv'
