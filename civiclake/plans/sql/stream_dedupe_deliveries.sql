SELECT DISTINCT * FROM request_updates
