SELECT * FROM service_requests
