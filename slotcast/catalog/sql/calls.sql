-- Each call once.
SELECT DISTINCT ON (call_id) * FROM service_calls
