SELECT request_id, site_id, request_src, ts, method, dest_path, status, bytes
FROM requests
WHERE left(CAST(status AS VARCHAR), 1) IN ('4', '5')
