SELECT request_id,
       strftime(timezone('UTC', ts) + to_seconds(utc_offset_s), '%Y-%m-%d %H:%M:%S') AS timestamp,
       request_src, method, dest_path, status, bytes
FROM requests
