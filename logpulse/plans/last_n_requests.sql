SELECT * FROM (
  SELECT site_id, row_number() OVER (PARTITION BY site_id ORDER BY batch_id DESC, request_id DESC) AS arrival_rank,
         request_id, ts, status, bytes
  FROM requests) WHERE arrival_rank <= 5000
