SELECT site_id, count(*) AS rows,
       least(greatest((512 + count(*) * 0.1 / 1024) / 4096 * 100, 0), 100) AS mem_est
FROM requests GROUP BY site_id
