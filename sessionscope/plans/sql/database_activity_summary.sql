-- Requests, CPU and waiting requests per instance and request database.
SELECT r.instance_id, r.database_id,
       (SELECT d.db_name FROM db_catalog d WHERE d.instance_id = r.instance_id AND d.database_id = r.database_id) AS db_name,
       count(*) AS requests, CAST(sum(r.cpu_time) AS BIGINT) AS total_cpu_ms, count(r.wait_type) AS waiting
FROM (SELECT DISTINCT * FROM requests) r GROUP BY r.instance_id, r.database_id
