-- Daily sessions, requests, CPU and waiting requests per folded login.
WITH u AS (SELECT * FROM (SELECT DISTINCT s.* FROM sessions s JOIN snapshots m ON m.instance_id = s.instance_id AND m.snapshot_ts = s.snapshot_ts) s WHERE s.is_user_process),
r AS (SELECT DISTINCT * FROM requests)
SELECT min(u.login_name) AS login_name, CAST(u.snapshot_ts AS DATE) AS snapshot_date,
       count(DISTINCT (u.instance_id, u.snapshot_ts, u.session_id)) AS sessions,
       count(r.request_id) AS requests, CAST(COALESCE(sum(r.cpu_time), 0) AS BIGINT) AS total_cpu_ms,
       count(r.wait_type) AS waiting_requests
FROM u LEFT JOIN r ON r.instance_id = u.instance_id AND r.snapshot_ts = u.snapshot_ts AND r.session_id = u.session_id
GROUP BY lower(rtrim(u.login_name)), CAST(u.snapshot_ts AS DATE)
