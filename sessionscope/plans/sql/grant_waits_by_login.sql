-- Requests waiting for a memory grant per instance and folded login.
SELECT r.instance_id, min(s.login_name) AS login_name, count(*) AS waiting_requests,
       count(DISTINCT r.snapshot_ts) AS snapshots, CAST(sum(r.requested_memory_kb) AS BIGINT) AS requested_kb
FROM (SELECT DISTINCT * FROM requests) r
JOIN snapshots m ON m.instance_id = r.instance_id AND m.snapshot_ts = r.snapshot_ts
JOIN (SELECT DISTINCT s.* FROM sessions s JOIN snapshots m ON m.instance_id = s.instance_id AND m.snapshot_ts = s.snapshot_ts) s ON s.instance_id = r.instance_id AND s.snapshot_ts = r.snapshot_ts AND s.session_id = r.session_id
WHERE r.requested_memory_kb IS NOT NULL AND r.granted_memory_kb IS NULL
GROUP BY r.instance_id, lower(rtrim(s.login_name))
