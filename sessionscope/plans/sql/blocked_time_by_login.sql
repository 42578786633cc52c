-- Blocked requests and their running seconds per folded login and instance.
SELECT r.instance_id, min(s.login_name) AS login_name, count(*) AS blocked_requests,
       CAST(sum(date_diff('second', r.start_time, r.snapshot_ts)) AS BIGINT) AS blocked_seconds
FROM (SELECT DISTINCT * FROM requests) r JOIN (SELECT DISTINCT s.* FROM sessions s JOIN snapshots m ON m.instance_id = s.instance_id AND m.snapshot_ts = s.snapshot_ts) s
  ON s.instance_id = r.instance_id AND s.snapshot_ts = r.snapshot_ts AND s.session_id = r.session_id
WHERE r.blocking_session_id IS NOT NULL AND r.blocking_session_id <> 0
GROUP BY r.instance_id, lower(rtrim(s.login_name))
