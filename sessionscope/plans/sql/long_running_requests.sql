-- Requests of user sessions running for more than an hour at snapshot time.
SELECT r.instance_id, r.snapshot_ts, r.session_id, r.request_id, s.login_name, r.command,
       date_diff('second', r.start_time, r.snapshot_ts) AS running_seconds
FROM (SELECT DISTINCT * FROM requests) r JOIN (SELECT DISTINCT s.* FROM sessions s JOIN snapshots m ON m.instance_id = s.instance_id AND m.snapshot_ts = s.snapshot_ts) s
  ON s.instance_id = r.instance_id AND s.snapshot_ts = r.snapshot_ts AND s.session_id = r.session_id
WHERE s.is_user_process AND date_diff('second', r.start_time, r.snapshot_ts) > 3600
