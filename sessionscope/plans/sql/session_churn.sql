-- New and vanished user session identities versus the instance's previous snapshot.
WITH o AS (
  SELECT instance_id, snapshot_ts, lag(snapshot_ts) OVER (PARTITION BY instance_id ORDER BY snapshot_ts) AS prev
  FROM snapshots),
u AS (SELECT DISTINCT instance_id, snapshot_ts, session_id, login_time FROM (SELECT DISTINCT s.* FROM sessions s JOIN snapshots m ON m.instance_id = s.instance_id AND m.snapshot_ts = s.snapshot_ts) s WHERE s.is_user_process)
SELECT o.instance_id, o.snapshot_ts,
  (SELECT count(*) FROM u WHERE u.instance_id = o.instance_id AND u.snapshot_ts = o.snapshot_ts) AS user_sessions,
  (SELECT count(*) FROM u WHERE u.instance_id = o.instance_id AND u.snapshot_ts = o.snapshot_ts
     AND NOT EXISTS (SELECT 1 FROM u p WHERE p.instance_id = o.instance_id AND p.snapshot_ts = o.prev
                     AND p.session_id = u.session_id AND p.login_time = u.login_time)) AS new_sessions,
  (SELECT count(*) FROM u p WHERE p.instance_id = o.instance_id AND p.snapshot_ts = o.prev
     AND NOT EXISTS (SELECT 1 FROM u WHERE u.instance_id = o.instance_id AND u.snapshot_ts = o.snapshot_ts
                     AND u.session_id = p.session_id AND u.login_time = p.login_time)) AS gone_sessions
FROM o
