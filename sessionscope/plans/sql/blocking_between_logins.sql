-- Sessions of each login held up by each head blocker's login, per instance.
WITH named AS (
  SELECT c.instance_id, c.snapshot_ts,
         (SELECT max(lower(rtrim(s.login_name))) FROM sessions s
          WHERE s.instance_id = c.instance_id AND s.snapshot_ts = c.snapshot_ts AND s.session_id = c.head_session_id) AS head_login,
         (SELECT max(lower(rtrim(s.login_name))) FROM sessions s
          WHERE s.instance_id = c.instance_id AND s.snapshot_ts = c.snapshot_ts AND s.session_id = c.session_id) AS blocked_login
  FROM ({blocking_chains}) c
  WHERE EXISTS (SELECT 1 FROM snapshots m WHERE m.instance_id = c.instance_id AND m.snapshot_ts = c.snapshot_ts))
SELECT instance_id, head_login, blocked_login, count(*) AS blocked_sessions, count(DISTINCT snapshot_ts) AS snapshots
FROM named GROUP BY instance_id, head_login, blocked_login
