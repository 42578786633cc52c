-- Identities idle inside a transaction over two or more consecutive snapshots of their instance.
WITH o AS (SELECT instance_id, snapshot_ts, ROW_NUMBER() OVER (PARTITION BY instance_id ORDER BY snapshot_ts) AS k FROM snapshots),
idle AS (
  SELECT s.instance_id, s.snapshot_ts, s.session_id, s.login_time, s.login_name, o.k
  FROM (SELECT DISTINCT s.* FROM sessions s JOIN snapshots m ON m.instance_id = s.instance_id AND m.snapshot_ts = s.snapshot_ts) s JOIN o ON o.instance_id = s.instance_id AND o.snapshot_ts = s.snapshot_ts
  WHERE s.is_user_process
    AND EXISTS (SELECT 1 FROM session_transactions x WHERE x.instance_id = s.instance_id AND x.snapshot_ts = s.snapshot_ts AND x.session_id = s.session_id)
    AND NOT EXISTS (SELECT 1 FROM requests r WHERE r.instance_id = s.instance_id AND r.snapshot_ts = s.snapshot_ts AND r.session_id = s.session_id)),
g AS (SELECT *, k - ROW_NUMBER() OVER (PARTITION BY instance_id, session_id, login_time ORDER BY k) AS grp FROM idle)
SELECT instance_id, session_id, login_time, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       count(*) AS snapshots, date_diff('second', min(snapshot_ts), max(snapshot_ts)) AS held_seconds,
       arg_max(login_name, snapshot_ts) AS login_name
FROM g GROUP BY instance_id, session_id, login_time, grp HAVING count(*) >= 2
