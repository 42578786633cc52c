-- Head blockers that stay at the head over two or more consecutive snapshots.
WITH RECURSIVE edges AS (
  SELECT instance_id, snapshot_ts, session_id, min(blocking_session_id) AS blocker
  FROM (SELECT DISTINCT r.* FROM requests r JOIN snapshots m ON m.instance_id = r.instance_id AND m.snapshot_ts = r.snapshot_ts)
  WHERE blocking_session_id IS NOT NULL AND blocking_session_id <> 0 AND blocking_session_id <> session_id
  GROUP BY instance_id, snapshot_ts, session_id),
walk(instance_id, snapshot_ts, session_id, direct_blocker, cur, depth) AS (
  SELECT instance_id, snapshot_ts, session_id, blocker, blocker, 1 FROM edges
  UNION ALL
  SELECT w.instance_id, w.snapshot_ts, w.session_id, w.direct_blocker, e.blocker, w.depth + 1
  FROM walk w JOIN edges e ON e.instance_id = w.instance_id AND e.snapshot_ts = w.snapshot_ts AND e.session_id = w.cur
  WHERE w.depth <= (SELECT count(*) FROM edges e2 WHERE e2.instance_id = w.instance_id AND e2.snapshot_ts = w.snapshot_ts)),
chains AS (
  SELECT instance_id, snapshot_ts, session_id, direct_blocker, cur AS head_session_id, CAST(depth AS INTEGER) AS depth
  FROM walk w
  WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.instance_id = w.instance_id AND e.snapshot_ts = w.snapshot_ts AND e.session_id = w.cur))
, heads AS (SELECT instance_id, snapshot_ts, head_session_id AS session_id, count(DISTINCT session_id) AS blocked_sessions
          FROM chains GROUP BY ALL),
o AS (SELECT instance_id, snapshot_ts, ROW_NUMBER() OVER (PARTITION BY instance_id ORDER BY snapshot_ts) AS k FROM snapshots),
hs AS (SELECT h.*, s.login_time, o.k FROM heads h
       JOIN (SELECT DISTINCT s.* FROM sessions s JOIN snapshots m ON m.instance_id = s.instance_id AND m.snapshot_ts = s.snapshot_ts) s ON s.instance_id = h.instance_id AND s.snapshot_ts = h.snapshot_ts AND s.session_id = h.session_id
       JOIN o ON o.instance_id = h.instance_id AND o.snapshot_ts = h.snapshot_ts),
g AS (SELECT *, k - ROW_NUMBER() OVER (PARTITION BY instance_id, session_id, login_time ORDER BY k) AS grp FROM hs)
SELECT instance_id, session_id, login_time, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       count(*) AS snapshots, max(blocked_sessions) AS max_blocked
FROM g GROUP BY instance_id, session_id, login_time, grp HAVING count(*) >= 2
