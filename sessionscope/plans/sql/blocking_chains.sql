-- Head blocker and chain depth of every blocked session with a head, per snapshot.
WITH RECURSIVE edges AS (
  SELECT instance_id, snapshot_ts, session_id, min(blocking_session_id) AS blocker
  FROM (SELECT DISTINCT * FROM requests)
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
SELECT * FROM chains
