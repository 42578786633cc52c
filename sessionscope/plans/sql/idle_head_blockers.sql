-- Head blockers that are idle inside a transaction: user sessions with a transaction row and no request that head a blocking chain.
WITH RECURSIVE edges AS (
  SELECT instance_id, snapshot_ts, session_id, min(blocking_session_id) AS blocker
  FROM (SELECT DISTINCT * FROM requests)
  WHERE blocking_session_id IS NOT NULL AND blocking_session_id <> 0 AND blocking_session_id <> session_id
  GROUP BY instance_id, snapshot_ts, session_id),
walk(instance_id, snapshot_ts, session_id, cur, depth) AS (
  SELECT instance_id, snapshot_ts, session_id, blocker, 1 FROM edges
  UNION ALL
  SELECT w.instance_id, w.snapshot_ts, w.session_id, e.blocker, w.depth + 1
  FROM walk w JOIN edges e ON e.instance_id = w.instance_id AND e.snapshot_ts = w.snapshot_ts AND e.session_id = w.cur
  WHERE w.depth <= (SELECT count(*) FROM edges e2 WHERE e2.instance_id = w.instance_id AND e2.snapshot_ts = w.snapshot_ts)),
heads AS (
  SELECT instance_id, snapshot_ts, cur AS head_session_id, count(DISTINCT session_id) AS blocked_sessions,
         CAST(max(depth) AS INTEGER) AS max_depth
  FROM walk w
  WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.instance_id = w.instance_id AND e.snapshot_ts = w.snapshot_ts AND e.session_id = w.cur)
  GROUP BY instance_id, snapshot_ts, cur)
SELECT h.instance_id, h.snapshot_ts, h.head_session_id, s.login_name, s.host_name, s.program_name,
       (SELECT d.db_name FROM db_catalog d WHERE d.instance_id = s.instance_id AND d.database_id = s.database_id) AS db_name,
       h.blocked_sessions, h.max_depth, s.open_transaction_count,
       date_diff('second', s.login_time, s.snapshot_ts) AS seconds_since_login
FROM heads h JOIN (SELECT DISTINCT * FROM sessions) s
  ON s.instance_id = h.instance_id AND s.snapshot_ts = h.snapshot_ts AND s.session_id = h.head_session_id
WHERE s.is_user_process
  AND EXISTS (SELECT 1 FROM snapshots m WHERE m.instance_id = s.instance_id AND m.snapshot_ts = s.snapshot_ts)
  AND EXISTS (SELECT 1 FROM session_transactions x
              WHERE x.instance_id = s.instance_id AND x.snapshot_ts = s.snapshot_ts AND x.session_id = s.session_id)
  AND NOT EXISTS (SELECT 1 FROM requests r
                  WHERE r.instance_id = s.instance_id AND r.snapshot_ts = s.snapshot_ts AND r.session_id = s.session_id)
